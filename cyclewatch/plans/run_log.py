"""Write load events and errors to the processing log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp

from cyclewatch.domain import RUN_FAILED
from cyclewatch.operators.frames import create_literal_df
from cyclewatch.operators.ordering import with_position
from cyclewatch.sources.ids import reserve_ids
from cyclewatch.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


def log_event(
    warehouse: Warehouse, level: str, message: str, cycle_id: int | None = None
) -> None:
    """Append one event to the processing log."""
    with warehouse.transaction() as txn:
        event = {
            "log_id": lit(1 + reserve_ids(txn, "log_id", 1, 1)).cast("bigint"),
            "cycle_id": lit(cycle_id).cast("bigint"),
            "log_level": level,
            "message": message,
            "logged_at": localtimestamp(),
        }
        txn.append("processing_log", create_literal_df(warehouse.spark, [event]))


def log_errors(txn: Transaction, messages: DataFrame) -> None:
    """Append each ``message`` to the processing log as an error with a null ``cycle_id``."""
    if count := messages.count():
        events = with_position(messages, ["message"]).selectExpr(
            f"position + {reserve_ids(txn, 'log_id', 1, count)} AS log_id",
            "bigint(NULL) AS cycle_id",
            "'ERROR' AS log_level",
            "message",
            "localtimestamp() AS logged_at",
        )
        txn.append("processing_log", events)


@contextmanager
def logged_stage(warehouse: Warehouse, stage: str) -> Iterator[None]:
    """Run a job stage; on failure, write the error to the processing log and re-raise it."""
    logger.info("%s in %s", stage, warehouse.root)
    try:
        yield
    except Exception as error:
        log_event(warehouse, "ERROR", f"{RUN_FAILED}: {stage}: {error}")
        raise
