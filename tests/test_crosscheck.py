"""Check each job against its reference SQL on edge-case and empty tables, plus sample data for jobs that write output."""

import inspect
import re
from itertools import product

import pytest

from cyclewatch.crosscheck import build_crosscheck_sql
from cyclewatch.jobs import JOBS
from tests.helpers import assert_same_rows, connect_duckdb

JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_crosscheck_sql(job)]
JOBS_WITH_OUTPUT = [
    name
    for name in JOBS_WITH_SQL
    if "out_dir" in inspect.signature(JOBS[name]).parameters
]
COMPARISONS = [
    *product(JOBS_WITH_SQL, ["awkward_dir", "empty_dir"]),
    *product(JOBS_WITH_OUTPUT, ["sample_dir"]),
]
JOBS_WITHOUT_INPUT_TABLES = ["load_description_lists"]


@pytest.mark.parametrize(("name", "tables"), COMPARISONS)
def test_job_matches_reference_sql(spark, request, capsys, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, data_dir)
    expected = connect_duckdb(data_dir).execute(build_crosscheck_sql(JOBS[name]))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name not in JOBS_WITH_SQL + JOBS_WITHOUT_INPUT_TABLES],
)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
