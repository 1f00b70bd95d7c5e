"""Tests for query plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cyclewatch.crosscheck import build_crosscheck_sql
from cyclewatch.operators import rules
from cyclewatch.operators.cycles import count_records_by_cycle
from cyclewatch.operators.features import cycle_moments, parse_amounts, with_features
from cyclewatch.operators.fine_amounts import parse_fine_amounts
from cyclewatch.operators.frames import filter_without_pushdown
from cyclewatch.operators.rules import DEFAULT_BUSINESS_RULE, BusinessRule, audit
from cyclewatch.plans import history, publishing
from cyclewatch.plans.dashboard import monthly_totals
from cyclewatch.plans.detection import ladder_from_monthly
from cyclewatch.plans.exports import export_cycle_data
from cyclewatch.plans.trends import top_movers, trend_mom
from cyclewatch.session import materialize, get_shared_folder
from cyclewatch.sources.warehouse import Warehouse, read_table
from cyclewatch.streaming.runner import Stream
from tests.builders import SPIKE_AMOUNTS, monthly_record, cycle, record
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    local_path,
    settings,
    write_tables,
)

FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "10000"}

# Lower the thresholds so that a small table behaves like one too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, FULL_PLAN_TEXT_CONF):
        yield explain


def test_skewed_cycle_is_split_across_tasks(spark, sample_dir, plan_of):
    records = read_table(spark, sample_dir, "billing_data").repartition(8)
    skewed_records = records.withColumn(
        "cycle_id", expr("if(record_id % 3 = 0, -1, cycle_id)")
    )
    with settings(spark, LARGE_SCALE_CONF):
        counts = count_records_by_cycle(audit(skewed_records, "cycle_id"))
        skew_join_rows = sorted(counts.collect())
        assert "skew=true" in plan_of(counts)
    assert skew_join_rows == sorted(
        count_records_by_cycle(audit(skewed_records, "cycle_id")).collect()
    )


def test_audit_avoids_shuffle_when_cycles_fit_broadcast_threshold(
    spark, sample_dir, plan_of
):
    records = read_table(spark, sample_dir, "billing_data")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert "hashpartitioning" not in plan_of(audit(records, "cycle_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastExchange" not in plan_of(audit(records, "cycle_id"))


@pytest.mark.parametrize("job", [export_cycle_data])
def test_results_match_with_broadcast_joins_disabled(spark, awkward_dir, job):
    with settings(spark, LARGE_SCALE_CONF):
        rows = job(spark, awkward_dir).collect()
    assert_same_rows(
        rows, connect_duckdb(awkward_dir).execute(build_crosscheck_sql(job)).fetchall()
    )


def test_aqe_is_enabled_for_skew_handling_in_micro_batches(spark, awkward_dir, out_dir):
    aqe_settings = []

    def capture_aqe_setting(_, batch):
        aqe_settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    Stream("probe", ["note_requests"], [], capture_aqe_setting).run(
        Warehouse(spark, out_dir, awkward_dir)
    )
    assert aqe_settings == ["true"]


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_movers(spark, sample_dir))
    )


def test_snapshot_computes_derived_columns_after_final_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(dict(publishing._build_sections(spark, awkward_dir))["billing_data"])
    post_shuffle, pre_shuffle = plan.split("Exchange rangepartitioning")
    assert "anomaly_reason" in post_shuffle and "anomaly_reason" not in pre_shuffle


def test_ladder_plan_has_no_blocking_operators_after_explode(spark, tmp_path, plan_of):
    # One series for each pattern of gaps within eight months.
    months = [
        (series, f"2024-0{month + 1}")
        for series in range(256)
        for month in range(8)
        if series >> month & 1
    ]
    records = [
        monthly_record(n, month, n) | {"cycle_number": series}
        for n, (series, month) in enumerate(months)
    ]
    data_dir = write_tables(tmp_path, billing_data=records)
    ladders = ladder_from_monthly(spark, data_dir)
    post_explode, _ = re.sub(r"(?m)^ *:.*\n", "", plan_of(ladders)).split(
        "Generate explode"
    )
    assert not re.search("Aggregate|Sort|Exchange", post_explode)
    assert_same_rows(
        ladders.collect(),
        connect_duckdb(data_dir)
        .execute(build_crosscheck_sql(ladder_from_monthly))
        .fetchall(),
    )


def test_dashboard_pushes_down_recent_cycle_filter(spark, sample_dir, plan_of):
    totals = monthly_totals(spark, sample_dir)
    totals.collect()
    assert re.search(
        r"DataFilters: \[[^]]*cycle_id#\w+ >= \w*Subquery", plan_of(totals)
    )


def test_lookups_compute_moments_only_for_required_cycles(spark, tmp_path, monkeypatch):
    records = [
        record(n, n, SPIKE_AMOUNTS, billing_code="rare" if n in (3, 700) else "A")
        for n in range(1000)
    ]
    data_dir = write_tables(
        tmp_path, billing_data=records, billing_cycles=[cycle(3), cycle(700)]
    )
    input_counts = []

    def spy_on_cycle_moments(df, key):
        input_counts.append(df.count())
        return cycle_moments(df, key)

    # NOTE: The patch target must match the name these modules import cycle_moments under.
    for module in (history, rules):
        monkeypatch.setattr(module, "cycle_moments", spy_on_cycle_moments)
    assert history.code_history(spark, data_dir, "rare").count() == 2
    assert history.recent_anomalies(spark, data_dir).count() == 10
    assert input_counts == [2, 65]
    assert history.recent_anomalies(spark, data_dir, count=2000).count() == 1000


def test_rule_codegen_parses_each_cell_once_and_fits_jit_limit(
    spark, sample_dir, plan_of
):
    features = with_features(parse_amounts(read_table(spark, sample_dir, "sheet_rows")))
    generated_code = plan_of(
        filter_without_pushdown(features, DEFAULT_BUSINESS_RULE.reason().isNotNull()),
        "codegen",
    )
    assert generated_code.count(".matcher(") == 6
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_exact_rule_fits_jit_limit_and_preserves_parallelism(
    spark, sample_dir, plan_of
):
    df = read_table(spark, sample_dir, "sheet_rows")
    result = with_features(parse_fine_amounts(df)).withColumn(
        "reason", BusinessRule(on_cells=True).reason()
    )
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen")))
        )
        < 8000
    )
    assert (
        parse_fine_amounts(materialize(df.repartition(5)))
        .select(spark_partition_id())
        .distinct()
        .count()
        == 5
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    shared_folder = local_path(get_shared_folder(spark))
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    existing = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(10))
    assert (
        checkpoint_dir.is_relative_to(shared_folder)
        and set(checkpoint_dir.iterdir()) - existing
        and df.count() == 10
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
