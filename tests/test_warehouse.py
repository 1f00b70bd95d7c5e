"""Warehouse commits are atomic, non-destructive and avoid unnecessary rewrites."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cyclewatch.operators.frames import create_literal_df
from cyclewatch.plans.maintenance import compact_table
from cyclewatch.sources.schemas import PARTITIONING
from cyclewatch.sources.warehouse import Warehouse, open_output, read_table
from tests.builders import cycle, record
from tests.helpers import list_data_files, collect_sorted_rows, write_tables


def make_range_df(spark, start, end, label="old"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def publish(warehouse, df, table_name="numbers"):
    with warehouse.transaction() as txn:
        txn.append(table_name, df)


def test_failed_write_aborts_entire_transaction(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    publish(warehouse, make_range_df(spark, 0, 3))
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.overwrite("numbers", make_range_df(spark, 5, 6)).result()
        txn.append(
            "broken",
            spark.range(1).selectExpr("string(raise_error('disk full')) AS text"),
        )
    reopened = Warehouse(spark, out_dir)
    assert reopened.written_tables() == ["numbers"]
    assert reopened.read("numbers").count() == 3


def test_reader_keeps_snapshot_after_overwrite(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    publish(warehouse, make_range_df(spark, 0, 3))
    snapshot_df = warehouse.read("numbers")
    with warehouse.transaction() as txn:
        txn.overwrite("numbers", snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (3, 1)


def test_key_lookup_and_upsert_prune_partitions(spark, out_dir):
    def make_states_df(label, *partitions):
        ids = [
            (partition << PARTITIONING["run_states"][1]) + offset
            for partition in partitions
            for offset in (0, 1)
        ]
        return create_literal_df(
            spark, ({"cycle_id": cycle_id, "label": label} for cycle_id in ids)
        ).selectExpr("bigint(cycle_id) AS cycle_id", "label")

    warehouse = Warehouse(spark, out_dir)
    publish(warehouse, make_states_df("old", -1, 5, 9), "run_states")
    first, middle, last = list_data_files(warehouse, "run_states")
    updates_df = make_states_df("new", -1, 9).filter("cycle_id % 2 = 0")
    scanned_files = warehouse.read_matching(
        "run_states", updates_df.select("cycle_id")
    ).inputFiles()
    assert len(scanned_files) == 2 and not any(
        middle.parent.name in file for file in scanned_files
    )
    for _ in range(3):
        with warehouse.transaction() as txn:
            txn.upsert("run_states", updates_df, ["cycle_id"])
    labels = [
        label
        for _, label in collect_sorted_rows(
            Warehouse(spark, out_dir).read("run_states")
        )
    ]
    assert labels == ["new", "old", "old", "old", "new", "old"]
    assert {first, middle, last} & set(list_data_files(warehouse, "run_states")) == {
        middle
    } and first.exists()
    assert len(warehouse.table("run_states").folders) == 5


def test_delete_from_plain_parquet_rewrites_only_affected_partitions(spark, tmp_path):
    other_partition_key = 3 << PARTITIONING["billing_data"][1]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            billing_data=[record(1, 1), record(2, 2), record(3, other_partition_key)],
        ),
    )
    with warehouse.transaction() as txn:
        txn.delete("billing_data", spark.range(1, 2).toDF("cycle_id"))
    assert collect_sorted_rows(warehouse.read("billing_data"), "record_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, list_data_files(warehouse, "billing_data"))),
        "record_id",
    ) == [(2,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    publish(warehouse, spark.range(1))
    publish(warehouse, make_range_df(spark, 1, 2))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0, None), (1, "old")]
    with pytest.raises(TypeError, match="numbers.id"):
        publish(warehouse, spark.range(1).selectExpr("string(id) AS id"))


def test_concurrent_write_conflict_rejects_second_commit(spark, out_dir):
    first_writer, second_writer = (Warehouse(spark, out_dir) for _ in range(2))
    publish(first_writer, make_range_df(spark, 0, 1))
    with pytest.raises(FileExistsError, match="another job"):
        publish(second_writer, make_range_df(spark, 5, 6))
    assert collect_sorted_rows(Warehouse(spark, out_dir).read("numbers")) == [
        (0, "old")
    ]


def test_open_output_rejects_different_source(spark, tmp_path, out_dir):
    publish(
        open_output(spark, str(tmp_path / "first"), out_dir), make_range_df(spark, 0, 1)
    )
    assert open_output(spark, out_dir, out_dir).has("numbers")
    with pytest.raises(ValueError, match="not written from"):
        open_output(spark, str(tmp_path / "second"), out_dir)


def test_copied_warehouse_reads_its_own_files(spark, tmp_path, out_dir):
    publish(Warehouse(spark, out_dir), make_range_df(spark, 0, 1))
    copied_df = Warehouse(spark, shutil.copytree(out_dir, tmp_path / "copied")).read(
        "numbers"
    )
    assert copied_df.count() == 1 and all(
        "/copied/" in file for file in copied_df.inputFiles()
    )


def test_output_inherits_source_tables_without_modifying_them(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data", billing_cycles=[cycle(1), cycle(2)], billing_data=[record(1)]
    )
    source_files = sorted(Path(data_dir).rglob("*"))
    with Warehouse(spark, out_dir, source=data_dir).transaction() as txn:
        txn.delete("billing_cycles", spark.range(2, 3).toDF("cycle_id"))
    output = Warehouse(spark, out_dir)
    assert (
        output.read("billing_cycles").count(),
        output.read("billing_data").count(),
    ) == (1, 1)
    assert sorted(Path(data_dir).rglob("*")) == source_files


def test_appending_in_place_does_not_copy_the_table(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, billing_cycles=[cycle(1)]))
    publish(warehouse, spark.range(2, 3).toDF("cycle_id"), "billing_cycles")
    assert collect_sorted_rows(warehouse.read("billing_cycles"), "cycle_id") == [
        (1,),
        (2,),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "billing_cycles"), recursiveFileLookup=True
        ).count()
        == 1
    )


def test_upsert_preserves_partition_values(
    spark, awkward_dir, partitioned_dir, out_dir
):
    records_df = read_table(spark, awkward_dir, "billing_data")
    for cycle_id in (2, 3):
        with Warehouse(spark, out_dir, source=partitioned_dir).transaction() as txn:
            txn.upsert(
                "billing_data",
                records_df.filter(records_df.cycle_id == cycle_id),
                ["cycle_id"],
            )
        assert collect_sorted_rows(
            read_table(spark, out_dir, "billing_data")
        ) == collect_sorted_rows(records_df)


def test_read_does_not_require_older_manifests(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for start in range(3):
        publish(warehouse, make_range_df(spark, start, start + 1))
    (Path(out_dir) / "_versions" / "00000001.json").unlink()
    assert Warehouse(spark, out_dir).read("numbers").count() == 3


def test_compaction_preserves_rows_and_reduces_file_count(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for start in range(4):
        publish(warehouse, make_range_df(spark, start, start + 2))
    assert collect_sorted_rows(
        compact_table(spark, out_dir, "numbers")
    ) == collect_sorted_rows(warehouse.read("numbers"))
    warehouse.refresh()
    assert len(list_data_files(warehouse, "numbers")) == 1


def test_reading_an_unknown_table_fails(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="billing_data"):
        Warehouse(spark, out_dir).read("billing_data")


def test_missing_table_error_includes_source_path(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match="mistyped has no table"):
        Warehouse(spark, out_dir, source=str(tmp_path / "mistyped")).read(
            "billing_data"
        )
