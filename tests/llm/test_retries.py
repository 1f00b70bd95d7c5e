"""Tests that task retries do not change results, using failures injected after a task produces its output."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from cyclewatch.llm import queries
from cyclewatch.llm.files import read_manifest
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table, text


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("retries")
    shared_passage = random_words(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        text(shared_passage),
        text(shared_passage),
        text(shared_passage, ["more"]),
        text(random_words(1, 2000), shared_passage[:80]),
    ]
    docs_df = table(spark, list(enumerate(texts)))
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "'about:blank' AS url", "text AS html"
    )
    pages_df.write.parquet(f"{input_dir}/pages.parquet")
    return str(input_dir)


@pytest.fixture
def lose_first_attempts(spark, monkeypatch):
    """Return a callable that patches mapInArrow so each task's first attempt fails after yielding all its batches."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    return lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.near_duplicate_components,
        queries.repeated_passages,
    ],
)
def test_retried_tasks_return_same_rows(spark, data_dir, lose_first_attempts, query):
    expected = collect_sorted_rows(query(spark, data_dir))
    lose_first_attempts()
    assert collect_sorted_rows(query(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("query", "files"),
    [(queries.stored_tokens, "*.wvm"), (queries.archived_pages, "*.warc.gz")],
)
def test_files_from_failed_attempts_are_ignored(
    spark, data_dir, out_dir, lose_first_attempts, query, files
):
    expected = collect_sorted_rows(query(spark, data_dir))
    lose_first_attempts()
    assert collect_sorted_rows(query(spark, data_dir, out_dir)) == expected
    assert (
        len(list(Path(out_dir).glob(files)))
        == 2 * read_manifest(spark, out_dir).count()
    )
