"""Tests for the corpus pipeline, using synthetic documents that each target one stage."""

import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cyclewatch.llm import frames
from cyclewatch.llm.frames import materialize
from cyclewatch.session import get_shared_folder
from cyclewatch.sources.warehouse import Warehouse
from tests.helpers import local_path, collect_sorted_rows
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = random_words(99, 30)


def write_data_dir(spark, data_dir, docs):
    docs_df = table(
        spark,
        [
            (doc_id, content, None, "web", content and len(content) or None)
            for doc_id, content in docs
        ],
        DOCS_SCHEMA,
    )
    tables = {
        "documents": with_conflicting_columns(docs_df, "n_removed", "others", "kept"),
        "labels": table(spark, [], "doc_id bigint, quality int"),
        "benchmark": table(
            spark, [(1, text(BENCHMARK_ITEM))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    original = random_words(0, 200)
    unique_passage = random_words(1, 200)
    long_text = text(random_words(5, 20_000))
    input_docs = [
        *[(1, text(original))] * 2,
        (2, text(original, ["more"])),
        (3, text(original[:60], unique_passage)),
        (4, text(original[100:160])),
        (5, text(random_words(2, 50), BENCHMARK_ITEM)),
        (6, text(["spam"] * 50)),
        (None, long_text),
    ]
    data_dir = write_data_dir(
        spark, tmp_path, [*input_docs, *enumerate(EDGE_CASE_TEXTS, start=10)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 3, 4, 5],
        [None, 1, 3, 5],
        [None, 1, 3],
    ]
    trimmed_rows = collect_sorted_rows(
        docs_df.filter("doc_id = 3"), "text", "n_chars", "n_removed"
    )
    assert trimmed_rows == [
        (text(unique_passage), len(text(unique_passage)), "my n_removed")
    ]

    packed_df = corpus_pipeline.packing(spark, docs_df, data_dir)
    checksum = zlib.crc32(np.array(encode_text(text(unique_passage), 0), "<u4"))
    assert collect_sorted_rows(packed_df.filter("doc_id = 3"), "ids_crc32") == [
        (checksum,)
    ]
    assert packed_df.filter("doc_id IS NULL").groupBy().sum("length").first()[0] == len(
        encode_text(long_text, 0)
    )


@pytest.mark.parametrize(
    "dedup", [corpus_pipeline.near_dedup, corpus_pipeline.substring_dedup]
)
def test_deduplication_broadcasts_only_bounded_prefilters(
    spark, monkeypatch, capsys, dedup
):
    original_stage = frames.stage

    def explain_and_stage(df):
        df.explain()
        return original_stage(df)

    texts = [
        text(random_words(0, 200)),
        text(random_words(0, 200), ["more"]),
        text(random_words(1, 200)),
    ]
    docs_df = materialize(
        table(
            spark,
            [
                (doc_id, content, None, "web", len(content))
                for doc_id, content in enumerate(texts)
            ],
            DOCS_SCHEMA,
        )
    )
    monkeypatch.setattr(frames, "stage", explain_and_stage)
    dedup(spark, docs_df, "").explain()
    broadcast_joins = re.findall(r"Broadcast\w+Join .*", capsys.readouterr().out)
    assert (
        broadcast_joins
        and [join for join in broadcast_joins if "_cell#" not in join] == []
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, out_dir, monkeypatch
):
    calls = []

    def drop_min_doc_id(_spark, docs_df, _data_dir):
        min_doc_id = materialize(docs_df).groupBy().min("doc_id").first()[0]
        calls.append(min_doc_id)
        if calls == [1, 2]:
            raise ConnectionError("the cluster is gone")
        return docs_df.filter(f"doc_id > {min_doc_id}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_min_doc_id), ("second", drop_min_doc_id)],
    )
    data_dir = write_data_dir(spark, tmp_path / "data", [(1, "a"), (2, "b"), (3, "c")])
    shared_dir = local_path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("cyclewatch/*"))
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, out_dir), "doc_id", "text"
    ) == [(3, "c")]
    assert calls == [1, 2, 2] and set(shared_dir.glob("cyclewatch/*")) == paths_before
    assert collect_sorted_rows(Warehouse(spark, out_dir).read("first"), "doc_id") == [
        (2,),
        (3,),
    ]
