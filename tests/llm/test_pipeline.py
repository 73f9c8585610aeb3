"""Tests that each corpus pipeline stage removes the defects injected for it and leaves other data unchanged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keytally.scratch import materialize
from tests.builders import collect_as_dict, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    edge_case_rows,
    random_prose,
    random_sentence,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {doc_id: random_prose(rng) for doc_id in range(30)}
    footer = random_sentence(rng, 14)
    passage = " ".join(random_sentence(rng) for _ in range(5))
    injected_texts = {
        1: f"{texts[1]}\n{footer}",
        2: f"{texts[2]}\n{footer}",
        3: f"{passage} {texts[3]}",
        4: f"{passage} {texts[4]}",
        40: random_prose(rng).replace(" ", "$$$ "),
        41: None,
        42: texts[5],
        43: texts[6].replace(" ", "  "),
    }
    docs_df = documents(spark, list((texts | injected_texts).items()))
    docs_df = docs_df.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            "kept": F.lit(False),
            "removed": F.lit(7),
        }
    )
    dropped_ids_by_stage = {
        "quality_rules": [40, 41],
        "line_dedup": [42],
        "simhash_near_dedup": [43],
        "substring_dedup": [],
    }
    cleaned_texts_by_stage = {
        "line_dedup": {2: texts[2]},
        "substring_dedup": {4: texts[4]},
    }

    expected, input_dtypes = texts | injected_texts, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids_by_stage[name]
        }
        expected |= cleaned_texts_by_stage.get(name, {})
        actual = collect_as_dict(
            docs_df, "doc_id", "text", "n_chars", "kept", "removed"
        )
        assert (
            actual
            == {
                doc_id: (text, len(text), False, 7) for doc_id, text in expected.items()
            }
            and docs_df.dtypes == input_dtypes
        )
    assert_extra_columns_preserved(docs_df)
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, "unused").collect()
    } == set(expected)


def test_each_stage_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    blank_rows = [row for row in rows if not (row[1] or "").encode().split()]

    def run_stage(stage) -> list[tuple]:
        return collect_sorted_rows(stage(spark, docs_df, "unused"), "doc_id", "text")

    assert run_stage(corpus_pipeline.filter_quality) == [
        max(rows, key=lambda row: len(row[1] or ""))
    ]
    assert run_stage(corpus_pipeline.drop_repeated_lines) == sort_nulls_last(rows)
    assert run_stage(corpus_pipeline.drop_near_copies) == sort_nulls_last(
        set(rows) - set(blank_rows[1:])
    )
    assert run_stage(corpus_pipeline.drop_repeated_passages) == sort_nulls_last(rows)
    assert corpus_pipeline.pack(spark, docs_df, "unused").filter(
        "part = 0 AND batch_id >= 0"
    ).count() == len(rows)


@pytest.mark.parametrize("size", [0, 3])
def test_pipeline_runs_end_to_end(spark, tmp_path, size):
    rng = random.Random(2)
    documents(
        spark, [(doc_id, random_prose(rng)) for doc_id in range(size)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (doc_id,) for doc_id in range(size)
    ]
