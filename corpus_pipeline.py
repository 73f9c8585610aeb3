"""Turn raw documents into padded training batches: quality filtering, three deduplication stages, and packing.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is materialized as Parquet and read back
as the next stage's ``docs`` to avoid recomputation. Every stage but the last preserves its input columns.
Nulls in columns other than ``text`` pass through, a null ``doc_id`` sorts last, long texts are not
truncated, and empty input produces empty output. Extra columns are preserved regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.dedup.lines import remove_repeated_lines
from keytally.llm.dedup.ranges import DOCUMENT_KEY_COLUMNS, document_key, join_decisions
from keytally.llm.dedup.sentences import remove_repeated_spans
from keytally.llm.dedup.simhash import group_by_simhash
from keytally.llm.quality.rules import score_quality
from keytally.llm.queries import read_documents, training_batches
from keytally.llm.support.rows import pack_row, row_no, unpack_row
from keytally.scratch import materialize_result, release
from keytally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Does not deduplicate rows."""
    # Persist only the keys with the scores to avoid leaving a copy of the texts in the shared directory.
    keyed_df = docs.select(pack_row(docs), *document_key(), "text")
    scored_df, _ = score_quality(keyed_df, keep=DOCUMENT_KEY_COLUMNS)
    return unpack_row(
        join_decisions(
            keyed_df,
            scored_df.filter("NOT kept").select(*DOCUMENT_KEY_COLUMNS).distinct(),
            "left_anti",
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result.

    Texts that were already null or empty are kept. Rows with the same id and text get the same result.
    """
    return _apply_text_removal(docs, remove_repeated_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row with the lowest id in each near-duplicate group. Texts without words form one group."""
    keyed_df = docs.select(pack_row(docs), *document_key(), "doc_id", "text")
    groups_df = group_by_simhash(
        keyed_df, shingle_words=3, max_distance=3, keep=DOCUMENT_KEY_COLUMNS
    )
    # Duplicate rows share a key, so keep the first row per key. The join reuses this shuffle.
    deduplicated_df = (
        keyed_df.select("row", *DOCUMENT_KEY_COLUMNS, row_no())
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.min_by("row", "row_no").alias("row"))
    )
    return unpack_row(
        join_decisions(
            deduplicated_df,
            groups_df.filter("kept").select(*DOCUMENT_KEY_COLUMNS),
            "inner",
        )
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and drop documents left blank as a result.

    Texts that were already null or empty are kept. Rows with the same id and text get the same result.
    """
    return _apply_text_removal(docs, remove_repeated_spans)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to batch positions. A null or empty text yields only the end token."""
    return training_batches(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the directory ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        materialized_df = materialize_result(stage, spark, docs, sf_dir)
        release(docs)
        docs = materialized_df
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", help="the folder that holds documents.parquet", required=True
    )
    parser.add_argument("--output", help="a new folder for the batches", required=True)
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus the full row as a struct so operator output cannot overwrite it."""
    return docs.select("doc_id", "text", pack_row(docs))


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text removal operator, drop rows it leaves blank, and update ``n_chars`` for modified rows."""
    cleaned_df = remove_fn(
        _to_operator_input(docs).withColumn(
            "row", F.col("row").withField("text", F.lit(""))
        )
    )
    is_unchanged = F.size("removed") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unpack_row(
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


if __name__ == "__main__":
    main()
