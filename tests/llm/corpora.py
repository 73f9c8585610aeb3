"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_no",
    "id_order",
    "text_hash",
    "place",
    "node",
    "leader",
    "item",
    "block",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "it's  they'LL\n\n 12 3.5 !!  \n",
    "É é İ ß ΟΔΟΣ é ́x",
    "no break    wide 　 a\u0085b \x1c\x1f\x00  ",
    "漢字の文。次の文！ 😀😀 \U00010400 a՘ 1\U00011de0",
    '<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> #*$%& Word, WORD!?" Éa### a.…',
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string").repartition(3, "text")
    return docs_df.select(
        "*",
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS],
        F.lit(None).cast("string").alias("lang"),
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS], "lang")
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [(*CONFLICTING_COLUMNS, None)]


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering edge-case texts, very long texts, a duplicate row, two texts sharing an id, and null ids."""
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(99), 60_000), "x" * 30_000]
    shared_id = first_id + len(texts)
    duplicate_id_rows = [(shared_id, "the same row twice")] * 2 + [
        (shared_id, "another text under that id")
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_rows,
        (None, "a text without an id"),
        (None, None),
    ]


def word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "ish", "und"],
            k=rng.randint(1, 4),
        )
    )


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(word(rng) for _ in range(num_words)).capitalize() + "."


def random_prose(rng: random.Random, num_words: int = 120) -> str:
    """Generate random text with three twelve-word sentences per line."""
    return "\n".join(
        " ".join(random_sentence(rng) for _ in range(3))
        for _ in range(max(1, num_words // 36))
    )


def sort_in_corpus_order(spark: SparkSession, rows: list[tuple]) -> list[tuple]:
    """Sort rows by id with nulls last, breaking ties by text hash."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    return [
        tuple(row)
        for row in docs_df.orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text")
        ).collect()
    ]


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def min_component_ids(ids: list, is_linked) -> list:
    """Return the minimum id in each index's connected component, or None if all of the component's ids are null."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
