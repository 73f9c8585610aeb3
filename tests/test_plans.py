"""Tests for physical plan properties that keep the queries efficient at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keytally.operators.ordered import KeyOrder, row_number
from keytally.plans.registry import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str, executed: bool = False) -> str:
        result_df = all_queries()[name](spark, data_dir)
        if executed:
            result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    return explain


def test_parses_payload_once_and_prunes_columns(plan_of):
    plan = plan_of("account_amount_stats")
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<msg_key:string,msg_value:string>" in plan
    assert "PushedFilters: [IsNotNull(msg_key)]" in plan


def test_log_position_audits_do_not_read_payloads(plan_of):
    assert "msg_value" not in plan_of("partition_audit") + plan_of("lateness_report")


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("daily_top_words"))


@pytest.mark.parametrize("name", ["daily_top_words", "trending_words"])
def test_reuses_exchange_to_tokenize_text_once(plan_of, name):
    assert "ReusedExchange" in plan_of(name, executed=True)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("latest_by_key", 1),
        ("overdraft_episodes", 1),
        ("balance_overflow_audit", 1),
        ("views_with_color_as_of", 1),
        ("trailing_minute_page_count", 2),
        ("user_overview", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["overdraft_episodes", "balance_overflow_audit", "custom_fold"]
)
def test_hot_key_splitting_does_not_reparse_payloads(plan_of, small_pieces, name):
    plan = plan_of(name)
    assert "from_json(" not in plan and "msg_value" not in plan
    assert plan.count("FileScan") <= 2 and plan.count("Exchange hashpartitioning") <= 4


def test_ordered_scan_distributes_hot_key_across_tasks(spark, small_pieces):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    numbered_df = KeyOrder.profile(skewed_df, ["key"], ["id"]).annotate(
        skewed_df, number=row_number()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("number"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row[2] for row in partition_stats) == 30_000
    assert max(row[1] for row in partition_stats) < 20_000
