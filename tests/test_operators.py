"""Compare batch operators with brute-force implementations on data with hot, null and empty keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import functions as F

from keytally.operators import ordered
from keytally.operators.aggregates import (
    aggregate,
    count,
    max_measure,
    lowest,
    running_aggregate,
    top_n_per_group,
    total,
)
from keytally.operators.folds import Fold, fold_by_key
from keytally.operators.joins import as_of_join, interval_join, lookup_join
from keytally.operators.ordered import KeyOrder
from keytally.operators.records import as_table
from keytally.operators.sketches import (
    FREQUENT_ITEMS_SCHEMA,
    CountMin,
    distinct_sketch,
    update_frequent_items,
)
from keytally.operators.skew import HotKeys
from keytally.plans.bank.reports import balances_without_overdraft
from keytally.plans.pages.audience import build_viewing_habits_fold
from keytally.scratch import materialize
from keytally.sources.batches import empty_frame
from tests.builders import (
    time_at,
    make_df,
    collect_as_dict,
    posting,
    record,
    collect_sorted_rows,
    make_topic_df,
)

EVENT_SCHEMA = "id bigint, key string, time timestamp, value bigint"


def skewed_events(size: int = 600, seed: int = 1) -> list[tuple]:
    """Generate events where about a third share one key and about half share one timestamp."""
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 4 + [""] * 3 + [f"k{i}" for i in range(13)]
    return [
        (
            i * 2**33,
            rng.choice(keys) if i % 10 else f"once{i}",
            time_at(rng.choice([500, rng.randrange(1000)])),
            rng.choice([None, *range(-3, 6)]),
        )
        for i in rng.sample(range(size), size)
    ]


def in_order(events: list[tuple]) -> dict[str, list[tuple]]:
    events_by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: (event[2], event[0])):
        events_by_key[event[1]].append(event)
    return events_by_key


@pytest.fixture(params=["whole", "cut"])
def is_cut(request) -> bool:
    if request.param == "cut":
        request.getfixturevalue("small_pieces")
    return request.param == "cut"


def test_hot_keys_split_evenly_with_tied_timestamps(spark, small_pieces):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "timestamp_seconds(0) AS time", "id"
    )
    hot_keys = HotKeys.find(df, ["key"], ["time", "id"])
    bucketed_df = hot_keys.with_piece(df.filter(hot_keys.is_hot()), "piece")
    buckets = collect_sorted_rows(
        bucketed_df.groupBy("key", "piece").agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert {bucket[0] for bucket in buckets} == {-1}
    assert [bucket[1] for bucket in buckets] == list(range(len(hot_keys.cuts) + 1))
    assert all(
        previous[3] < current[2] for previous, current in zip(buckets, buckets[1:])
    )
    assert max(bucket[4] for bucket in buckets) < 60_000 / 8 / 3


def test_small_inputs_are_not_split(spark):
    assert not HotKeys.find(
        make_df(spark, skewed_events(), EVENT_SCHEMA), ["key"], ["id"]
    ).cuts


def test_window_functions(spark, is_cut):
    events = skewed_events()
    df = make_df(spark, events, EVENT_SCHEMA)
    key_order = KeyOrder.profile(df, ["key"], ["time", "id"])
    assert bool(key_order.hot.cuts) == is_cut
    result_df = key_order.annotate(
        df,
        number=ordered.row_number(),
        sum=ordered.running_sum("value"),
        max=ordered.running_max("value"),
        all=ordered.key_total("value"),
        five=ordered.last_non_null(F.when(F.col("value") == 5, F.col("id"))),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        is_last=ordered.is_last(),
    )
    expected = {}
    for group in in_order(events).values():
        values = [event[3] for event in group]
        non_null_values = [value for value in values if value is not None]
        for i, event in enumerate(group):
            prefix_values = [value for value in values[: i + 1] if value is not None]
            matching_ids = [None] + [
                other[0] for other in group[: i + 1] if other[3] == 5
            ]
            lag_and_lead = [None, *values][i], [*values, None][i + 1]
            aggregates = (
                sum(prefix_values),
                max(prefix_values, default=None),
                sum(non_null_values) if non_null_values else None,
            )
            expected[event[0]] = (
                i + 1,
                *aggregates,
                matching_ids[-1],
                *lag_and_lead,
                event is group[-1],
            )
    assert collect_as_dict(result_df.drop("key", "time", "value")) == expected


def test_incremental_aggregation_matches_full_recompute(spark, is_cut):
    df = make_df(spark, skewed_events(), EVENT_SCHEMA)
    measures = {
        "n": count(),
        "sum": total("value"),
        "max": max_measure("value", 0),
        "min": lowest("value"),
    }
    initial_df = df.filter(F.col("id") < 2**41)
    new_df = df.filter(F.col("id") >= 2**41)
    state_df = aggregate(initial_df, ["key"], measures)
    assert collect_sorted_rows(
        aggregate(new_df, ["key"], measures, state_df)
    ) == collect_sorted_rows(aggregate(df, ["key"], measures))
    key_order = KeyOrder.profile(df, ["key"], ["id"])
    incremental_df = running_aggregate(new_df, key_order, measures, state_df).filter(
        "id IS NOT NULL"
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        running_aggregate(df, key_order, measures).filter(F.col("id") >= 2**41)
    )


def test_top_n_per_group_breaks_ties(spark):
    df = make_df(
        spark,
        [("a", "x", 1), ("a", "z", 2), ("a", "y", 2), ("b", "x", 1)],
        "g string, item string, n int",
    )
    top_df = top_n_per_group(df, ["g"], [F.desc("n"), "item"], 2)
    assert collect_sorted_rows(top_df, "g", "rank_no", "item") == [
        ("a", 1, "y"),
        ("a", 2, "z"),
        ("b", 1, "x"),
    ]


def test_as_table_keeps_latest_offset_and_applies_tombstones(spark):
    records = [
        *(
            record("a", "x", seconds=9),
            record("b", "y"),
            record("a", "z"),
            record("b", None),
        ),
        *(record("c", None), record("c", ""), record(None, "x"), record("d", None)),
    ]
    assert collect_as_dict(
        as_table(make_topic_df(spark, records)), "msg_key", "msg_value"
    ) == {"a": "z", "c": ""}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(spark, is_cut, how):
    events = skewed_events()
    labels = {"hot": "h", "": "e", "k1": "one", "absent": "x"}
    df = make_df(spark, events, EVENT_SCHEMA)
    lookup_df = make_df(
        spark, [*labels.items(), (None, "never")], "key string, label string"
    )
    joined_df = lookup_join(df, lookup_df, HotKeys.find(df, ["key"]), how)
    expected = {
        event[0]: labels.get(event[1])
        for event in events
        if how == "left" or event[1] in labels
    }
    assert collect_as_dict(joined_df, "id", "label") == expected


def test_as_of_join(spark, is_cut):
    events = skewed_events()
    changes = skewed_events(90, seed=2)
    df = make_df(spark, events, EVENT_SCHEMA).drop("value")
    joined_df = as_of_join(
        df, make_df(spark, changes, EVENT_SCHEMA), "key", ["time", "id"], ["value"]
    )
    history = in_order([change for change in changes if change[1] is not None])
    expected = {
        event_id: [
            None,
            *(change[3] for change in history[key] if change[2] <= event_time),
        ][-1]
        for event_id, key, event_time, _ in events
    }
    assert collect_as_dict(joined_df, "id", "value") == expected


def test_interval_join(spark, is_cut):
    left_events = skewed_events(150)
    right_events = skewed_events(200, seed=2)
    joined_df = interval_join(
        make_df(spark, left_events, EVENT_SCHEMA).selectExpr(
            "id AS a", "key", "time AS a_time"
        ),
        make_df(spark, right_events, EVENT_SCHEMA).selectExpr(
            "id AS b", "key", "time AS b_time"
        ),
        "key",
        "a_time",
        "b_time",
        timedelta(seconds=30),
    )
    expected = [
        (a[0], b[0])
        for a in left_events
        for b in right_events
        if a[1] is not None
        and a[1] == b[1]
        and 0 <= (a[2] - b[2]).total_seconds() <= 30
    ]
    assert collect_sorted_rows(joined_df, "a", "b") == sorted(expected)


def test_fold_without_merge_processes_all_rows_in_order(spark, is_cut):
    def update_digest(state: tuple, event_id: int, value: int | None) -> tuple:
        return (state[0] * 31 + event_id + (value or 0)) % 2**61, state[1] + 1

    events = skewed_events(220)
    fold = Fold("digest bigint, n int", (7, 0), ["id", "value"], update_digest)
    initial_states = {"hot": (2**60 + 1, 5), "k1": (1, 1), "only stored": (3, 3)}
    state_df = make_df(
        spark,
        [(key, *state) for key, state in initial_states.items()],
        "key string, digest bigint, n int",
    )
    folded_df = fold_by_key(
        make_df(spark, events, EVENT_SCHEMA), ["key"], ["time", "id"], fold, state_df
    )
    expected = initial_states | {
        key: reduce(
            lambda state, event: fold.step(state, event[0], event[3]),
            group,
            initial_states.get(key, fold.initial),
        )
        for key, group in in_order(events).items()
    }
    assert collect_as_dict(folded_df) == expected


def test_prefix_sum_until_first_rejection_matches_sequential_fold(spark, small_pieces):
    amounts_by_account = {
        "saver": [-1, 0, *[3, -1] * 30],
        "runs dry": [100, *[-1] * 25, -76, -75, *[5] * 30],
        "always at zero": [2, -2] * 25,
        "small": [1, -2],
    }
    records = [
        posting(account, amount)
        for account, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    expected = {
        "saver": (61, 1, 60),
        "runs dry": (57, 1, 150),
        "always at zero": (50, 0, 0),
        "small": (1, 1, 1),
    }
    invalid_records = [record("saver", "{")] * 30 + [posting(None, 1)] * 30
    assert (
        collect_as_dict(
            balances_without_overdraft(
                make_topic_df(spark, [*records, *invalid_records])
            )
        )
        == expected
    )


def test_hot_account_fold_processes_only_new_running_minimums(
    spark, small_pieces, monkeypatch
):
    rng = random.Random(3)
    amounts_by_account = {"hot": [-1, *[3, -3] * 100]}
    amounts_by_account |= {
        f"drift {drift}": [rng.randint(-9, 9) + drift for _ in range(60)]
        for drift in range(-3, 3)
    }
    expected, folded_row_counts = {}, {}
    for account, amounts in amounts_by_account.items():
        accepted = []
        for amount in amounts:
            if sum(accepted) + amount >= 0:
                accepted.append(amount)
        expected[account] = (len(accepted), len(amounts) - len(accepted), sum(accepted))

    def spy_fold_by_key(df, *args):
        folded_row_counts.update(df.groupBy("account").count().collect())
        return fold_by_key(df, *args)

    monkeypatch.setattr("keytally.plans.bank.reports.fold_by_key", spy_fold_by_key)
    records = [
        posting(account, amount)
        for account, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    assert (
        collect_as_dict(balances_without_overdraft(make_topic_df(spark, records)))
        == expected
    )
    assert folded_row_counts["hot"] == 1


def test_job_count_does_not_scale_with_hot_account_rejections(spark, small_pieces):
    def count_jobs(job_group: str, amounts: list[int]) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        balances_without_overdraft(
            make_topic_df(spark, [posting("hot", amount) for amount in amounts])
        ).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_jobs("many refusals", [1, -999] * 100)
        <= count_jobs("one refusal", [1, -999, *[1] * 198]) + 1
    )


def test_merging_partial_states_matches_sequential_fold(spark, small_pieces):
    df = make_df(spark, skewed_events(), EVENT_SCHEMA).selectExpr(
        "key",
        "id",
        "coalesce(value, 0) AS duration",
        "key <=> '' OR coalesce(value, 0) > -3 AS is_long",
    )
    fold = build_viewing_habits_fold(0.9)
    merged = collect_as_dict(fold_by_key(df, ["key"], ["id"], fold))
    sequential = collect_as_dict(
        fold_by_key(df, ["key"], ["id"], replace(fold, merge=None))
    )
    assert merged == {key: pytest.approx(state) for key, state in sequential.items()}


def test_frequent_items_error_bounds_hold_across_batches(spark):
    rng, capacity = random.Random(3), 6
    skewed_items = [f"w{int(rng.paretovariate(0.6))}" for _ in range(300)]
    batches = [skewed_items, [], [f"once{i}" for i in range(90)], ["late"] * 200]
    summary_df = empty_frame(spark, FREQUENT_ITEMS_SCHEMA)
    for batch in batches:
        items_df = make_df(spark, [(item,) for item in batch], "item string")
        summary_df = materialize(update_frequent_items(summary_df, items_df, capacity))
    exact_counts = Counter(item for batch in batches for item in batch)
    ((num_items, counters),) = summary_df.collect()
    estimates = {counter.item: counter.estimate for counter in counters}
    assert num_items == exact_counts.total() and len(estimates) <= capacity
    assert all(
        0 <= exact_count - estimates.get(item, 0) <= num_items / (capacity + 1)
        for item, exact_count in exact_counts.items()
    )


def test_count_min_never_underestimates_and_handles_unseen_items(spark):
    items = [f"w{i % 40}" for i in range(400)]
    df = make_df(spark, [(item,) for item in items], "item string")
    count_min = CountMin(width=16, depth=3)
    sketch_df = materialize(count_min.build(df.groupBy("item").count(), "item"))
    estimates = collect_as_dict(
        count_min.estimate(
            sketch_df, df.union(make_df(spark, [("new",)], "item string")), "item"
        )
    )
    assert sketch_df.count() <= 48
    assert estimates.pop("new") >= 0 and all(
        10 <= estimate <= 400 for estimate in estimates.values()
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = make_df(
        spark, [(1, ""), (1, "a"), (1, "a"), (1, None), (2, None)], "g int, user string"
    )
    assert collect_as_dict(
        df.groupBy("g").agg(F.hll_sketch_estimate(distinct_sketch("user")))
    ) == {1: 2, 2: 0}
