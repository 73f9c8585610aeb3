"""Validate queries that have no SQL equivalent using exact results, round trips and held-out data."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from keytally.plans.bank import queries as bank
from keytally.plans.pages import queries as pages
from keytally.plans.payments import queries as payments
from keytally.plans.sql import load_sql
from keytally.plans.words import queries as words
from keytally.plans.words import subjects
from tests.builders import collect_as_dict, record, collect_sorted_rows, make_topic_df
from tests.compare import connect
from tests.test_graphs import exact_page_ranks

TRAINING_FILTER = "log_time < TIMESTAMP '2024-03-15'"


@pytest.fixture(scope="module", params=["usual", "odd"])
def data_dir(request, data_dir, odd_dir) -> str:
    return data_dir if request.param == "usual" else odd_dir


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return a function that runs SQL against the raw and decoded input tables."""
    connection = connect(data_dir)
    for name in ("line_words", "postings", "payments", "views", "moves"):
        connection.execute(f"CREATE TABLE {name} AS {load_sql(name)}")
    return lambda sql: connection.sql(sql).fetchall()


def test_heavy_hitters(spark, data_dir, exact):
    exact_counts = Counter(
        dict(exact("SELECT word, count(*) FROM line_words GROUP BY word"))
    )
    num_words = exact_counts.total()
    estimates = collect_as_dict(words.heavy_hitter_words(spark, data_dir))
    assert estimates.keys() >= {
        word for word, count in exact_counts.items() if count >= 0.002 * num_words
    }
    for word, (estimate, total) in estimates.items():
        assert (
            total == num_words
            and exact_counts[word] >= 0.001 * num_words
            and abs(estimate - exact_counts[word]) <= 0.001 * num_words
        )


def test_word_frequencies(spark, data_dir, exact):
    exact_counts = Counter(
        dict(exact("SELECT word, count(*) FROM line_words GROUP BY word"))
    )
    num_words = exact_counts.total()
    estimates = collect_as_dict(words.approx_word_frequency(spark, data_dir))
    assert estimates.keys() == exact_counts.keys() and {
        total for _, total in estimates.values()
    } == {num_words}
    errors = np.array(
        [estimate - exact_counts[word] for word, (estimate, _) in estimates.items()]
    )
    assert errors.min() >= 0 and np.mean(errors <= max(1, 0.0001 * num_words)) >= 0.99


def test_subject_model_recovers_synthetic_vocabularies(spark):
    rng = random.Random(1)
    vocabularies = [
        [f"{subject}{i}" for i in range(8)] for subject in ("sea", "law", "art", "gym")
    ]
    texts = [
        " ".join(["The", "of", *rng.choices(rng.choice(vocabularies), k=6)])
        for _ in range(1200)
    ]
    lines_df = make_topic_df(
        spark,
        [record(None, text) for text in [*texts, None, "", "?!", "sea1 sea2 " * 100]],
    )
    top_words = defaultdict(list)
    for subject, word in collect_sorted_rows(
        subjects.top_words_by_subject(subjects.assign_subjects(lines_df, 4), 8),
        "subject_no",
        "word",
    ):
        top_words[subject].append(word)
    assert sorted(top_words.values()) == sorted(vocabularies)


def test_subject_model_recovers_eight_subjects_from_large_vocabulary(spark):
    rng = random.Random(2)
    vocabularies = [[f"s{subject}_{i}" for i in range(2500)] for subject in range(8)]
    stop_words = ["the", "of", "and", "a", "to"]
    texts = [
        " ".join(
            rng.choices(stop_words, k=4) + rng.choices(rng.choice(vocabularies), k=8)
        )
        for _ in range(20_000)
    ]
    top_word_prefixes = defaultdict(set)
    assigned_df = subjects.assign_subjects(
        make_topic_df(spark, [record(None, text) for text in texts])
    )
    for subject, word in collect_sorted_rows(
        subjects.top_words_by_subject(assigned_df), "subject_no", "word"
    ):
        top_word_prefixes[subject].add(word.partition("_")[0])
    assert sorted(map(sorted, top_word_prefixes.values())) == [
        [f"s{subject}"] for subject in range(8)
    ]


def test_subject_model_assigns_rare_words_but_not_isolated_words(spark):
    texts, rare_words = ["alone"], ["sea_rare", "law_rare"]
    for subject in ("sea", "law"):
        common_words = [f"{subject}{i}" for i in range(10)] * 5
        texts += [
            " ".join([*common_words, *[f"{subject}_{line}_{i}" for i in range(100)]])
            for line in range(505)
        ] * 3
        texts += [
            " ".join([*common_words, f"{subject}_rare"]),
            f"{subject}_rare",
            f"{subject}0",
        ]
    assigned_df = subjects.assign_subjects(
        make_topic_df(spark, [record(None, text) for text in texts]), 2
    )
    subject_by_word = dict(
        assigned_df.filter("array_size(words) = 1")
        .selectExpr("words[0]", "subject_no")
        .collect()
    )
    assert [subject_by_word[word] for word in rare_words] == [
        subject_by_word["sea0"],
        subject_by_word["law0"],
    ]
    assert {subject_by_word[word] for word in rare_words} == {1, 2} and subject_by_word[
        "alone"
    ] is None


def test_top_words_have_consecutive_ranks_and_valid_counts(spark, data_dir, exact):
    exact_counts = dict(exact("SELECT word, count(*) FROM line_words GROUP BY word"))
    ranks = defaultdict(list)
    reported_counts = Counter()
    for subject, rank, word, occurrences, _ in collect_sorted_rows(
        words.line_topics(spark, data_dir)
    ):
        ranks[subject].append(rank)
        reported_counts[word] += occurrences
    assert ranks == dict.fromkeys(range(1, 9), list(range(1, 11)))
    assert all(
        0 < count <= exact_counts[word] for word, count in reported_counts.items()
    )


def test_page_viewers(spark, data_dir, exact):
    page_stats = exact(
        "SELECT page, count(*), count(DISTINCT user_id) FROM views WHERE is_long GROUP BY page"
    )
    expected = {
        page: (views, pytest.approx(viewers, rel=0.05, abs=1))
        for page, views, viewers in page_stats
    }
    assert collect_as_dict(pages.approx_page_viewers(spark, data_dir)) == expected


def test_rolling_active_users(spark, data_dir, exact):
    daily_stats = exact(
        """SELECT log_time::DATE AS day, count(*), count(DISTINCT user_id), list(DISTINCT user_id)
           FROM views WHERE user_id IS NOT NULL GROUP BY day"""
    )
    expected = {}
    for day, views, daily_users, _ in daily_stats:
        weekly_users = len(
            {
                user
                for row in daily_stats
                if 0 <= (day - row[0]).days < 7
                for user in row[3]
            }
        )
        expected[day] = (
            views,
            pytest.approx(daily_users, rel=0.05),
            pytest.approx(weekly_users, rel=0.05),
        )
    assert (
        collect_as_dict(pages.approx_rolling_active_users(spark, data_dir)) == expected
    )


def test_amount_percentiles(spark, data_dir, exact):
    daily_rows = exact(
        "SELECT log_time::DATE, list(amount) FROM payments GROUP BY 1 ORDER BY 1"
    )
    amounts = {day: np.array(values) for day, values in daily_rows}
    rows = collect_sorted_rows(payments.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (day, pct, len(amounts[day])) for day in amounts for pct in (50, 90, 99)
    ]
    for day, pct, num_payments, amount in rows:
        assert amount in amounts[day]
        assert np.sum(amounts[day] < amount) <= (pct / 100 + 0.005) * num_payments + 1
        assert np.sum(amounts[day] <= amount) >= (pct / 100 - 0.005) * num_payments - 1


def test_published_payments_round_trip(spark, data_dir, exact):
    outbox_rows = exact(
        "SELECT DISTINCT send_id, transaction_id, amount, epoch_us(created_at) // 1000 FROM payment_outbox"
    )
    published = collect_as_dict(payments.publish_payment_transactions(spark, data_dir))
    assert len(published) == len(outbox_rows)
    for send_id, transaction_id, amount, epoch_ms in outbox_rows:
        key, value, parsed_amount, time_text = published[send_id]
        expected_amount = (
            amount if amount is not None and math.isfinite(amount) else None
        )
        assert list(json.loads(value).items()) == [
            ("amount", expected_amount),
            ("time", time_text),
        ]
        assert (key, parsed_amount) == (transaction_id, expected_amount)
        assert round(datetime.fromisoformat(time_text).timestamp() * 1000) == epoch_ms


def test_rekeying_partitions_by_page_and_assigns_offsets_in_time_order(
    spark, data_dir, exact, small_pieces
):
    rows = collect_sorted_rows(pages.rekey_page_views(spark, data_dir))
    partition_by_page = {row[2]: row[4] for row in rows}
    next_offset, expected = Counter(), []
    sorted_views = exact(
        "SELECT partition_no, log_offset, page FROM views WHERE is_long ORDER BY log_time, 1, 2"
    )
    for *position, page in sorted_views:
        expected.append(
            (
                *position,
                page,
                "0",
                partition_by_page[page],
                next_offset[partition_by_page[page]],
            )
        )
        next_offset[partition_by_page[page]] += 1
    assert rows == sorted(expected)


def test_rekeying_distributes_pages_across_all_partitions(spark, tables):
    rekeyed_df = (
        pages.rekey_page_views(spark, str(tables / "sf0.1"))
        .select("new_partition", "msg_key")
        .distinct()
    )
    page_counts = collect_as_dict(rekeyed_df.groupBy("new_partition").count())
    assert (
        page_counts.keys() == set(range(16))
        and max(page_counts.values()) <= sum(page_counts.values()) / 8
    )


def test_page_rank(spark, data_dir, exact):
    transitions = exact("SELECT from_page, to_page FROM moves")
    out_counts, in_counts = map(Counter, zip(*transitions))
    ranks = exact_page_ranks(
        [page for (page,) in exact("SELECT DISTINCT page FROM views")],
        Counter(transitions),
    )
    expected = {
        page: (in_counts[page], out_counts[page], pytest.approx(rank, rel=1e-3))
        for page, rank in ranks.items()
    }
    assert collect_as_dict(pages.page_rank(spark, data_dir)) == expected


def test_account_clusters(spark, data_dir, exact):
    expected = exact(
        """SELECT account, ln(count(*)), avg(ln(1 + abs(amount::DOUBLE))), avg((amount < 0)::INTEGER)
           FROM postings GROUP BY account ORDER BY account"""
    )
    rows = collect_sorted_rows(bank.account_clusters(spark, data_dir))
    assert [row[0] for row in rows] == [row[0] for row in expected]
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert np.allclose(features, [row[1:] for row in expected]) and set(labels) == {
        0,
        1,
        2,
        3,
    }
    points = features / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_long_view_prediction_beats_base_rate(spark, data_dir, exact):
    ((base_rate,),) = exact(
        f"SELECT avg(is_long::INTEGER) FROM views WHERE {TRAINING_FILTER}"
    )
    rows = collect_sorted_rows(pages.long_view_prediction(spark, data_dir))
    held_out = exact(
        f"SELECT partition_no, log_offset, is_long FROM views WHERE NOT {TRAINING_FILTER} ORDER BY ALL"
    )
    assert [row[:3] for row in rows] == held_out and all(0 < row[3] < 1 for row in rows)

    def log_loss(probabilities) -> float:
        return -np.mean(
            [math.log(p if row[2] else 1 - p) for row, p in zip(rows, probabilities)]
        )

    assert log_loss(row[3] for row in rows) <= 0.95 * log_loss([base_rate] * len(rows))


def test_next_page_prediction_beats_popularity_baseline(spark, data_dir, exact):
    target_counts = Counter(
        dict(
            exact(
                f"SELECT to_page, count(*) FROM moves WHERE {TRAINING_FILTER} GROUP BY 1"
            )
        )
    )
    rows = collect_sorted_rows(pages.next_page_prediction(spark, data_dir))
    held_out = exact(
        f"SELECT * EXCLUDE (log_time) FROM moves WHERE NOT {TRAINING_FILTER} ORDER BY ALL"
    )
    assert [row[:4] for row in rows] == held_out
    assert all(
        len(set(row[4]) & target_counts.keys()) == len(row[4]) == 3 for row in rows
    )
    popular_pages = {page for page, _ in target_counts.most_common(3)}
    assert sum(row[3] in row[4] for row in rows) >= 2 * sum(
        row[3] in popular_pages for row in rows
    )


def test_traffic_forecast_beats_naive_baseline(spark, data_dir, exact):
    daily_counts = exact(
        "SELECT page, log_time::DATE, count(*) FROM views WHERE is_long GROUP BY ALL"
    )
    views = Counter({(page, day): n for page, day, n in daily_counts})
    forecast_days = [date(2024, 3, day) for day in (15, 16, 17)]
    training_pages = sorted({page for page, day in views if day < forecast_days[0]})
    rows = collect_sorted_rows(pages.page_traffic_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (page, day, views[page, day])
        for page in training_pages
        for day in forecast_days
    ]
    assert all(0 <= row[3] < math.inf for row in rows)
    baseline_error = sum(
        abs(actual - views[page, date(2024, 3, 14)]) for page, _, actual, _ in rows
    )
    assert sum(abs(actual - forecast) for *_, actual, forecast in rows) < baseline_error
