"""Compare queries with their reference SQL.

Covers typical, edge-case and empty inputs, hot key splitting, and micro-batch execution.
"""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from keytally.operators.skew import PIECE_ROWS_CONFIG_KEY
from keytally.plans.registry import all_queries
from keytally.plans.sql import sql_for
from keytally.sources.catalog import SCHEMAS
from keytally.sources.tables import BATCH_BYTES_SETTING
from keytally.streaming.application import Application
from keytally.streaming.replay import run_with_crash_and_restart
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in all_queries().items() if sql_for(query)]

EMPTY_INPUT_SENSITIVE_QUERIES = """
    bank_balance global_transaction_stats idle_account_alerts daily_color_standings payment_rollup page_click_depth
    linked_account_groups page_rank heavy_hitter_words account_clusters line_topics page_traffic_forecast
""".split()

STREAMING_QUERIES = """
    word_count favorite_color_count backfill_then_stream bank_balance transaction_stats publish_count_records
    hopping_payment_stats tumbling_page_count hourly_top_pages user_sessions decode_page_views idempotent_ingest
    table_regroup_count count_topic_consumer stream_table_left_join posting_view_interval_join topic_archive
    transaction_stats_changelog unusual_amount_alerts custom_fold_stream page_count_with_grace idle_account_alerts
    word_count_coalesced_changelog materialized_view
""".split()
# These stages read upstream output that may fit in a single batch, so inject the crash in their first batch.
SECOND_STAGES = (
    "favorite_colors",
    "color_counts",
    "value_counts",
    "flushed_word_counts",
)


def check(spark, name: str, data_dir: str | Path) -> None:
    query = all_queries()[name]
    if sql_for(query):
        assert_matches_sql(query(spark, str(data_dir)), sql_for(query), data_dir)
    else:
        assert (
            query(spark, str(data_dir)).collect() == []
        ), "without SQL, only an empty result can be checked"


def check_queries_concurrently(
    request, spark, data_dir: str | Path
) -> dict[str, Future]:
    """Check a test class's selected queries concurrently, since one query underutilizes Spark on small inputs."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


def split_into_files(data_dir: str, output_dir: Path, num_files: int = 3) -> None:
    """Copy each input table to a directory of Parquet files, with its rows in random order."""
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table = table.take(np.random.default_rng(1).permutation(table.num_rows))
        table_dir = output_dir / f"{name}.parquet"
        rows_per_file = table.num_rows // num_files + 1
        table_dir.mkdir()
        for file_index in range(num_files):
            pq.write_table(
                table.slice(file_index * rows_per_file, rows_per_file),
                table_dir / f"{file_index}.parquet",
            )
            os.utime(table_dir / f"{file_index}.parquet", (1e9 + file_index * 1e7,) * 2)


@pytest.fixture(scope="class")
def on_usual_inputs(request, spark, data_dir):
    return check_queries_concurrently(request, spark, data_dir)


@pytest.fixture(scope="class")
def on_odd_inputs(request, spark, odd_dir):
    spark.conf.set(PIECE_ROWS_CONFIG_KEY, "2")
    yield check_queries_concurrently(request, spark, odd_dir)
    spark.conf.unset(PIECE_ROWS_CONFIG_KEY)


@pytest.fixture(scope="class")
def on_empty_inputs(request, spark, odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for file in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), empty_dir / file.name)
    return check_queries_concurrently(request, spark, empty_dir)


@pytest.fixture(scope="class")
def in_batches_with_a_crash(request, spark, odd_dir, tmp_path_factory):
    original_run = Application.run

    def run_with_injected_crash(app, stage, *args, **kwargs):
        num_commits = len(
            list(Path(app.folder).glob(f"progress/{stage}/commits/[0-9]*"))
        )
        crash_batch_id = num_commits if stage in SECOND_STAGES else 1
        assert run_with_crash_and_restart(
            app,
            lambda attempt_app: original_run(attempt_app, stage, *args, **kwargs),
            crash_batch_id,
        )

    split_dir = tmp_path_factory.mktemp("files")
    split_into_files(odd_dir, split_dir)
    # Process one file per micro-batch. Sorted copies of the input also have three files.
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Application, "run", run_with_injected_crash)
        return check_queries_concurrently(request, session, split_dir)


class TestTypicalInputs:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, on_usual_inputs, name):
        on_usual_inputs[name].result()


class TestEdgeCaseInputsWithHotKeySplitting:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, on_odd_inputs, name):
        on_odd_inputs[name].result()


class TestEmptyInputs:
    @pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
    def test_matches_reference_sql_or_is_empty(self, on_empty_inputs, name):
        on_empty_inputs[name].result()


class TestMicroBatchCrashRecovery:
    @pytest.mark.parametrize("name", STREAMING_QUERIES)
    def test_matches_reference_sql(self, in_batches_with_a_crash, name):
        in_batches_with_a_crash[name].result()
