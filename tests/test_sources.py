from __future__ import annotations

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keytally.operators.records import with_source_position, with_source_topic
from keytally.scratch import materialize, materialize_result, new_scratch_path, release
from keytally.sources.batches import BatchTable
from keytally.sources.broker import KafkaTopic
from keytally.sources.catalog import open_topic
from keytally.sources.topics import ORIGIN_HEADER
from keytally.sources.views import KeyedView, ViewSpec
from keytally.streaming.ingest import UPDATE_HEADERS, drop_redeliveries
from tests.builders import (
    START,
    make_df,
    collect_as_dict,
    record,
    collect_sorted_rows,
    make_topic_df,
)


def test_batch_append_is_idempotent_across_writers(spark, tmp_path):
    table, other_table = (
        BatchTable(spark, str(tmp_path / "with space"), "id bigint") for _ in range(2)
    )
    assert (
        collect_sorted_rows(other_table.read())
        == collect_sorted_rows(other_table.read_last())
        == []
    )
    assert table.append(spark.range(2), "first")
    assert not other_table.append(spark.range(9), "first")
    assert other_table.append(spark.range(5, 6), "second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (5,)]
    assert collect_sorted_rows(table.read_last()) == [(5,)]
    assert collect_sorted_rows(table.read_last(before="second")) == [(0,), (1,)]
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="half way"):
        table.append(
            spark.range(16).selectExpr(
                "if(id = 15, raise_error('half way'), id) AS id"
            ),
            "flaky",
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id")
        == [(0,)]
    )
    assert table.append(spark.range(1), "flaky")


def test_view_matches_reference_dict_at_every_version(spark, tmp_path):
    spec = ViewSpec("things", "key int", "value int", merge_every=2)
    rng, expected_states = random.Random(1), [{}]
    for batch_id in range(9):
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample(range(8), 4)
        }
        changes_df = make_df(spark, list(changes.items()), "key int, value int")
        assert KeyedView(spark, str(tmp_path), spec).upsert(
            changes_df, f"b{batch_id}", deleted=F.isnull("value")
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )

    view = KeyedView(spark, str(tmp_path), spec)
    assert not view.upsert(changes_df, "b3")
    assert [
        collect_as_dict(view.read(version)) for version in range(10)
    ] == expected_states
    lookup_keys_df = make_df(spark, [(1,), (1,), (2,)], "key int")
    assert collect_as_dict(view.before("b7", lookup_keys_df)) == {
        key: expected_states[7][key] for key in expected_states[7].keys() & {1, 2}
    }
    assert {Path(file).parts[-3] for file in view.read().inputFiles()} == {
        "batch=7",
        "batch=8",
    }
    assert [Path(path).name for path in view.superseded_paths(3)] == [
        "batch=0",
        "batch=1",
        "batch=2",
        "batch=4",
    ]
    assert collect_as_dict(spark.table(view.register())) == expected_states[9]


@pytest.mark.parametrize(("stride", "tasks"), [(1, 1), (1000, 5), (2**59, 2)])
def test_each_key_is_published_to_one_partition_in_order(
    spark, app, small_pieces, stride, tasks
):
    topic = app.topic("out", headers="n bigint", partitions=3, by_partition=True)
    keys = ["hot", "hot", "hot", None, "", "a", "b", "c", "d"] * 10
    records_df = (
        make_topic_df(spark, [record(key, "v") for key in keys])
        .repartition(tasks)
        .selectExpr(
            "*",
            "log_offset AS n",
            f"(log_offset div 7 - 3) * {stride} AS major",
            "log_offset % 7 AS minor",
        )
    )
    order_cols = ["major", "minor"]
    topic.publish(records_df.limit(0), "nothing", order_cols)
    assert topic.read().count() == 0
    topic.publish(records_df.filter("n < 60"), "first", order_cols)
    partition_offsets = collect_sorted_rows(
        topic.read()
        .groupBy("partition_no")
        .agg(F.sort_array(F.collect_list("log_offset")))
    )
    assert all(offsets == list(range(len(offsets))) for _, offsets in partition_offsets)
    topic.publish(records_df, "first", order_cols)
    topic.publish(records_df.limit(0), "nothing-again", order_cols)
    topic.publish(records_df.filter("n >= 60"), "second", order_cols)

    published_rows = collect_sorted_rows(
        topic.read(), "partition_no", "log_offset", "n", "msg_key", "topic"
    )
    assert sorted(row[2] for row in published_rows) == list(range(90))
    assert len({row[:2] for row in published_rows}) == 90
    assert published_rows == sorted(published_rows, key=lambda row: (row[0], row[2]))
    assert len({(row[0], row[3]) for row in published_rows}) == len(set(keys))
    assert {row[4] for row in published_rows} == {"out"}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_keys_are_broadcast_only_below_size_limit(
    spark, tmp_path, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr("keytally.sources.views._MAX_BROADCAST_BYTES", limit)
    view = KeyedView(
        spark, str(tmp_path), ViewSpec("things", "id bigint", "value bigint")
    )
    view.upsert(spark.range(9).withColumn("value", -F.col("id")), "load")
    matched_df = view.before("next", spark.range(7, 12))
    matched_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_as_dict(matched_df) == {7: -7, 8: -8}


def test_view_works_after_superseded_directories_are_removed(spark, tmp_path):
    spec = ViewSpec("things", "key bigint", "value bigint", merge_every=2)
    full_view = KeyedView(spark, str(tmp_path / "full"), spec)
    for batch_id in range(5):
        full_view.upsert(
            make_df(
                spark,
                [(batch_id, batch_id), (None, batch_id)],
                "key bigint, value bigint",
            ),
            f"b{batch_id}",
        )
    superseded_dirs = [Path(path).name for path in full_view.superseded_paths()]
    assert superseded_dirs
    shutil.copytree(
        tmp_path / "full",
        tmp_path / "trimmed",
        ignore=shutil.ignore_patterns(*superseded_dirs),
    )

    view = KeyedView(spark, str(tmp_path / "trimmed"), spec)
    assert collect_as_dict(
        view.before("b4", make_df(spark, [(None,), (0,)], "key bigint"))
    ) == {None: 3, 0: 0}
    assert not view.upsert(view.read(), "b3")
    assert view.upsert(make_df(spark, [(0, 9)], "key bigint, value bigint"), "b5")
    assert collect_as_dict(view.read()) == {None: 4, 0: 9, 1: 1, 2: 2, 3: 3, 4: 4}


def test_kafka_url_is_parsed_into_consumer_and_producer_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/lines")
    assert (
        topic.consumer_options(500).items()
        >= {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "subscribe": "lines",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "500",
        }.items()
    )
    assert (
        topic.producer_options().items()
        >= {"topic": "lines", "kafka.enable.idempotence": "true"}.items()
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


@pytest.mark.parametrize(
    ("value_type", "value"), [("string", "é"), ("binary", b"\xff\x00")]
)
def test_records_round_trip_through_kafka_connector_format(spark, value_type, value):
    topic = KafkaTopic(
        spark, "unused:9092", "test", value_type, headers="send_id bigint"
    )
    records_df = make_topic_df(
        spark, [record("ключ", value), record(None, None)], value_type
    )
    records_df = records_df.withColumn("send_id", F.col("log_offset") + 2**40)
    broker_metadata = {
        "offset": F.lit(0),
        "partition": F.lit(0),
        "topic": F.lit("test"),
        "timestamp": F.lit(START),
    }
    received_df = topic.to_records(
        topic.to_messages(records_df, ["send_id"]).withColumns(broker_metadata)
    )
    assert received_df.columns == records_df.columns
    assert collect_sorted_rows(received_df.drop("log_offset")) == collect_sorted_rows(
        records_df.drop("log_offset")
    )


@pytest.mark.parametrize("headers", [UPDATE_HEADERS, ORIGIN_HEADER])
def test_redelivered_kafka_batch_is_deduplicated(spark, headers):
    topic = KafkaTopic(spark, "unused:9092", "test", headers=headers)
    updates_df = with_source_position(
        with_source_topic(make_topic_df(spark, [record(key, "same") for key in "aba"]))
    )
    first_batch_df = topic.to_messages(
        updates_df.filter("log_offset < 2"), origin="batch-0"
    )
    second_batch_df = topic.to_messages(
        updates_df.filter("log_offset = 2"), origin="batch-1"
    )
    broker_metadata = {
        "offset": F.lit(0),
        "partition": F.lit(0),
        "topic": F.lit("test"),
        "timestamp": F.lit(START),
    }
    received_df = topic.to_records(
        first_batch_df.union(first_batch_df)
        .union(second_batch_df)
        .withColumns(broker_metadata)
    )
    assert collect_sorted_rows(drop_redeliveries(received_df), "msg_key") == [
        ("a",),
        ("a",),
        ("b",),
    ]


def test_release_deletes_only_scratch_tables_from_current_run(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    scratch_df = materialize(spark.range(3))
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    assert scratch_dir.exists()
    release(external_df, scratch_df)
    assert external_df.count() == 3 and not scratch_dir.exists()


def test_materialize_result_releases_only_intermediate_tables(spark):
    source_df = materialize(spark.range(3))
    intermediate_dfs = []

    def double_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("2 * id AS id")))
        return intermediate_dfs[0]

    assert collect_sorted_rows(materialize_result(double_ids, source_df)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert (
        source_df.count() == 3
        and not Path(
            intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
        ).exists()
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(new_scratch_path(make_stub_session("local[2]"), "x")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "x")
