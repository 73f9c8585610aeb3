from __future__ import annotations

import re
from pathlib import Path

import pytest

from keytally.cli import main
from keytally.plans.operations.jobs import OUTPUT_TOPICS
from keytally.plans.registry import all_queries
from keytally.plans.sql import load_sql
from tests.compare import assert_matches_sql, connect

ROOT = Path(__file__).parents[1]


def run(command: str) -> None:
    main(command.split())


def test_outbox_to_balance_end_to_end(spark, tables, tmp_path):
    input_dir = tables / "sf0.001"
    for _ in range(2):
        run(
            f"publish-bank --input {input_dir}/bank_outbox.parquet --output {tmp_path}/in"
        )
        run(
            f"bank-balance --input {tmp_path}/in --output {tmp_path}/out --state {tmp_path}/state"
        )
    run(f"show balances --state {tmp_path}/state --output {tmp_path}/snapshot")
    expected_sql = (
        f"SELECT * EXCLUDE (latest_time) FROM ({load_sql('bank_outbox_to_balance')})"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/snapshot").drop("latest_time"),
        expected_sql,
        input_dir,
    )


def test_run_all_writes_every_output_topic(spark, tables, tmp_path, capsys):
    input_dir = tables / "sf0.001"
    run(
        f"run-all --input {input_dir}/{{}}.parquet --output {tmp_path}/out/{{}} --state {tmp_path}/state"
    )
    assert {path.parent.name for path in tmp_path.glob("out/*/batch=0")} == set(
        OUTPUT_TOPICS
    )
    run(
        f"consume-counts --input {tmp_path}/out/color_counts --state {tmp_path}/consumer"
    )
    run(f"show latest_counts --state {tmp_path}/consumer")
    assert "yellow" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "stored_in", "expected"),
    [
        (
            "add-themes --input DATA/page_views.parquet --themes DATA/user_themes.parquet --state OUT",
            "tables/themed_views",
            "stream_table_left_join",
        ),
        (
            "archive --input DATA/{}.parquet --output OUT/archive --state OUT",
            "archive",
            "all_records",
        ),
        (
            "ingest view_outbox --input DATA/view_outbox.parquet --output OUT/in --state OUT",
            "in",
            "idempotent_ingest",
        ),
        (
            "dead-letters --input DATA/{}.parquet --output OUT/letters",
            "letters",
            "rejected_records",
        ),
        (
            "compact --input DATA/user_themes.parquet --output OUT/themes",
            "themes",
            "compact_topic",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_write_tables_as_plain_parquet(
    spark, tables, tmp_path, command, stored_in, expected
):
    input_dir = tables / "sf0.001"
    sql = load_sql(expected)
    main(
        [
            arg.replace("OUT", str(tmp_path)).replace("DATA/", f"{input_dir}/")
            for arg in command.split()
        ]
    )
    stored_df = spark.read.parquet(str(tmp_path / stored_in))
    assert_matches_sql(
        stored_df.select(connect(input_dir).sql(sql).columns), sql, input_dir
    )


@pytest.mark.parametrize(
    ("command", "view", "expected"),
    [
        ("keep sessions --input SORTED", "sessions", "user_sessions"),
        (
            "pair-postings --input BANK --views SORTED",
            "views_before_postings",
            "posting_view_interval_join",
        ),
    ],
    ids=["sessions", "pairs"],
)
def test_show_reads_multi_batch_view(spark, tables, tmp_path, command, view, expected):
    input_dir = tables / "sf0.001"
    spark.read.parquet(f"{input_dir}/page_views.parquet").repartition(2).write.parquet(
        f"{tmp_path}/shuffled"
    )
    run(f"sort --input {tmp_path}/shuffled --output {tmp_path}/sorted --by-time")
    command = command.replace("SORTED", f"{tmp_path}/sorted").replace(
        "BANK", f"{input_dir}/bank_transactions.parquet"
    )
    run(f"{command} --state {tmp_path} --batch-limit 1")
    assert (tmp_path / "views" / view / "batch=1").exists()
    run(f"show {view} --state {tmp_path} --output {tmp_path}/shown")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/shown"), load_sql(expected), input_dir
    )


def test_show_reports_missing_view(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no view balances"):
        run(f"show balances --state {tmp_path}")


def test_queries_can_be_listed_and_run(spark, tables, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )
    run(f"query latest_by_key --data {tables}/sf0.001 --output {tmp_path}/result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        load_sql("latest_by_key"),
        tables / "sf0.001",
    )


def test_docs_list_every_query():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(all_queries())


def test_readme_python_examples_run(spark, tables, tmp_path):
    run(
        f"publish-bank --input {tables}/sf0.001/bank_outbox.parquet --output {tmp_path}/topics/bank"
    )
    examples = "\n".join(
        re.findall(r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL)
    )
    namespace = {}
    exec(re.sub(r'"(?=topics/|state/)', f'"{tmp_path}/', examples), namespace)
    assert all(
        namespace["app"].view(namespace[spec]).read().count()
        for spec in ("debits", "runs")
    )
