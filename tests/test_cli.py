"""End-to-end tests that run every job through the CLI."""

import json

import pytest
from tests.support import assert_same_table, collect_sorted_rows, run_sql
from ticketlake.cli import EXIT_CHECKS_FAILED, main
from ticketlake.definitions import load_sql_definition
from ticketlake.sources.stored import StoredTable, open_queue_table, ticket_table
from ticketlake.streaming import monitoring


@pytest.fixture
def small_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to a sample table path and ``./name`` to a temporary path."""

    def expand_arg(arg):
        if arg.startswith("@"):
            return f"{small_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg) if arg.startswith("./") else arg

    return lambda command: main([expand_arg(arg) for arg in command.split()])


def test_mail_ingestion_through_reports_and_exports(spark, run, tmp_path):
    commands = [
        "start-table --table ./tickets --source @tickets",
        "mail-to-messages --source @mails --archive ./archive --output ./topic --checkpoint ./c1",
        "ingest-messages --source ./topic --format mailed --table ./tickets --checkpoint ./c2"
        " --run-time 2030-01-01T00:00",
        "compact --table ./tickets --cluster-by year_cloture client",
        "report-pack --source ./tickets --output ./pack --years 2025 --periods S2 --reports sla_compliance",
        "export-workbooks --source ./tickets --output ./books --years 2025 --periods S2",
        "export-records --source ./tickets --output ./records --years 2025 --periods S2",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    period_df = (
        ticket_table(spark, tmp_path / "tickets")
        .read()
        .where("year_cloture = 2025 AND month(date_cloture) > 6")
    )
    assert not period_df.where("year(ingestion_timestamp) = 2030").isEmpty()
    with_client_df = period_df.where("client IS NOT NULL")
    assert spark.read.json(str(tmp_path / "records")).count() == period_df.count() > 0
    assert collect_sorted_rows(
        StoredTable(spark, tmp_path / "pack" / "reports").read().groupBy().sum("n")
    ) == [(with_client_df.count(),)]
    assert (
        len(list((tmp_path / "books").glob("*.xlsx")))
        == with_client_df.select("client").distinct().count()
    )


def test_edit_and_merge_commands(spark, run, small_dir, tmp_path):
    commands = [
        "start-table --table ./tickets --source @tickets",
        "start-table --table ./queue --source @edit_queue",
        "review-edits --source @edit_decisions --table ./tickets --queue ./queue",
        "submit-edits --source @edit_requests --table ./tickets --queue ./queue",
        "merge-columns --source @ticket_updates --table ./tickets --mode replace",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    expected = run_sql(load_sql_definition("edit_review"), small_dir)
    journal_df = (
        open_queue_table(spark, tmp_path / "queue").companion("decisions").read()
    )
    assert_same_table(journal_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "open_table", "definition"),
    [
        (
            "sla-counts --source @ticket_updates --snapshot @tickets",
            monitoring.sla_count_table,
            "live_sla_counts",
        ),
        (
            "breach-alerts --source @ticket_updates --snapshot @tickets",
            monitoring.alert_table,
            "breach_alert_stream",
        ),
        (
            "feed-health --source @ticket_messages",
            monitoring.feed_health_table,
            "feed_health_hourly",
        ),
        (
            "follow-decisions --source @edit_decisions --queue @edit_queue --snapshot @tickets",
            ticket_table,
            "approved_edit_stream",
        ),
    ],
)
def test_streaming_jobs_match_sql_definitions(
    spark, run, small_dir, tmp_path, job, open_table, definition
):
    assert run(f"{job} --output ./out --checkpoint ./checkpoint") == 0
    assert_same_table(
        open_table(spark, tmp_path / "out").read(),
        run_sql(load_sql_definition(definition), small_dir),
    )


def test_failed_checks_set_exit_code(run, small_dir, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "teams.csv").write_text("team\nnord\n")
    # The sample data contains tickets that predate the calendar dimension.
    assert (
        run("build-warehouse --source @tickets --warehouse ./warehouse --unique-keys")
        == EXIT_CHECKS_FAILED
    )
    assert run("refresh-fact --source @ticket_updates --warehouse ./warehouse") == 0
    assert run("refresh-lookups --source ./csv --output ./lookups") == 0
    assert run("start-table --table ./tickets --source @tickets") == 0
    assert (
        run("refresh --source @mails --table ./tickets --lookups ./csv --lake ./lake")
        == EXIT_CHECKS_FAILED
    )
    for column, exit_code in (("numero_ticket", 0), ("client", EXIT_CHECKS_FAILED)):
        check = {
            "name": "filled",
            "table": "t",
            "kind": "not_null",
            "arguments": {"column": column},
        }
        (tmp_path / "suite.json").write_text(
            json.dumps(
                {"tables": {"t": f"{small_dir}/tickets.parquet"}, "checks": [check]}
            )
        )
        assert run("check --suite ./suite.json") == exit_code


def test_named_queries(spark, run, small_dir, tmp_path):
    assert run(f"query --name top_sites --data {small_dir} --save-to ./top") == 0
    assert_same_table(
        spark.read.parquet(str(tmp_path / "top")),
        run_sql(load_sql_definition("top_sites"), small_dir),
    )
    with pytest.raises(SystemExit):
        run(f"query --name nonsense --data {small_dir}")
