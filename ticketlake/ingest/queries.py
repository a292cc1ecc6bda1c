"""Batch entry points for the ingest steps, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.ingest import history
from ticketlake.rules import STANDARD_RUN_TIME
from ticketlake.schema import SLA_DURATION, TICKET_KEY
from ticketlake.session import new_work_folder
from ticketlake.sources.stored import StoredTable
from ticketlake.sources.tables import read_table, create_working_tickets

# Ticket columns provided by a closing report.
CLOSING_COLUMNS = (
    TICKET_KEY,
    "etat",
    "date_cloture",
    "year_cloture",
    "criticite",
    "famille_probleme",
    "action_resolution",
    SLA_DURATION,
)


def ticket_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each ticket, built from the stored table and the full update feed."""
    history_table = history.history_table(spark, new_work_folder(spark, "history"))
    history.initialize_history(read_table(spark, data_dir, "tickets"), history_table)
    history.update_history(read_table(spark, data_dir, "ticket_updates"), history_table)
    return history_table.read()


def _read_closing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_updates").select(
        "arrival", *CLOSING_COLUMNS
    )
