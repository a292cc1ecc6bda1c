"""Queries that train each model on a data directory's tickets through the end of 2024 and score the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.models import durations
from ticketlake.models.families import suggest_families
from ticketlake.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 1, 1)


def overrun_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new ticket takes more than four hours to handle."""
    history, new_tickets = durations.split_by_creation(
        read_table(spark, data_dir, "tickets"), TRAINING_CUTOFF
    )
    return durations.predict_overrun(durations.fit_overrun_model(history), new_tickets)


def restore_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to restore service, in minutes, for each new ticket."""
    history, new_tickets = durations.split_by_creation(
        read_table(spark, data_dir, "tickets"), TRAINING_CUTOFF
    )
    return durations.predict_restore_time(
        durations.fit_restore_model(history), new_tickets
    )


def problem_family_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a root-cause family for each new ticket and each unlabelled historical ticket."""
    return suggest_families(read_table(spark, data_dir, "tickets"), TRAINING_CUTOFF)
