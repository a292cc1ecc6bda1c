"""Predict SLA overrun risk and restore time when a ticket is opened.

Both models are linear over hashed categorical features, so their size is fixed and unseen or missing values need
no special handling. Tickets with identical features are first aggregated into one weighted example, so the
optimizer's cost depends on the number of distinct feature combinations rather than the number of tickets.
"""

from datetime import datetime
from math import log

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    weekday,
    when,
)

from ticketlake.functions.dates import timestamp_literal
from ticketlake.operators.execution import checkpoint
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import SLA_DURATION, TICKET_KEY

# Columns available when a ticket is opened, excluding the creation time.
OPENING_COLUMNS = (
    "criticite",
    "engagement",
    "acces_last_mile",
    "service",
    "type_produit",
    "type_ticket",
    "categ",
    "rsp",
)
FEATURES = (*OPENING_COLUMNS, "shift")
OFFICE_HOURS = (8, 18)
NUM_HASHED_FEATURES = 1 << 14

# Restore times outside this range (in minutes) are treated as data entry errors.
SHORTEST_RESTORE = 1
LONGEST_RESTORE = 30 * 24 * 60


def split_by_creation(
    tickets: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split tickets into a training set created before the cutoff and those created at or after it."""
    is_before_cutoff = col("date_creation") < timestamp_literal(cutoff)
    return tickets.where(is_before_cutoff), tickets.where(~is_before_cutoff)


def fit_overrun_model(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> PipelineModel | None:
    """Fit a logistic regression on whether handling time exceeds the SLA. Return None if no ticket has a duration."""
    labelled = (
        _with_features(history)
        .withColumn("label", _exceeds_sla(rules).cast("double"))
        .dropna(subset="label")
    )
    examples = labelled.groupBy(*FEATURES, "label").count()
    return _fit_pipeline(
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.01, maxIter=20, tol=1e-4
        ),
        examples,
    )


def predict_overrun(
    model: PipelineModel | None, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's SLA overrun ``risk`` (0.5 without a model) and whether it actually ``overran``."""
    scored, risk = tickets, lit(0.5)
    if model is not None:
        scored = model.transform(_with_features(tickets))
        risk = vector_to_array(col("probability"))[1]
    return scored.select(
        TICKET_KEY, risk.alias("risk"), _exceeds_sla(rules).alias("overran")
    )


def fit_restore_model(history: DataFrame) -> PipelineModel | None:
    """Fit a linear regression on log restore time, since the long tail would dominate an untransformed fit."""
    labelled = _with_features(history).where(_restore_minutes().isNotNull())
    mean_log_minutes = avg(F.log(_restore_minutes()))
    examples = labelled.groupBy(*FEATURES).agg(
        mean_log_minutes.alias("label"), count("*").alias("count")
    )
    return _fit_pipeline(
        LinearRegression(
            solver="l-bfgs", weightCol="count", regParam=0.01, maxIter=20, tol=1e-4
        ),
        examples,
    )


def predict_restore_time(
    model: PipelineModel | None, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's ``predicted_mn`` (the SLA limit without a model) and ``actual_mn`` (null if out of range)."""
    scored = tickets
    log_minutes = lit(log(rules.sla_minutes))
    if model is not None:
        scored = model.transform(_with_features(tickets))
        log_minutes = col("prediction")
    minutes = least(
        greatest(exp(log_minutes), lit(SHORTEST_RESTORE)), lit(LONGEST_RESTORE)
    )
    return scored.select(
        TICKET_KEY, minutes.alias("predicted_mn"), _restore_minutes().alias("actual_mn")
    )


def _exceeds_sla(rules: Rules) -> Column:
    return col(SLA_DURATION) > rules.sla_minutes


def _restore_minutes() -> Column:
    minutes = col("duree_retablissement_mn")
    return when(minutes.between(SHORTEST_RESTORE, LONGEST_RESTORE), minutes)


def _with_features(tickets: DataFrame) -> DataFrame:
    day_type = when(weekday("date_creation") < 5, "weekday").otherwise("weekend")
    time_of_day = when(hour("date_creation").between(*OFFICE_HOURS), "day").otherwise(
        "night"
    )
    return tickets.withColumn("shift", concat_ws(" ", day_type, time_of_day))


def _fit_pipeline(estimator: Estimator, examples: DataFrame) -> PipelineModel | None:
    examples = checkpoint(examples)
    if examples.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(examples)
