"""Suggest a root-cause family from a ticket's description.

A ticket without a family counts against the provider's SLA, so filling in missing families matters. Naive Bayes
is a good fit: it trains in one aggregation and is robust to mislabelled tickets. The model is stored as two
DataFrames and applied with joins, so it scales to any number of families and words.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
    unhex,
    upper,
)

from ticketlake.functions.dates import timestamp_literal
from ticketlake.functions.text import fold_accents
from ticketlake.operators.execution import checkpoint, repartition_if_small
from ticketlake.operators.joins import join_summary
from ticketlake.schema import TICKET_KEY

SMOOTHING = 0.05


class FamilyModel(NamedTuple):
    """Naive Bayes parameters: each family's ``log_prior`` and ``log_unseen`` (the log-likelihood of a word not seen
    in that family), and each observed word's log-likelihood ``gain`` over that baseline.
    """

    families: DataFrame
    words: DataFrame
    commonest: str


def fit_family_model(history: DataFrame) -> FamilyModel:
    """Fit a Naive Bayes model on all tickets that have both a description and a family."""
    labelled = repartition_if_small(
        _filter_with_description(history)
        .select("description", _family_label().alias("family"))
        .dropna()
    )
    priors = checkpoint(
        labelled.groupBy("family").agg(log(count("*")).alias("log_prior"))
    )
    majority_class = priors.orderBy(desc("log_prior"), "family").first()
    if majority_class is None:
        raise ValueError(
            "No ticket has both a description and a root-cause family to learn from"
        )
    word_counts = checkpoint(
        labelled.select("family", explode(_words()).alias("word"))
        .groupBy("family", "word")
        .count()
    )
    smoothing_mass = SMOOTHING * word_counts.select("word").distinct().count()
    log_unseen = log(SMOOTHING / (F.sum("count") + smoothing_mass))
    return FamilyModel(
        word_counts.groupBy("family")
        .agg(log_unseen.alias("log_unseen"))
        .join(priors, "family"),
        word_counts.select(
            "word", "family", log1p(col("count") / SMOOTHING).alias("gain")
        ),
        majority_class.family,
    )


def predict_family(model: FamilyModel, tickets: DataFrame) -> DataFrame:
    """Return the ``suggested_family`` and ``actual_family`` of each ticket that has a description.

    Each distinct set of words is scored once, against the families that share a word with it. Descriptions
    with only out-of-vocabulary words fall back to the most frequent family.
    """
    descriptions = repartition_if_small(
        _filter_with_description(tickets).select(
            TICKET_KEY, "description", _family_label().alias("actual_family")
        )
    )
    tokenized = checkpoint(
        descriptions.withColumn("words", _words()).drop("description")
    )
    tokenized = tokenized.withColumn("wording", unhex(md5(array_join("words", " "))))
    tokens = tokenized.dropDuplicates(["wording"]).select(
        "wording", explode("words").alias("word")
    )
    known_word_counts = (
        join_summary(
            tokens, model.words.select("word").distinct(), ["word"], "left_semi"
        )
        .groupBy("wording")
        .count()
    )
    gains = (
        join_summary(tokens, model.words, ["word"], "inner")
        .groupBy("wording", "family")
        .agg(F.sum("gain").alias("gain"))
    )
    # Cast to float so that order-dependent rounding errors in sums of doubles do not break ties.
    loss = -expr("log_prior + count * log_unseen + gain").cast("float")
    scored = join_summary(gains, model.families, ["family"]).join(
        known_word_counts, "wording"
    )
    predictions = scored.groupBy("wording").agg(
        min_by("family", struct(loss, "family")).alias("family")
    )
    suggestion = coalesce("family", lit(model.commonest)).alias("suggested_family")
    return join_summary(tokenized, predictions, ["wording"]).select(
        TICKET_KEY, suggestion, "actual_family"
    )


def suggest_families(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the labelled tickets created before the cutoff and suggest a family for all other tickets."""
    is_training = (
        (col("date_creation") < timestamp_literal(cutoff)) & _family_label().isNotNull()
    ).eqNullSafe(True)
    return predict_family(
        fit_family_model(tickets.where(is_training)), tickets.where(~is_training)
    )


def _family_label() -> Column:
    return nullif("famille_probleme", lit(""))


def _filter_with_description(tickets: DataFrame) -> DataFrame:
    return tickets.where(trim("description") != "")


def _words() -> Column:
    normalized = fold_accents(upper(lower("description")))
    return sort_array(array_distinct(regexp_extract_all(normalized, lit(r"\p{L}+"), 0)))
