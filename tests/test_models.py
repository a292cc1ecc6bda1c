"""Tests for model accuracy on held-out tickets and for target leakage from those tickets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from tests.support import collect_sorted_rows, make_tickets_df
from ticketlake.models import durations, families, queries
from ticketlake.schema import DURATION_COLUMNS, SLA_DURATION
from ticketlake.sources.tables import read_table


def test_overrun_model_meets_auc_threshold_on_held_out_tickets(spark, each_data_dir):
    scored = queries.overrun_risk_model(spark, each_data_dir).toPandas()
    assert (
        len(scored)
        == read_table(spark, each_data_dir, "tickets")
        .where("year(date_creation) >= 2025")
        .count()
    )
    assert scored.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        scored.risk[scored.overran.isin([label])].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.72


def test_restore_time_model_beats_median_baseline_on_held_out_tickets(
    spark, each_data_dir
):
    scored = queries.restore_time_model(spark, each_data_dir).toPandas()
    assert (np.isfinite(scored.predicted_mn) & (scored.predicted_mn > 0)).all()
    train_df = read_table(spark, each_data_dir, "tickets").where(
        "year(date_creation) < 2025"
    )
    median = (
        train_df.where("duree_retablissement_mn BETWEEN 1 AND 43200")
        .agg(F.median("duree_retablissement_mn"))
        .first()[0]
    )
    model_error, baseline_error = (
        np.log(prediction / scored.actual_mn).abs().mean()
        for prediction in (scored.predicted_mn, median)
    )
    assert model_error <= 0.9 * baseline_error


def test_family_model_meets_accuracy_threshold_on_held_out_tickets(
    spark, each_data_dir
):
    scored = queries.problem_family_suggestion(spark, each_data_dir).toPandas()
    assert scored.suggested_family.notna().all() and scored.actual_family.isna().any()
    labelled = scored.dropna()
    assert (labelled.suggested_family == labelled.actual_family).mean() >= 0.6


@pytest.mark.parametrize(
    "query",
    [
        queries.overrun_risk_model,
        queries.restore_time_model,
        queries.problem_family_suggestion,
    ],
)
def test_no_target_leakage_from_held_out_tickets(spark, data_root, tmp_path, query):
    tickets_df = read_table(spark, str(data_root / "sf0.001"), "tickets")
    outcomes = dict.fromkeys(DURATION_COLUMNS, 7) | {
        "famille_probleme": "altered",
        "niveau_resolution": "altered",
    }
    altered_columns = {
        name: when(year("date_creation") >= 2025, value).otherwise(col(name))
        for name, value in outcomes.items()
    }
    tickets_df.withColumns(altered_columns).write.parquet(
        str(tmp_path / "tickets.parquet")
    )
    before, after = (
        [row[1] for row in collect_sorted_rows(query(spark, str(input_dir)))]
        for input_dir in (data_root / "sf0.001", tmp_path)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "history", [[], [{SLA_DURATION: 5, "duree_retablissement_mn": 1}] * 2]
)
def test_duration_models_handle_empty_or_minimal_training_data(spark, history):
    train_df = make_tickets_df(spark, *history)
    test_df = make_tickets_df(spark, {}, {"service": "jamais vu"})
    risk_df = durations.predict_overrun(durations.fit_overrun_model(train_df), test_df)
    restore_time_df = durations.predict_restore_time(
        durations.fit_restore_model(train_df), test_df
    )
    assert (
        risk_df.where("risk BETWEEN 0 AND 1").count()
        == restore_time_df.where("predicted_mn BETWEEN 1 AND 43200").count()
        == 2
    )


def test_family_model_ignores_case_and_handles_unseen_words(spark):
    examples = [
        ("fibre coupée", "Fibre"),
        ("fibre pincée", "Fibre"),
        ("écho étrange", "Voix"),
        ("ignored", ""),
    ]
    train_df = make_tickets_df(
        spark,
        *[
            {"description": text, "famille_probleme": family}
            for text, family in examples
        ],
    )
    test_df = make_tickets_df(
        spark,
        *[{"description": text} for text in ("ÉCHO", "écho", "😀 42", "  ", None)],
    )
    predictions_df = families.predict_family(
        families.fit_family_model(train_df), test_df
    )
    assert collect_sorted_rows(predictions_df) == [
        ("T1", "Voix", None),
        ("T2", "Voix", None),
        ("T3", "Fibre", None),
    ]
    with pytest.raises(ValueError, match="to learn from"):
        families.fit_family_model(test_df)


def test_family_model_predicts_every_class_with_high_cardinality_labels(spark):
    unique_words = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{number:04d}")
        for number in range(400)
    ]
    rows = [
        {"description": f"panne {word}", "famille_probleme": word.upper()}
        for word in unique_words
    ]
    model = families.fit_family_model(make_tickets_df(spark, *rows, rows[7]))
    predictions_df = families.predict_family(
        model, make_tickets_df(spark, *rows, {"description": "1234 inconnu"})
    )
    expected = [(None, "AAAH"), *((word.upper(),) * 2 for word in unique_words)]
    assert (
        collect_sorted_rows(predictions_df, "actual_family", "suggested_family")
        == expected
    )
