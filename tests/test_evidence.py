"""Test correlation, mutual information, AUC, the random forest and the reports built on them."""

import math

import numpy as np
import pandas as pd
import pytest
from bookspark.modeling.preprocessing import PLAIN_INPUTS
from bookspark.plans import scoring
from bookspark.quality.cleaning import clean
from bookspark.sources.tables import read_table
from tests.comparing import assert_same_rows, read_report


def pairwise_auc(scores, labels) -> float:
    scores, labels = np.asarray(scores, float), np.asarray(labels)
    negatives = scores[labels == 0]
    return (
        np.mean([np.sign(score - negatives).mean() for score in scores[labels == 1]])
        + 1
    ) / 2


def brute_force_mutual_information(values, labels) -> float:
    def digamma(n):
        return math.fsum(1 / k for k in range(1, n)) - np.euler_gamma

    terms = []
    for value, label in zip(values, labels):
        distances = np.abs(values - value)
        same_label_distances = np.sort(distances[labels == label])
        if len(same_label_distances) > 1:
            radius = same_label_distances[min(3, len(same_label_distances) - 1)]
            neighbor_term = digamma(
                (same_label_distances <= radius).sum() - 1
            ) - digamma((distances <= radius).sum() - 1)
            terms.append(neighbor_term - digamma(len(same_label_distances)))
    return max(digamma(len(terms)) + np.mean(terms), 0) if terms else 0


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("evidence")


def test_random_forest_beats_lead_time_baseline_on_held_out_bookings(
    spark, medium_folder, tmp_path
):
    bookings_df = read_table(spark, medium_folder, "bookings")
    scores_df = scoring.evaluate_model(bookings_df, str(tmp_path))
    scored_pdf = scores_df.join(
        bookings_df.select("booking_id", "lead_time"), "booking_id"
    ).toPandas()
    held_out_pdf = scored_pdf.query("dataset_split != 'train'")

    baseline_auc = pairwise_auc(held_out_pdf.lead_time, held_out_pdf.is_canceled)
    assert (
        pairwise_auc(held_out_pdf.cancel_probability, held_out_pdf.is_canceled)
        > baseline_auc + 0.05
    )
    for report_row in read_report(tmp_path / "auc.csv"):
        split_pdf = scored_pdf[scored_pdf.dataset_split == report_row["dataset_split"]]
        expected = pairwise_auc(split_pdf.cancel_probability, split_pdf.is_canceled)
        assert float(report_row["auc"]) == pytest.approx(expected)
    assert (
        len(scored_pdf) + read_table(spark, str(tmp_path), "unscored").count()
        == bookings_df.count()
    )


def test_saved_model_scores_unlabeled_export(spark, medium_folder, tmp_path):
    model_path = str(tmp_path / "model")
    model = scoring.train_model(
        read_table(spark, medium_folder, "bookings"), model_path
    )
    cleaned_df = clean(read_table(spark, medium_folder, "raw_bookings"))
    unlabeled_df = cleaned_df.drop(
        "is_canceled", "reservation_status", "reservation_status_date"
    )
    scores_df = scoring.score_export(unlabeled_df, model_path, str(tmp_path))
    scored_pdf = scores_df.join(
        cleaned_df.where("is_canceled IN (0, 1)"), "row_id"
    ).toPandas()

    assert_same_rows(scores_df, model.score(unlabeled_df, scores_df.columns[:-1]))
    baseline_auc = pairwise_auc(scored_pdf.lead_time, scored_pdf.is_canceled)
    assert (
        pairwise_auc(scored_pdf.cancel_probability, scored_pdf.is_canceled)
        > baseline_auc + 0.05
    )
    importance_pdf = model.importance(spark).toPandas()
    assert sorted(importance_pdf.feature_name) == sorted(PLAIN_INPUTS.names)
    assert {"lead_time", "deposit_type"} <= set(importance_pdf.feature_name[:5])
    assert importance_pdf.rf_importance.sum() == pytest.approx(1)


def test_random_forest_is_independent_of_row_order(spark, small_folder, tmp_path):
    bookings_df = read_table(spark, small_folder, "bookings")
    original_importance_df, repartitioned_importance_df = (
        scoring.train_model(df, str(tmp_path)).importance(spark)
        for df in (bookings_df, bookings_df.repartition(3, "adr"))
    )
    assert_same_rows(original_importance_df, repartitioned_importance_df)
