"""Tests for model quality on the holdout set and for leakage of holdout data into training."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.helpers import create_data_dir, read_table_rows
from twinledger.models import difference_reason, difference_risk, job_runtime
from twinledger.models.registry import load_model, load_model_quality
from twinledger.plans.balance.report import COMPARED_COLUMNS
from twinledger.plans.balance.tickets import PAIR_KEYS, read_pairs
from twinledger.sources.tables import read_table

# This cutoff splits the date range of the messy dataset in half.
HOLDOUT_OPTIONS = {"hold_out_from": date(2024, 3, 12)}


def collect_by_key(df, key_cols, *value_cols):
    return {
        row[: len(key_cols)]: row[len(key_cols) :]
        for row in df.select(*key_cols, *value_cols).collect()
    }


def create_modified_holdout_data(target_dir, source_dir, results_df, **overrides):
    """Copy the dataset, reversing the ticket order and applying overrides to new-side holdout tickets."""
    holdout_ids = {row.new_trans_seq for row in results_df.where("held_out").collect()}
    tickets = [
        (
            row | overrides
            if row["side"] == "new" and row["trans_seq"] in holdout_ids
            else row
        )
        for row in read_table_rows(source_dir, "bsd_ticket")
    ]
    assert holdout_ids
    return create_data_dir(target_dir, like=source_dir, bsd_ticket=tickets[::-1])


def test_reason_model_is_accurate_and_saved_model_reproduces_predictions(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.1"
    out_dir = str(tmp_path)
    results_df = difference_reason.difference_reason_model(spark, data_dir, out_dir)
    labeled_rows = results_df.where("held_out and review_reason is not null").collect()
    accuracy = np.mean(
        [row.predicted_reason == row.review_reason for row in labeled_rows]
    )
    assert len(labeled_rows) >= 100 and accuracy >= 0.85
    assert load_model_quality(
        spark, out_dir, difference_reason.NAME
    ).accuracy == pytest.approx(accuracy)

    model = load_model(spark, out_dir, difference_reason.NAME)
    rescored_df = difference_reason.predict(
        model, read_pairs(spark, data_dir, COMPARED_COLUMNS, COMPARED_COLUMNS)
    )
    prediction_cols = ("predicted_reason", "confidence")
    assert (
        collect_by_key(results_df, PAIR_KEYS, *prediction_cols).items()
        <= collect_by_key(rescored_df, PAIR_KEYS, *prediction_cols).items()
    )


def test_holdout_labels_do_not_leak_into_reason_model(spark, messy, tmp_path):
    before_df = difference_reason.difference_reason_model(
        spark, messy, **HOLDOUT_OPTIONS
    )
    modified_dir = create_modified_holdout_data(
        tmp_path, messy, before_df, review_reason="OTHER"
    )
    after_df = difference_reason.difference_reason_model(
        spark, modified_dir, **HOLDOUT_OPTIONS
    )
    prediction_cols = ("predicted_reason", "confidence")
    assert collect_by_key(before_df, PAIR_KEYS, *prediction_cols) == collect_by_key(
        after_df, PAIR_KEYS, *prediction_cols
    )
    assert (
        before_df.where(
            "predicted_reason in ('TAX', 'RATE') and confidence between 0 and 1"
        ).count()
        == before_df.count()
    )


def test_risk_model_ranks_differing_tickets_higher(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    out_dir = str(tmp_path)
    holdout_pdf = (
        difference_risk.difference_risk_model(spark, data_dir, out_dir)
        .where("held_out")
        .toPandas()
    )
    positive_scores, negative_scores = (
        holdout_pdf.risk[holdout_pdf.differs == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.68
    assert load_model_quality(
        spark, out_dir, difference_risk.NAME
    ).area_under_roc == pytest.approx(auc, abs=0.001)

    old_tickets_df = read_table(spark, data_dir, "bsd_ticket").where("side = 'old'")
    scored_df = difference_risk.predict(
        load_model(spark, out_dir, difference_risk.NAME), old_tickets_df
    )
    assert scored_df.where("risk between 0 and 1").count() == old_tickets_df.count()


def test_holdout_labels_do_not_leak_into_risk_model(spark, messy, tmp_path):
    before_df = difference_risk.difference_risk_model(spark, messy, **HOLDOUT_OPTIONS)
    modified_dir = create_modified_holdout_data(
        tmp_path, messy, before_df, nr_method="9"
    )
    after_df = difference_risk.difference_risk_model(
        spark, modified_dir, **HOLDOUT_OPTIONS
    )
    assert before_df.select("risk").distinct().count() > 1
    assert collect_by_key(before_df, PAIR_KEYS, "risk") == collect_by_key(
        after_df, PAIR_KEYS, "risk"
    )


def test_runtime_model_is_accurate_and_scores_unseen_jobs(spark, data_root, tmp_path):
    holdout_pdf = (
        job_runtime.job_runtime_model(spark, f"{data_root}/sf0.1", str(tmp_path))
        .where("held_out")
        .toPandas()
    )
    within_factor_two = (
        (holdout_pdf.predicted_seconds / holdout_pdf.seconds).between(0.5, 2).mean()
    )
    assert len(holdout_pdf) >= 100 and within_factor_two >= 0.85
    assert load_model_quality(
        spark, str(tmp_path), job_runtime.NAME
    ).within_factor_two == pytest.approx(within_factor_two)

    unseen_df = read_table(
        spark,
        create_data_dir(tmp_path / "data", opr_job=[{"job_seq": 1, "job_type": "NEW"}]),
        "opr_job",
    )
    scored_df = job_runtime.predict(
        load_model(spark, str(tmp_path), job_runtime.NAME), unseen_df
    )
    assert 0 < scored_df.first().predicted_seconds < 1e6


def test_runtime_is_measured_from_last_start_to_last_completion(spark, messy, tmp_path):
    status_changes = read_table_rows(messy, "opr_status_change")
    expected = {}
    for job in read_table_rows(messy, "opr_job"):
        job_changes = [
            row
            for row in status_changes
            if row["job_seq"] == job["job_seq"] and row["changed_at"]
        ]
        end = max(
            (row["changed_at"] for row in job_changes if row["status"] == "COMPLETED"),
            default=None,
        )
        starts = [
            row["changed_at"]
            for row in job_changes
            if end and row["status"] == "RUNNING" and row["changed_at"] < end
        ]
        if starts and job["expected_starttime"]:
            expected[job["job_seq"],] = ((end - max(starts)).total_seconds(),)
    before_df = job_runtime.job_runtime_model(spark, messy, **HOLDOUT_OPTIONS)
    assert collect_by_key(before_df, ["job_seq"], "seconds") == expected

    holdout_ids = {row.job_seq for row in before_df.where("held_out").collect()}
    for row in status_changes:
        if (
            row["job_seq"] in holdout_ids
            and row["status"] == "COMPLETED"
            and row["changed_at"]
        ):
            row["changed_at"] += timedelta(days=30)
    modified_dir = create_data_dir(
        tmp_path, like=messy, opr_status_change=status_changes * 2
    )
    after_df = job_runtime.job_runtime_model(spark, modified_dir, **HOLDOUT_OPTIONS)
    assert holdout_ids and before_df.select("predicted_seconds").distinct().count() > 1
    assert collect_by_key(
        before_df, ["job_seq"], "predicted_seconds"
    ) == collect_by_key(after_df, ["job_seq"], "predicted_seconds")


def test_models_handle_empty_training_set(spark, messy):
    early_cutoff = {
        "hold_out_from": difference_reason.DEFAULT_HOLD_OUT_FROM - timedelta(days=365)
    }
    reasons_df = difference_reason.difference_reason_model(spark, messy, **early_cutoff)
    assert set(
        collect_by_key(reasons_df, PAIR_KEYS, "predicted_reason", "confidence").values()
    ) == {(None, None)}
    assert set(
        collect_by_key(
            difference_risk.difference_risk_model(spark, messy, **early_cutoff),
            PAIR_KEYS,
            "risk",
        ).values()
    ) == {(0.0,)}
    runtimes_df = job_runtime.job_runtime_model(spark, messy, **early_cutoff)
    assert set(
        collect_by_key(runtimes_df, ["job_seq"], "predicted_seconds").values()
    ) == {(None,)}


def test_models_handle_single_training_row(spark, messy):
    pairs_df = read_pairs(spark, messy, COMPARED_COLUMNS, COMPARED_COLUMNS)
    model = difference_reason.train(
        pairs_df.orderBy(*PAIR_KEYS).limit(1).selectExpr("*", "'TAX' as review_reason")
    )
    reasons_df = difference_reason.predict(model, pairs_df)
    assert set(
        collect_by_key(reasons_df, PAIR_KEYS, "predicted_reason", "confidence").values()
    ) == {("TAX", 1.0)}

    tickets_df = read_table(spark, messy, "bsd_ticket")
    model = difference_risk.train(
        tickets_df.limit(1).selectExpr("*", "true as differs")
    )
    assert set(
        collect_by_key(
            difference_risk.predict(model, tickets_df), ["trans_seq"], "risk"
        ).values()
    ) == {(1.0,)}

    jobs_df = read_table(spark, messy, "opr_job")
    model = job_runtime.train(jobs_df.limit(1).selectExpr("*", "90d as seconds"))
    assert (
        job_runtime.predict(model, jobs_df)
        .where("abs(predicted_seconds - 90) < 0.001")
        .count()
        == jobs_df.count()
    )
