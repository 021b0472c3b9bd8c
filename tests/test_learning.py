"""Tests for model accuracy on held-out invoices and for data leakage."""

from datetime import timedelta
from functools import partial

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from duebook.layers.books import Books
from duebook.learning import jobs, payment_models
from duebook.learning.review_queue import build_review_queue
from duebook.learning.vendor_category import suggest_categories
from duebook.policy import AS_OF, LEARNING_CUTOFF
from duebook.sql_definitions import with_definitions
from tests.support import (
    account,
    assert_same_rows,
    create_books,
    invoice,
    collect_dict,
    collect_rows,
    run_sql,
    vendor,
)

OUTCOMES_SQL = """
    SELECT invoice_id, vendor_id, invoice_date, due_date, due_date - invoice_date AS term_days,
           coalesce(min(payment_date) > due_date, true) AS late,
           min(payment_date) - invoice_date AS days
    FROM clean_invoices LEFT JOIN clean_payments USING (invoice_id)
    GROUP BY 1, 2, 3, 4
"""


@pytest.fixture(scope="module")
def outcomes(sample_dir):
    columns, rows = run_sql(sample_dir, with_definitions(OUTCOMES_SQL))
    return pd.DataFrame(rows, columns=columns).set_index("invoice_id").sort_index()


def index_by_invoice(scores_df):
    return scores_df.toPandas().set_index("invoice_id").sort_index()


def area_under_roc(is_positive, scores):
    num_positives = is_positive.sum()
    u_statistic = (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(scores) - num_positives)


def test_late_payment_risk_beats_vendor_late_rate_baseline(
    spark, sample_dir, outcomes, warehouse
):
    scores = index_by_invoice(
        jobs.learn_late_payment_risk(spark, sample_dir, warehouse.root)
    )
    holdout = outcomes[outcomes.invoice_date >= LEARNING_CUTOFF]
    labelled = holdout[holdout.due_date < AS_OF]
    assert scores.index.equals(holdout.index)
    assert scores.was_late.dropna().to_dict() == labelled.late.to_dict()

    training = outcomes[outcomes.due_date < LEARNING_CUTOFF].drop(
        holdout.index, errors="ignore"
    )
    baseline = labelled.vendor_id.map(training.groupby("vendor_id").late.mean()).fillna(
        training.late.mean()
    )
    auc = area_under_roc(labelled.late, scores.late_probability[labelled.index])
    assert auc > area_under_roc(labelled.late, baseline)

    metrics_table = warehouse.table("audit", "late_payment_risk_quality")
    assert metrics_table.read().first().area_under_roc == pytest.approx(auc, abs=0.005)
    model = PipelineModel.load(
        f"{warehouse.root}/models/late_payment_risk/{metrics_table.labels()[0]}"
    )
    assert model.stages[-1].coefficients[-1] > 0


def test_days_to_pay_beats_payment_terms_baseline(
    spark, sample_dir, outcomes, warehouse
):
    scores = index_by_invoice(jobs.learn_days_to_pay(spark, sample_dir, warehouse.root))
    holdout = outcomes[outcomes.invoice_date >= LEARNING_CUTOFF]
    labelled = holdout[holdout.days.between(1, 364)]
    assert scores.index.equals(holdout.index)
    assert scores.actual_days.dropna().to_dict() == labelled.days.to_dict()

    def compute_rmse(predicted):
        return ((predicted - labelled.days) ** 2).mean() ** 0.5

    assert compute_rmse(scores.predicted_days) < compute_rmse(
        labelled.term_days.clip(1, 364)
    )
    reported_rmse = (
        warehouse.read("audit", "days_to_pay_quality").first().root_mean_squared_error
    )
    assert reported_rmse == pytest.approx(compute_rmse(scores.predicted_days))


@pytest.mark.parametrize(
    ("train", "score", "bounds"),
    [
        (
            partial(payment_models.late_payment_risk, as_of=AS_OF),
            "late_probability",
            (0, 1),
        ),
        (payment_models.days_to_pay, "predicted_days", (1, 364)),
    ],
)
def test_scores_ignore_status_and_post_cutoff_payments(
    spark, awkward_dir, train, score, bounds
):
    cutoff = AS_OF - timedelta(88)
    books = Books.open(spark, awkward_dir)
    overrides = {
        "raw_invoices": books.invoices.drop("status"),
        "raw_payments": books.payments.where(F.col("payment_date") < cutoff),
    }
    leak_free_books = Books(
        lambda name: overrides[name] if name in overrides else books[name]
    )
    scores = collect_rows(train(books, cutoff).scores, "invoice_id", score)
    assert len({value for _, value in scores}) > 10
    assert all(bounds[0] <= value <= bounds[1] for _, value in scores)
    assert_same_rows(
        collect_rows(train(leak_free_books, cutoff).scores, "invoice_id", score), scores
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    only_invoice = invoice(invoice_date="2026-03-01", due_date="2026-03-21")
    books = create_books(spark, raw_invoices=[only_invoice])
    risk_result = payment_models.late_payment_risk(books, LEARNING_CUTOFF, AS_OF)
    assert (
        risk_result.model,
        collect_rows(risk_result.scores, "late_probability"),
    ) == (None, [(0.5,)])
    days_result = payment_models.days_to_pay(books, LEARNING_CUTOFF)
    assert collect_rows(days_result.scores, "predicted_days") == [(20,)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.learn_late_payment_risk,
        jobs.learn_days_to_pay,
        jobs.learn_vendor_category,
        jobs.suspicious_invoice_ranking,
    ],
)
def test_empty_input_produces_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_suggested_category_matches_current_category_for_most_vendors(
    spark, sample_dir, warehouse
):
    suggestions_df = jobs.learn_vendor_category(spark, sample_dir, warehouse.root)
    vendors_sql = """
        SELECT vendor_id, category, count(*)
        FROM current_vendors JOIN clean_invoices USING (vendor_id) GROUP BY ALL
    """
    rows = suggestions_df.collect()
    assert_same_rows(
        [row[:3] for row in rows], run_sql(sample_dir, with_definitions(vendors_sql))[1]
    )
    assert all(
        row.suggested_category != "Unknown" and 0.2 <= row.confidence <= 1
        for row in rows
    )
    labelled = [row for row in rows if row.current_category != "Unknown"]
    accuracy = sum(
        row.current_category == row.suggested_category for row in labelled
    ) / len(labelled)
    metrics_df = warehouse.read("audit", "vendor_category_quality")
    assert (
        collect_dict(metrics_df, "current_category", "agreement_ratio")["All"]
        == accuracy
        > 0.85
    )


def test_vendor_label_does_not_leak_into_its_own_suggestion(spark, awkward_dir):
    books = Books.open(spark, awkward_dir)

    def suggest_with_label(category):
        relabelled = F.when(F.col("vendor_id") == "V1", category).otherwise(
            F.col("category")
        )
        versions_df = books.versions.withColumn("category", relabelled)
        suggestions_df = suggest_categories(books.invoices, books.accounts, versions_df)
        (row,) = collect_rows(
            suggestions_df.where("vendor_id = 'V1'"), "suggested_category", "confidence"
        )
        return row

    assert (
        suggest_with_label("Logistics")
        == suggest_with_label("Consulting")
        == suggest_with_label("Unknown")
    )


def test_suggests_unknown_for_sole_labelled_vendor(spark):
    books = create_books(
        spark,
        raw_gl_accounts=[account()],
        raw_vendors=[vendor("V1"), vendor("V2", category=None)],
        raw_invoices=[invoice("I1"), invoice("I2", vendor_id="V2")],
    )
    suggestions_df = suggest_categories(books.invoices, books.accounts, books.versions)
    assert collect_rows(
        suggestions_df, "vendor_id", "suggested_category", "confidence"
    ) == [
        ("V1", "Unknown", 0),
        ("V2", "Logistics", 1),
    ]


def test_review_queue_ranks_injected_anomalies_first_with_reasons(spark):
    anomalies = {
        "AMOUNT": {"amount": "90000"},
        "TIMING": {"invoice_date": "2036-01-10", "due_date": "2036-02-09"},
        "TERMS": {"due_date": "2026-01-10"},
        "ACCOUNT": {"gl_account_id": "A9"},
    }
    rows = [invoice(f"usual {i}", amount=str(90 + i % 20)) for i in range(200)]
    rows += [invoice(reason, **overrides) for reason, overrides in anomalies.items()]
    rows += [invoice("large but usual", vendor_id="V2", amount="90000")]
    books = create_books(spark, raw_vendors=[vendor()], raw_invoices=rows)
    queue_df = build_review_queue(books.invoices, books.orders, books.versions)
    ranked_rows = collect_rows(queue_df, "review_rank", "invoice_id", "reasons")
    assert [rank for rank, *_ in ranked_rows] == list(range(1, len(rows) + 1))
    assert {row[1:] for row in ranked_rows[:4]} == {
        (reason, reason) for reason in anomalies
    }
    assert all(reasons is None for *_, reasons in ranked_rows[4:])
