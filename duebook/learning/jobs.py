"""Jobs that train and apply each model directly from a directory of raw tables.

Scores are written to ``scores/<name>``, metrics to ``audit/<name>_quality`` and trained models to
``models/<name>/<run>``, under ``warehouse_dir`` or a new directory in the session's shared directory.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.concurrency import run_concurrently
from duebook.layers.books import Books
from duebook.learning import payment_models, vendor_category
from duebook.learning.review_queue import build_review_queue
from duebook.policy import AS_OF, LEARNING_CUTOFF
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Computes evaluation metrics from model scores.
ScoreEvaluator = Callable[[DataFrame], DataFrame]


def learn_late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = LEARNING_CUTOFF,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict the late payment probability for each invoice dated on or after the cutoff."""
    result = payment_models.late_payment_risk(
        Books.open(spark, data_dir), cutoff, as_of
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return _store_fit_result(
        warehouse, "late_payment_risk", result, payment_models.late_payment_quality
    )


def learn_days_to_pay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Predict days to pay for each invoice dated on or after the cutoff."""
    result = payment_models.days_to_pay(Books.open(spark, data_dir), cutoff)
    warehouse = Warehouse(spark, warehouse_dir)
    return _store_fit_result(
        warehouse, "days_to_pay", result, payment_models.days_to_pay_quality
    )


def learn_vendor_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest each vendor's category, to fill in unknown values and flag misclassifications."""
    books = Books.open(spark, data_dir)
    suggestions = vendor_category.suggest_categories(
        books.invoices, books.accounts, books.versions
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return _store_scores(
        warehouse, "vendor_category", suggestions, vendor_category.agreement
    )


def suspicious_invoice_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by how anomalous their amount, timing, terms and account are."""
    books = Books.open(spark, data_dir)
    return build_review_queue(books.invoices, books.orders, books.versions)


def _store_scores(
    warehouse: Warehouse, name: str, scores: DataFrame, grade: ScoreEvaluator
) -> DataFrame:
    published_scores = warehouse.publish("scores", name, scores)
    warehouse.publish("audit", f"{name}_quality", grade(published_scores))
    return published_scores


def _store_fit_result(
    warehouse: Warehouse,
    name: str,
    result: payment_models.FitResult,
    grade: ScoreEvaluator,
) -> DataFrame:
    jobs = [
        partial(_store_scores, warehouse, name, result.scores, grade),
        partial(
            warehouse.publish, "models", f"{name}_vendor_records", result.vendor_records
        ),
    ]
    if result.model is None:
        log.warning(
            "%s: the past holds nothing to learn from, so all scores are alike", name
        )
    else:
        jobs.append(
            partial(
                result.model.save, f"{warehouse.root}/models/{name}/{warehouse.run_id}"
            )
        )
    return run_concurrently(warehouse.spark, jobs)[0]
