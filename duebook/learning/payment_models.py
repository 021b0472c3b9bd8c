"""Models that predict late payment risk and days to pay for new invoices.

Both models train only on data known before a cutoff. Training excludes invoice status and payments
dated on or after the cutoff; those payments are used only to evaluate the predictions.
"""

from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.controls.outcomes import measure
from duebook.functions.money import null_to_zero, ratio
from duebook.layers.books import Books
from duebook.layers.dimensions import with_as_of_version
from duebook.layers.facts import with_first_payment
from duebook.operators.joins import lookup_join
from duebook.policy import IMPLAUSIBLE_DAYS_TO_PAY, VOCABULARIES
from duebook.sources.workspace import materialize

# Target encoding prior weight, in invoices. Shrinks vendors with little history to the global mean.
_PRIOR_INVOICES = 5
_L2_REG_PARAM = 1e-4
_MAX_DAYS = IMPLAUSIBLE_DAYS_TO_PAY - 1


class FitResult(NamedTuple):
    """Scores for new invoices, and the artifacts needed to score future ones.

    ``model`` is None if the training labels are absent or constant; all scores are then the same.
    ``vendor_records`` holds the target-encoded ``vendor_record`` feature, which is 0 for unseen vendors.
    """

    scores: DataFrame
    model: PipelineModel | None
    vendor_records: DataFrame


def late_payment_risk(books: Books, cutoff: date, as_of: date) -> FitResult:
    """Fit a logistic regression for the probability that no payment is made by the due date.

    ``was_late`` is the actual outcome, which is null for invoices due on or after ``as_of``.
    """
    due_date = F.col("due_date")
    is_late = F.coalesce(F.col("first_payment_date") > due_date, F.lit(True))
    is_outcome_known = (F.col("invoice_date") < cutoff) & (due_date < cutoff)
    result = _fit_and_score(
        books,
        cutoff,
        label=F.when(is_outcome_known, is_late.cast("double")),
        estimator=GeneralizedLinearRegression(
            family="binomial", regParam=_L2_REG_PARAM, tol=1e-3
        ),
        uninformed_guess=0.5,
    )
    return result._replace(
        scores=result.scores.select(
            "invoice_id",
            "vendor_id",
            "due_date",
            F.when(due_date < as_of, is_late).alias("was_late"),
            F.col("prediction").alias("late_probability"),
        )
    )


def days_to_pay(books: Books, cutoff: date) -> FitResult:
    """Fit a ridge regression on days to first payment minus the invoice's term days.

    Payments on or before the invoice date, or a year or more after it, are treated as misdated.
    """
    elapsed_days = F.datediff("first_payment_date", "invoice_date")
    actual_days = F.when(elapsed_days.between(1, _MAX_DAYS), elapsed_days)
    result = _fit_and_score(
        books,
        cutoff,
        label=F.when(
            F.col("first_payment_date") < cutoff,
            (actual_days - _term_days()).cast("double"),
        ),
        estimator=GeneralizedLinearRegression(
            family="gaussian", regParam=_L2_REG_PARAM
        ),
        uninformed_guess=0.0,
    )
    return result._replace(
        scores=result.scores.select(
            "invoice_id",
            "vendor_id",
            "invoice_date",
            "amount_usd",
            actual_days.alias("actual_days"),
            _clamp(_term_days() + F.col("prediction"), 1, _MAX_DAYS).alias(
                "predicted_days"
            ),
        )
    )


def late_payment_quality(scores: DataFrame) -> DataFrame:
    """Return one row of classification metrics for invoices with a known outcome."""
    labelled = scores.filter("was_late IS NOT NULL").select(
        F.col("was_late").cast("double").alias("label"), "late_probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(
        labelled
    )
    label = F.col("label")
    return labelled.agg(
        F.count("*").alias("known_outcomes"),
        F.avg(label).alias("late_share"),
        F.when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        F.avg((F.col("late_probability") - label) ** 2).alias("brier_score"),
    )


def days_to_pay_quality(scores: DataFrame) -> DataFrame:
    """Return one row of regression error metrics for predictions with a known actual value."""
    error = F.col("predicted_days") - F.col("actual_days")
    return scores.agg(
        F.count(error).alias("known_values"),
        F.sqrt(F.avg(error**2)).alias("root_mean_squared_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("mean_error"),
    )


def _fit_and_score(
    books: Books,
    cutoff: date,
    label: Column,
    estimator: Estimator,
    uninformed_guess: float,
) -> FitResult:
    """Train on invoices with a non-null ``label`` and score those dated on or after the cutoff."""
    features = _features()
    examples = materialize(
        _enrich_invoices(books).select(
            *("invoice_id", "vendor_id", "amount_usd"),
            *("invoice_date", "due_date", "first_payment_date"),
            label.alias("label"),
            *[
                null_to_zero(expr.cast("double")).alias(name)
                for name, expr in features.items()
            ],
        )
    )
    labelled = examples.filter("label IS NOT NULL")
    label_stats = measure(
        labelled, mean=F.avg("label"), varies=F.min("label") < F.max("label")
    )
    global_mean = (
        uninformed_guess if label_stats["mean"] is None else label_stats["mean"]
    )

    residual = F.col("label") - global_mean
    residual_sum = F.col("excess")
    smoothed_count = F.col("invoices") + _PRIOR_INVOICES
    vendor_stats = labelled.groupBy("vendor_id").agg(
        F.sum(residual).alias("excess"), F.count("*").alias("invoices")
    )
    encodings = vendor_stats.select(
        "vendor_id", (residual_sum / smoothed_count).alias("vendor_record")
    )
    scoring_df = lookup_join(
        examples.filter(F.col("invoice_date") >= cutoff), encodings, "vendor_id"
    )
    if not label_stats["varies"]:
        return FitResult(
            scoring_df.withColumn("prediction", F.lit(global_mean)), None, encodings
        )

    # Use leave-one-out encoding so that an invoice's own label does not leak into its features.
    training_df = lookup_join(labelled, vendor_stats, "vendor_id").withColumn(
        "vendor_record", (residual_sum - residual) / (smoothed_count - 1)
    )
    feature_columns = [*features, "vendor_record"]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model_input = materialize(training_df.select("label", *feature_columns))
    model = Pipeline(stages=[assembler, estimator]).fit(model_input)
    return FitResult(
        model.transform(scoring_df.fillna({"vendor_record": 0.0})), model, encodings
    )


def _enrich_invoices(books: Books) -> DataFrame:
    invoices = with_as_of_version(
        with_first_payment(books.invoices, books.payments),
        books.versions,
        "invoice_date",
        *("category", "region", "payment_terms_days"),
    )
    orders = books.orders.select("po_id", "po_amount", "goods_receipt_date")
    return lookup_join(invoices, orders, "po_id")


def _features() -> dict[str, Column]:
    """Return the features available on an invoice's issue date. Nulls are later imputed as 0."""
    return {
        "term_months": _clamp(_term_days(), 1, 120) / 30,
        "due_at_once": F.col("due_date") <= F.col("invoice_date"),
        "months_beyond_agreed": _clamp(
            _term_days() - F.col("payment_terms_days"), -60, 60
        )
        / 30,
        "magnitude": F.log10(F.abs("amount_usd") + 1),
        "is_credit": F.col("amount") <= 0,
        "has_no_order": F.isnull("po_amount"),
        "exceeds_order": ratio("amount", "po_amount") > 1.05,
        "goods_received": F.col("goods_receipt_date") <= F.col("invoice_date"),
    } | {
        f"{column}_{index}": F.col(column) == value
        for column in ("category", "region")
        for index, value in enumerate(VOCABULARIES[column])
    }


def _term_days() -> Column:
    return _clamp(F.datediff("due_date", "invoice_date"), 1, _MAX_DAYS)


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
