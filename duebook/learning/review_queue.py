"""Rank all invoices by how anomalous they are for their vendor.

Each signal is a leave-one-out z-score against the vendor's other invoices, so an outlier cannot
mask itself by shifting the mean. The signals are log-damped before they are summed, which ranks
an invoice that is anomalous on several signals above one that is extreme on just one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import null_to_zero
from duebook.functions.text import concat_flags
from duebook.layers.dimensions import with_as_of_version
from duebook.operators.joins import lookup_join
from duebook.operators.running import with_rank
from duebook.sources.workspace import materialize

# A signal of at least this many standard deviations is listed as a review reason.
DEVIATION_THRESHOLD = 3.0

# Weight, in invoices, of the prior that smooths each vendor's variance so it is never zero.
_PRIOR_INVOICES = 5


class _Feature(NamedTuple):
    """An integer-valued invoice feature and its typical within-vendor standard deviation."""

    value: Column
    usual_spread: int


def build_review_queue(
    invoices: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return every invoice with its four anomaly signals, ``reasons`` and 1-based review rank."""
    features = _features()
    with_terms = with_as_of_version(
        invoices, versions, "invoice_date", "payment_terms_days"
    )
    output_cols = [
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "amount_usd",
        "gl_account_id",
    ]
    invoice_features = materialize(
        lookup_join(with_terms, orders.select("po_id", "po_date"), "po_id").select(
            *output_cols,
            *[
                feature.value.cast("double").alias(name)
                for name, feature in features.items()
            ],
        )
    )
    vendor_stats = invoice_features.groupBy("vendor_id").agg(
        F.count("*").alias("invoices"),
        *[moment for name in features for moment in _moments(name)],
    )
    account_keys = ["vendor_id", "gl_account_id"]
    account_counts = invoice_features.groupBy(*account_keys).agg(
        F.count("*").alias("on_account")
    )
    z_scores = {
        name: _deviation(name, feature.usual_spread)
        for name, feature in features.items()
    }
    signals = {
        "amount_signal": z_scores["magnitude"],
        "timing_signal": F.greatest(z_scores["day"], z_scores["days_since_order"]),
        "terms_signal": z_scores["days_beyond_agreed"],
        # Convert the account's frequency for this vendor to a z-score of roughly equal rarity.
        "account_signal": F.sqrt(2 * F.log(F.col("invoices") / F.col("on_account"))),
    }
    score = sum(F.log1p(F.col(name) ** 2) for name in signals)
    reasons = concat_flags(
        {
            name.removesuffix("_signal").upper(): F.col(name) >= DEVIATION_THRESHOLD
            for name in signals
        }
    )
    scored = (
        lookup_join(
            lookup_join(invoice_features, vendor_stats, "vendor_id"),
            account_counts,
            account_keys,
        )
        .select(
            *output_cols,
            *[F.round(signal, 3).alias(name) for name, signal in signals.items()],
        )
        .withColumns({"suspicion_score": F.round(score, 3), "reasons": reasons})
    )
    ranked = with_rank(scored, "review_rank", [F.desc("suspicion_score"), "invoice_id"])
    return ranked.select("review_rank", *scored.columns)


def _features() -> dict[str, _Feature]:
    days_until_due = F.datediff("due_date", "invoice_date")
    return {
        "magnitude": _Feature(F.round(100 * F.log1p(F.abs("amount_usd"))), 100),
        "day": _Feature(F.unix_date("invoice_date"), 200),
        "days_since_order": _Feature(F.datediff("invoice_date", "po_date"), 20),
        "days_beyond_agreed": _Feature(days_until_due - F.col("payment_terms_days"), 7),
    }


def _moments(name: str) -> list[Column]:
    value = F.col(name)
    return [
        F.count(value).alias(f"{name}_count"),
        F.sum(value).alias(f"{name}_sum"),
        F.sum(value * value).alias(f"{name}_squares"),
    ]


def _deviation(name: str, prior_stddev: int) -> Column:
    """Return the absolute leave-one-out z-score within the vendor; 0 if the value or mean is null."""
    value = F.col(name)
    n_others = F.col(f"{name}_count") - 1
    mean = F.try_divide(F.col(f"{name}_sum") - value, n_others)
    sum_sq_dev = F.greatest(
        F.col(f"{name}_squares") - value * value - n_others * mean * mean, F.lit(0)
    )
    variance = (sum_sq_dev + _PRIOR_INVOICES * prior_stddev**2) / (
        n_others + _PRIOR_INVOICES
    )
    return null_to_zero(
        F.abs(value - mean) / F.sqrt(variance * (1 + F.try_divide(F.lit(1), n_others)))
    )
