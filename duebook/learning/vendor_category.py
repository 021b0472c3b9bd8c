"""Suggest a vendor's category from the GL accounts and amounts of its invoices.

The model is multinomial naive Bayes. It consists only of counts, so a vendor's own contribution can
be subtracted exactly and each vendor is scored leave-one-out, without label leakage. Per-category
values are stored as structs with one field per category.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import null_to_zero, ratio
from duebook.functions.text import null_to_unknown
from duebook.layers.dimensions import with_current_version
from duebook.operators.joins import lookup_join
from duebook.policy import UNKNOWN, VOCABULARIES
from duebook.sources.workspace import materialize

_CATEGORIES = VOCABULARIES["category"]

# Sentinel feature with one row per vendor. It holds the vendor's invoice count and has zero weight.
_ANY_INVOICE = "any"


def suggest_categories(
    invoices: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Predict a category, with its probability, for each vendor that has a version and invoices.

    The suggestion is 'Unknown' only if no other vendor has a known category.
    """
    scores = {category: F.col("score")[category] for category in _CATEGORIES}
    max_score = F.col("best")
    prediction = F.coalesce(
        *[F.when(score == max_score, category) for category, score in scores.items()]
    )
    relative_probs = [
        null_to_zero(F.exp(score - max_score)) for score in scores.values()
    ]
    return (
        _log_posteriors(
            materialize(_build_vendor_features(invoices, accounts, versions))
        )
        .withColumn("best", F.greatest(*scores.values()))
        .select(
            "vendor_id",
            "current_category",
            "invoice_count",
            null_to_unknown(prediction).alias("suggested_category"),
            null_to_zero(ratio(F.lit(1), sum(relative_probs))).alias("confidence"),
        )
    )


def agreement(suggestions: DataFrame) -> DataFrame:
    """Compute how often suggested and current categories match, per known category and for 'All'."""
    return (
        suggestions.filter(F.col("current_category") != UNKNOWN)
        .withColumn("agrees", F.col("suggested_category") == F.col("current_category"))
        .rollup("current_category")
        .agg(F.count("*").alias("vendors"), F.count_if("agrees").alias("agreeing"))
        .fillna({"current_category": "All"})
        .withColumn("agreement_ratio", ratio("agreeing", "vendors"))
    )


def _build_vendor_features(
    invoices: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count each vendor's invoices by account and by order of magnitude of the amount.

    A feature's weight is the bit length of its count, so that a very large vendor neither
    dominates its category nor gets an overconfident score.
    """
    account_lookup = accounts.select(
        F.col("account_id").alias("gl_account_id"), "account_id"
    )
    account_feature = F.concat_ws(":", F.lit("account"), "account_id")
    magnitude_feature = F.concat(
        F.lit("digits:"), F.floor(F.log10(F.abs("amount_usd") + 1))
    )
    counts = (
        lookup_join(invoices, account_lookup, "gl_account_id")
        .withColumn(
            "trait",
            F.explode(F.array(F.lit(_ANY_INVOICE), account_feature, magnitude_feature)),
        )
        .groupBy("vendor_id", "trait")
        .agg(F.count("*").alias("invoices"))
    )
    weight = F.when(F.col("trait") == _ANY_INVOICE, 0).otherwise(
        F.length(F.bin("invoices"))
    )
    return (
        with_current_version(counts, versions, current_category="category")
        .filter("current_category IS NOT NULL")
        .withColumn("weight", weight)
    )


def _log_posteriors(features: DataFrame) -> DataFrame:
    """Compute each vendor's ``score`` per category; null if no other vendor has the category."""
    weight, one = F.col("weight"), F.lit(1)
    vendor_indicator = (F.col("trait") == _ANY_INVOICE).cast("int")
    feature_totals = features.groupBy("trait").agg(
        _sums_per_category(weight).alias("trait_weight")
    )
    global_totals = features.agg(
        F.struct(
            _sums_per_category(weight).alias("weight"),
            _sums_per_category(vendor_indicator).alias("vendors"),
            F.countDistinct("trait").alias("traits"),
        )
    )

    def leave_one_out(totals_col: str, category: str, own_value: Column) -> Column:
        return F.col(totals_col)[category] - _value_if_category(category, own_value)

    def sum_weighted_log_counts(category: str) -> Column:
        return F.sum(weight * F.log1p(leave_one_out("trait_weight", category, weight)))

    def log_posterior(category: str) -> Column:
        log_prior = F.log(leave_one_out("overall.vendors", category, one))
        smoothed_weight = leave_one_out("overall.weight", category, weight) + F.col(
            "overall.traits"
        )
        # Round so that floating-point summation order cannot decide a tie.
        return F.round(
            log_prior + F.col("fit")[category] - weight * F.log(smoothed_weight), 9
        )

    return (
        lookup_join(features, feature_totals, "trait")
        .groupBy("vendor_id", "current_category")
        .agg(
            F.max("invoices").alias("invoice_count"),
            F.sum(weight).alias("weight"),
            _struct_per_category(sum_weighted_log_counts).alias("fit"),
        )
        .withColumn("overall", global_totals.scalar())
        .withColumn("score", _struct_per_category(log_posterior))
    )


def _struct_per_category(build_field: Callable[[str], Column]) -> Column:
    return F.struct(
        *[build_field(category).alias(category) for category in _CATEGORIES]
    )


def _sums_per_category(value: Column) -> Column:
    return _struct_per_category(
        lambda category: F.sum(_value_if_category(category, value))
    )


def _value_if_category(category: str, value: Column) -> Column:
    """Return ``value`` if the row's vendor is in ``category``, otherwise 0."""
    return F.when(F.col("current_category") == category, value).otherwise(0)
