"""Recall of the duplicate detection rule, measured against known duplicates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import null_to_zero
from duebook.operators.sets import union_by_name
from duebook.reports.duplicates import DUPLICATE_RULE, RULE_COLUMNS


def compute_duplicate_recall(
    invoices: DataFrame, known_duplicates: DataFrame
) -> DataFrame:
    """Count the known duplicates that the rule matches to their original, per ``offset_days``.

    ``known_duplicates`` are invoices with their own ids and an ``original_id`` reference. A
    duplicate is ``recovered`` only if the rule returns that exact pair. Matches with other invoices
    are unbounded, so they are counted as ``side_pairs`` without being enumerated.
    """
    known_duplicates = known_duplicates.select(
        *RULE_COLUMNS, "original_id", "offset_days"
    )
    originals_df = invoices.select(
        *RULE_COLUMNS, F.col("invoice_id").alias("original_id")
    )
    same_original_rule = replace(
        DUPLICATE_RULE, keys=(*DUPLICATE_RULE.keys, "original_id")
    )
    detected_counts_df = (
        same_original_rule.pairs(union_by_name([originals_df, known_duplicates]))
        .filter("lower.original_id IN (lower.invoice_id, higher.invoice_id)")
        .groupBy(
            F.coalesce("lower.offset_days", "higher.offset_days").alias("offset_days")
        )
        .agg(F.count("*").alias("found"))
    )
    known_counts_df = (
        DUPLICATE_RULE.with_partner_count(known_duplicates, among=invoices)
        .groupBy("offset_days")
        .agg(F.count("*").alias("planted"), F.sum("partners").alias("pairs"))
    )
    return known_counts_df.join(detected_counts_df, "offset_days", "left").select(
        "offset_days",
        "planted",
        null_to_zero("found").alias("recovered"),
        (F.col("pairs") - null_to_zero("found")).alias("side_pairs"),
    )
