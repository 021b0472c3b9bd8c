"""Vendor history audits for a manually maintained SCD Type 2 dimension and the source extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import null_to_zero
from duebook.functions.text import empty_to_null, pass_or_fail
from duebook.layers import silver
from duebook.layers.dimensions import VENDOR_HISTORY
from duebook.operators.intervals import EffectiveDateRanges, is_reversed
from duebook.operators.joins import lookup_join


def audit_version_ranges(versions: DataFrame) -> DataFrame:
    """Check that each vendor has exactly one current row and no date range gaps or overlaps."""
    ranges = EffectiveDateRanges(versions, "vendor_id", "vendor_key")
    counts_df = versions.groupBy("vendor_id").agg(
        F.count("*").alias("version_count"),
        F.count_if("is_current").alias("current_versions"),
        F.count_if(is_reversed()).alias("reversed_ranges"),
    )
    max_violations = F.greatest("reversed_ranges", "overlapping_pairs", "broken_links")
    return (
        counts_df.join(ranges.overlapping_pairs(), "vendor_id", "left")
        .withColumn("overlapping_pairs", null_to_zero("overlapping_pairs"))
        .join(ranges.broken_links(), "vendor_id")
        .withColumn(
            "result",
            pass_or_fail((F.col("current_versions") == 1) & (max_violations == 0)),
        )
    )


def find_invoice_version_mismatches(
    invoices: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find invoices whose range join has zero or multiple matches, or differs from an as-of join."""
    problem = (
        F.when(F.col("matches") == 0, "NO_VERSION")
        .when(F.col("matches") > 1, "SEVERAL_VERSIONS")
        .when(F.col("range_id") != F.col("asof_id"), "ROUTES_DISAGREE")
    )
    join_keys = ["vendor_id", "invoice_date"]
    mismatches_df = (
        EffectiveDateRanges(versions, "vendor_id", "vendor_key")
        .cover(invoices, "invoice_date")
        .select(
            *join_keys,
            F.col("matches").alias("matching_versions"),
            F.col("range_id").alias("range_vendor_key"),
            F.col("asof_id").alias("asof_vendor_key"),
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
    invoice_amounts_df = invoices.select("invoice_id", *join_keys, "amount_usd")
    return lookup_join(invoice_amounts_df, mismatches_df, join_keys, "inner")


def compare_vendor_extracts(
    first_extract: DataFrame, second_extract: DataFrame
) -> DataFrame:
    """Return the field-level differences between two raw vendor extracts, with their change type.

    A change is COSMETIC if the parsed values are equal, TRACKED if it creates a new SCD version,
    and UNTRACKED otherwise. A vendor present in only one extract is DROPPED or ADDED.
    """
    before_df = _build_field_struct(first_extract, "before")
    after_df = _build_field_struct(second_extract, "after")
    joined_df = before_df.join(after_df, "vendor_id", "full")
    presence_change = F.when(F.isnull("after"), "DROPPED").when(
        F.isnull("before"), "ADDED"
    )
    null_string = F.lit(None).cast("string")
    differences = [("vendor_id", presence_change, null_string, null_string)]
    for column in silver.VENDORS.columns[1:]:
        before, after = F.col("before")[column], F.col("after")[column]
        tracking_label = "TRACKED" if column in VENDOR_HISTORY.tracked else "UNTRACKED"
        change_type = F.when(
            before["read"].eqNullSafe(after["read"]), "COSMETIC"
        ).otherwise(tracking_label)
        has_changed = before["raw"] != after["raw"]
        differences.append(
            (column, F.when(has_changed, change_type), before["raw"], after["raw"])
        )
    diff_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            change_type.alias("kind"),
            empty_to_null(before).alias("raw_before"),
            empty_to_null(after).alias("raw_after"),
        )
        for column, change_type, before, after in differences
    ]
    return joined_df.select("vendor_id", F.inline(F.array(*diff_structs))).filter(
        "kind IS NOT NULL"
    )


def _build_field_struct(extract: DataFrame, struct_name: str) -> DataFrame:
    """Build a struct of each field's raw and parsed values per valid, deduplicated vendor."""
    rules = silver.VENDORS
    parsed = rules.values()
    fields = [
        F.struct(
            silver.raw_col(column).alias("raw"), parsed[column].alias("read")
        ).alias(column)
        for column in rules.columns[1:]
    ]
    deduplicated_df = silver.deduplicate_valid_rows(
        silver.validate_rows(extract, rules), rules
    )
    return deduplicated_df.select("vendor_id", F.struct(*fields).alias(struct_name))
