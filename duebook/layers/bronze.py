"""Bronze layer: source values stored as unmodified strings, with lineage metadata."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.text import clean_text
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.sources import csv_files
from duebook.sources.tables import EXTRACT_COLUMNS, EXTRACT_HEADERS

LINEAGE_COLUMNS = (*csv_files.POSITION_COLUMNS, "_load_ts")


def load_timestamp() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def select_business_columns(df: DataFrame) -> DataFrame:
    """Drop underscore-prefixed metadata columns, such as lineage and load time."""
    metadata_columns = [column for column in df.columns if column.startswith("_")]
    return df.drop(*metadata_columns) if metadata_columns else df


def with_lineage(records: DataFrame) -> DataFrame:
    """Add the load timestamp to CSV records, completing their :data:`LINEAGE_COLUMNS`."""
    return records.withColumn("_load_ts", load_timestamp())


def validate_lines(lines: DataFrame, extract: str = "raw_invoices") -> DataFrame:
    """Add ``is_header`` and the validity flag ``is_sound`` to each physical line of the source files.

    A file's lowest-numbered line is its header and must match the extract's header exactly. All
    other lines must be well-formed CSV records. Field values are not validated here.
    """
    header_lines = lines.groupBy("source_file").agg(
        F.min("line_no").alias("header_line")
    )
    is_header = F.col("line_no") == F.col("header_line")
    is_valid = F.when(
        is_header, F.col("line_text") == EXTRACT_HEADERS[extract]
    ).otherwise(csv_files.is_valid_record("line_text", len(EXTRACT_COLUMNS[extract])))
    return lookup_join(
        lines, broadcast_if_small(header_lines), "source_file", "inner"
    ).withColumns({"is_header": is_header, "is_sound": is_valid})


def summarize_file_validation(validated_lines: DataFrame) -> DataFrame:
    """Return each file's validation metrics and status: BAD_HEADER, BAD_RECORD, EMPTY or ACCEPTED."""
    is_record = ~F.col("is_header")
    is_malformed = is_record & ~F.col("is_sound")
    status = (
        F.when(~F.col("header_ok"), "BAD_HEADER")
        .when(F.col("bad_records") > 0, "BAD_RECORD")
        .when(F.col("record_count") == 0, "EMPTY")
        .otherwise("ACCEPTED")
    )
    return (
        validated_lines.groupBy("source_file")
        .agg(
            F.bool_or(F.col("is_header") & F.col("is_sound")).alias("header_ok"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_malformed).alias("bad_records"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("verdict", status)
    )


def get_malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that cause a file to be rejected, for reporting to the data provider."""
    return validated_lines.filter(~F.col("is_sound")).select(
        "source_file", "line_no", "is_header", "line_text"
    )


def get_accepted_lines(
    validated_lines: DataFrame, file_summary: DataFrame
) -> DataFrame:
    """Return the data lines of accepted files. One malformed line rejects the entire file."""
    accepted = broadcast_if_small(
        file_summary.filter("verdict = 'ACCEPTED'").select("source_file")
    )
    return lookup_join(
        validated_lines.filter(~F.col("is_header")),
        accepted,
        "source_file",
        "left_semi",
    )


def parse_records(lines: DataFrame, extract: str = "raw_invoices") -> DataFrame:
    """Split accepted lines into the extract's columns. Only the CSV quoting is removed."""
    return lines.withColumn(
        "fields", csv_files.split_record_fields("line_text")
    ).select(
        "source_file",
        F.col("line_no").alias("file_row_number"),
        *[
            csv_files.unquote_field(F.get("fields", index)).alias(column)
            for index, column in enumerate(EXTRACT_COLUMNS[extract])
        ],
        load_timestamp().alias("load_ts"),
    )


def find_duplicate_records(lines: DataFrame) -> DataFrame:
    """Return invoice ids duplicated within a file, with their first and last line numbers."""
    first_field = csv_files.unquote_field(
        F.get(csv_files.split_record_fields("line_text"), 0)
    )
    return (
        lines.groupBy("source_file", clean_text(first_field).alias("invoice_id"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("line_no").alias("first_file_line"),
            F.max("line_no").alias("last_file_line"),
            (F.min("line_text") == F.max("line_text")).alias("identical"),
        )
        .filter("occurrences > 1 AND invoice_id IS NOT NULL")
    )
