"""CSV I/O for extracts and exports: UTF-8, header row, comma delimiter, doubled-quote escaping."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duebook.functions import ColumnOrName, as_column
from duebook.functions.text import empty_to_null
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.running import with_running_totals
from duebook.sources.tables import create_literal_df
from duebook.sources.workspace import materialize

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Fail the read if the header does not match the schema or a record has the wrong field count.
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Lineage columns: a record's source file and the physical line on which it starts.
POSITION_COLUMNS = ("_source_file", "_file_row_number")

# Gzip is not splittable (one task per file), so cap staged files at about this many rows.
ROWS_PER_STAGED_FILE = 2_000_000

# Matches one field: fully quoted with inner quotes doubled, or containing no commas or quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def stage_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame unchanged as gzipped CSV. ``output_dir`` must not already exist."""
    df.write.options(
        **CSV_OPTIONS, compression="gzip", maxRecordsPerFile=ROWS_PER_STAGED_FILE
    ).csv(output_dir)


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed into records."""


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or directory with strict validation. Empty fields become null.

    Each record includes ``_source_file`` and ``_file_row_number``, the physical line on which it
    starts. Every file must start with a header matching the schema, and every later line must
    belong to a well-formed record with the same field count. Anything else, including a blank
    line, fails the read.

    Files are scanned once as text lines, so uncompressed files can be split across tasks.
    """
    fields = StructType.fromDDL(schema)
    text, line_no = F.col("text"), F.col("line")
    # Trim only when needed: rtrim scans the whole line even if there is nothing to remove.
    trimmed = F.when(text.endswith("\r"), F.rtrim(text, F.lit("\r"))).otherwise(text)
    raw_values = F.when(text.contains('"'), split_record_fields(text)).otherwise(
        F.split(text, ",")
    )
    values = [unquote_field(F.get("cells", i)) for i in range(len(fields))]
    # Validate the raw text only: filtering on parsed values would re-split the line for each value.
    is_valid = F.when(line_no > 1, is_valid_record(text, len(fields))).otherwise(
        _is_header(text, fields)
    )
    parse_error = F.raise_error(
        F.format_string("line %d of %s is malformed", line_no, "file")
    )

    def cast_or_fail(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return value
        return F.when(
            value.isNotNull(), F.coalesce(value.try_cast(field.dataType), parse_error)
        )

    return (
        _assemble_records(
            spark.read.text(path, lineSep="\n"), spark.read.load(path, "binaryFile")
        )
        .withColumn("text", trimmed)
        .withColumn("cells", raw_values)
        .filter(F.when(is_valid, line_no > 1).otherwise(parse_error))
        .select(
            *[
                cast_or_fail(value, field).alias(field.name)
                for value, field in zip(values, fields)
            ],
            F.col("file").alias("_source_file"),
            line_no.alias("_file_row_number"),
        )
    )


def _is_header(line: Column, fields: StructType) -> Column:
    """Check whether a line lists exactly these field names, ignoring case and optional quotes."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, fields.names)
    )
    return F.lower(line).rlike(rf"^{header_pattern}\z")


def _assemble_records(raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Assemble text lines into records with their ``file``, starting ``line`` and ``text``.

    Lines get consecutive IDs within each file split. Once checkpointed, these IDs yield physical
    line numbers without sorting or grouping the lines by file. A file path is often longer than a
    line, so lines store only its hash, and the path is restored from the file ``listing``.
    """
    path = F.col("_metadata.file_path")
    file_key = F.xxhash64(path).alias("file_key")
    text = F.col("value")
    quote_count = F.when(
        text.contains('"'), F.regexp_count(text, F.lit('"'))
    ).otherwise(0)
    lines = materialize(
        raw_lines.select(
            file_key,
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            text.alias("text"),
            (quote_count % 2).alias("odd"),
        )
    )
    # The window that sums over a file's splits also propagates the file path, avoiding a join.
    file_window = Window.partitionBy("file_key")
    lines_before = F.sum("lines").over(file_window.orderBy("split")) - F.col("lines")
    splits = broadcast_if_small(
        lines.groupBy("file_key", "split")
        .agg(
            F.min("serial").alias("first"),
            F.count("*").alias("lines"),
            F.sum("odd").alias("odd"),
        )
        .unionByName(
            listing.select(file_key, path.alias("file")), allowMissingColumns=True
        )
        .select(
            "file_key",
            "split",
            (lines_before + 1 - F.col("first")).alias("offset"),
            F.sum("odd").over(file_window).alias("odd_lines"),
            F.max("file").over(file_window).alias("file"),
        )
        .dropna(subset=["file", "split"])
    )
    file_count, has_multiline, unclosed_quote_file = splits.selectExpr(
        "count_if(split = 0)",
        "bool_or(odd_lines > 0)",
        "min(if(odd_lines % 2 = 1, file, NULL))",
    ).first()
    if file_count < len(raw_lines.inputFiles()):
        raise MalformedCsvError(f"{_find_empty_file(raw_lines, splits)} has no header")
    if unclosed_quote_file is not None:
        raise MalformedCsvError(
            f"{unclosed_quote_file} is malformed: its quotes do not pair up"
        )

    numbered = lookup_join(lines, splits, ["file_key", "split"], "inner").withColumn(
        "line", F.col("serial") + F.col("offset")
    )
    records = numbered.filter("odd_lines = 0").select("file", "line", "text")
    return (
        records.union(_merge_multiline_records(numbered.filter("odd_lines > 0")))
        if has_multiline
        else records
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line continues the previous one while a quote is open."""
    lines = lines.select("file", "line", "text", "odd")
    with_quote_totals = with_running_totals(
        lines, ["line"], {"quotes": "odd"}, ["file"]
    )
    record_start_flag = 1 - (F.col("quotes") - F.col("odd")) % 2
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))
    return (
        with_running_totals(
            with_quote_totals, ["line"], {"record": record_start_flag}, ["file"]
        )
        .groupBy("file", "record")
        .agg(
            F.min("line").alias("line"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .drop("record")
    )


def _find_empty_file(raw_lines: DataFrame, splits: DataFrame) -> str:
    file_rows = [{"file": path} for path in raw_lines.inputFiles()]
    # Normalize URIs: inputFiles() returns "file:///" where the scan metadata has "file:/".
    normalized_path = F.regexp_replace("file", ":///", ":/")
    input_files = create_literal_df(raw_lines.sparkSession, file_rows, "file string")
    return (
        input_files.select(normalized_path)
        .subtract(splits.select(normalized_path))
        .first()[0]
    )


def is_valid_record(line: ColumnOrName, width: int) -> Column:
    """Check whether a physical line is a well-formed record with exactly ``width`` fields.

    Without quotes every comma is a delimiter, so only lines with quotes need the slower regex.
    """
    text = as_column(line)
    matches_regex = text.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}\z"
    )
    return F.when(~text.contains('"'), F.size(F.split(text, ",")) == width).otherwise(
        matches_regex
    )


def split_record_fields(line: ColumnOrName) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes. Empty fields become null."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
