"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import limit_arrow_batch_size
from duebook.operators.joins import lookup_join
from duebook.operators.sets import union_by_name
from duebook.sources.workspace import materialize, new_folder_path

# Arrays are shuffled in parts of this many elements so the merge is spread across tasks.
_PART_ELEMENTS = 1 << 15
_PARTS_SCHEMA = "name string, part int, dtype string, content binary"


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that collides with no existing column, even if prefixed."""
    name = f"_{base_name}"
    while any(column.lower().endswith(name) for column in frame.columns):
        name += "_"
    return name


def with_fields(frame: DataFrame, record: Column, field_names: list[str]) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns of the same name."""
    struct_col = unique_column_name(frame, "record")
    fields = {name: F.col(struct_col)[name] for name in field_names}
    return frame.withColumn(struct_col, record).withColumns(fields).drop(struct_col)


def with_lookup(
    frame: DataFrame,
    key: Column,
    lookup_table: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_table`` on ``key`` and add the columns derived from each match.

    The lookup table's first column is its join key and must be unique. ``columns`` receives the
    remaining columns as one struct, which is null for unmatched rows. The columns it returns
    replace existing columns of the same name.
    """
    key_col = unique_column_name(frame, "key")
    match_col = unique_column_name(frame, "match")
    lookup_key, *value_cols = lookup_table.columns
    keyed = lookup_table.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = lookup_join(frame.withColumn(key_col, key), keyed, key_col)
    return joined.withColumns(dict(columns(F.col(match_col)))).drop(key_col, match_col)


def settled(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up the upstream shuffle files it no longer needs."""
    checkpointed = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def apply_in_passes(
    frame: DataFrame,
    keys: list[str],
    waves: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` in ``waves`` passes, one hash bucket of ``keys`` at a time.

    The transform must process each key independently. Each pass is checkpointed and its shuffle
    files are cleaned up before the next starts. A transform with a large fan-out therefore needs
    shuffle space for only one pass, and completed passes survive the loss of an executor.
    """
    # Salt the hash to avoid skew when the transform partitions by the same keys again.
    pass_id = hash_bucket(F.lit(waves), F.lit("wave"), *keys)
    return union_by_name(
        settled(transform(frame.filter(pass_id == i))) for i in range(waves)
    )


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, so later reads can prune columns."""
    spark = frame.sparkSession
    path = new_folder_path(spark)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def aggregate_arrays(
    frame: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]],
    merge: np.ufunc = np.add,
    dtype: type = np.int64,
) -> dict[str, np.ndarray]:
    """Aggregate a DataFrame into a small number of named, fixed-size arrays.

    Each task runs ``aggregate_partition`` over its batches. Arrays with the same name are merged
    element-wise on the executors, so the driver collects only one array per name.
    """

    def serialize_part(name: str, part_id: int, part: np.ndarray) -> pa.RecordBatch:
        if part.dtype.kind == "i" and part.min() >= 0 and part.max() < 1 << 32:
            part = part.astype(np.min_scalar_type(part.max()))
        columns = [
            [name],
            pa.array([part_id], pa.int32()),
            [part.dtype.str],
            [part.tobytes()],
        ]
        return pa.record_batch(columns, ["name", "part", "dtype", "content"])

    def aggregate_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, array in aggregate_partition(batches).items():
            for part_id, start in enumerate(range(0, len(array), _PART_ELEMENTS)):
                yield serialize_part(
                    name, part_id, array[start : start + _PART_ELEMENTS]
                )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, part_id, part_dtype, content in zip(*batch.columns):
                key = name.as_py(), part_id.as_py()
                part = np.frombuffer(content.as_buffer(), part_dtype.as_py()).astype(
                    dtype
                )
                totals[key] = merge(totals[key], part) if key in totals else part
        for (name, part_id), total in totals.items():
            yield serialize_part(name, part_id, total)

    spark = frame.sparkSession
    limit_arrow_batch_size(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged_parts = (
        frame.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))
        .mapInArrow(aggregate_and_split, _PARTS_SCHEMA)
        .repartition("name", "part")
        .mapInArrow(merge_parts, _PARTS_SCHEMA)
    )
    parts_by_name: dict[str, list[np.ndarray]] = {}
    for name, _, part_dtype, content in sorted(merged_parts.collect()):
        parts_by_name.setdefault(name, []).append(np.frombuffer(content, part_dtype))
    return {
        name: np.concatenate(parts, dtype=dtype)
        for name, parts in parts_by_name.items()
    }


def hash_bucket(num_buckets: Column, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in [0, ``num_buckets``) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), num_buckets)


def replicate_to_tiles(frame: DataFrame, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``chunk`` with chunks in [0, ``num_partners``).

    A tile is a pair of chunks, identified by ``low`` and ``high``. A task that compares the rows
    of a tile holds at most two chunks, regardless of the size of the group.
    """
    return (
        frame.withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_partners - 1))
        )
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .drop("partner")
    )
