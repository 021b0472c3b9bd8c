"""Pack token pieces into as few fixed-capacity sequences as possible.

Packing is global across the corpus. ``pack_plan`` turns the length histogram into patterns, and
the n-th piece of each length is assigned to the n-th slot for that length. Only row ids and lengths
are sorted, using range partitions, so arbitrarily skewed length distributions are supported.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import stored, unique_column_name, with_lookup
from duebook.llm.pack_plan import PackingPattern, plan_packing
from duebook.operators.running import with_running_totals
from duebook.sources.tables import create_literal_df

_PLACEMENTS_SCHEMA = (
    "size long, first_rank long, last_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def pack(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Only ``length`` is read. Pieces of equal length are assigned in hash order so that adjacent and
    duplicate rows do not cluster in one sequence. Duplicates count as separate pieces. A piece whose
    length is null or outside 1 to ``capacity`` gets nulls. All rows and columns are preserved, except
    that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "number")
    pieces = stored(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    lengths = pieces.select(
        F.col(row_id_col).alias("number"), F.col("length").cast("long")
    )
    lengths = lengths.filter(F.col("length").between(1, capacity))

    # The histogram has at most ``capacity`` rows, and each pattern nearly exhausts one length, so
    # the capacity also bounds the size of the placements table.
    patterns = plan_packing(dict(lengths.groupBy("length").count().collect()), capacity)
    placements = create_literal_df(
        pieces.sparkSession, _iter_placements(patterns), _PLACEMENTS_SCHEMA
    )
    ranked = with_running_totals(
        lengths, [F.xxhash64("number"), "number"], {"rank": F.lit(1)}, ["length"]
    )
    assignments = ranked.join(
        F.broadcast(placements),
        F.expr("length = size AND rank BETWEEN first_rank AND last_rank"),
    ).selectExpr(
        "number",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return with_lookup(
        pieces,
        F.col(row_id_col),
        assignments,
        lambda slot: {"sequence_id": slot["sequence_id"], "offset": slot["offset"]},
    ).drop(row_id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed ``tokenize_documents`` output into one row per training sequence.

    ``token_ids`` concatenates the pieces' ids without padding. ``doc_ids`` and ``offsets`` mark
    where each piece starts, for building an attention mask.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks and their target positions for each pattern and length."""
    placed_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            yield {
                "size": length,
                "first_rank": placed_counts[length] + 1,
                "last_rank": placed_counts[length] + per_sequence * pattern.sequences,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            placed_counts[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        first_sequence += pattern.sequences
