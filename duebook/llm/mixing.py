"""Mix data sources to target weights using weighted sampling without replacement.

Each source's target is first filled with full epochs. The remainder is sampled following Efraimidis
and Spirakis, "Weighted Random Sampling with a Reservoir" (2006): each document gets an exponential
sampling key, divided by its quality weight, and documents are selected in key order while their
cumulative size fits. The sort is range-partitioned, so no task holds an entire source. Only sizes
and keys are sorted; the documents are simply compared with their source's cutoff key.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import make_text_udf
from duebook.llm.frames import with_fields, with_lookup
from duebook.llm.words import Words, is_letter
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.running import with_running_totals, with_rank
from duebook.sources.workspace import materialize

_MIN_QUALITY_WEIGHT = 1e-3
_UNIFORM_BITS = 52


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of ``text``, and a heuristic ``quality_weight``.

    The weight is the fraction of words that start with a letter and differ from the previous word.
    Both columns are 0 for null or blank text, and replace existing columns of the same name.
    """

    def size_and_quality(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        valid_counts = words.sum_words(
            is_letter(words.codes[words.starts]) & ~words.repeats()
        )
        columns = [
            pa.array(words.counts),
            pa.array(valid_counts / np.maximum(words.counts, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "quality_weight"])

    stats_udf = make_text_udf(size_and_quality, "size long, quality_weight double")
    return with_fields(docs, stats_udf("text"), ["size", "quality_weight"])


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_rank(sources, "place", [F.col("source").asc_nulls_last()])
    weights = F.lit([float(weight) for weight in weight_cycle])
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


def compute_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus ``source_size`` and ``target``.

    ``docs`` has doc_id, source, size and quality_weight; ``weights`` has source and weight.
    ``budget`` defaults to the total size of all documents and is allocated to sources by weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources. Documents are never split, and the last one is included if more than half
    of it fits, so a source misses its target by at most half a document.

    A null source is treated as a regular source. Sources without a positive weight get no budget,
    and duplicate weight entries for a source are summed. A null or negative size counts as 0, and a
    null, NaN or tiny quality weight as 0.001. Rows with the same id, size and quality weight share
    a sampling key and are sampled together as one document. The result is deterministic for a given
    input and seed. All rows and columns are preserved, except that existing columns with the three
    output names are replaced.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sampling_key = _sampling_key(size, seed)
    sizes_by_key = materialize(
        docs.groupBy(source_key.alias("source"), sampling_key.alias("key")).agg(
            F.sum(size).alias("size")
        )
    )
    weights = weights.select(
        source_key.alias("source"), F.nanvl("weight", F.lit(0.0)).alias("weight")
    )
    targets = _compute_source_targets(sizes_by_key, weights, budget, max_epochs)

    cumulative_sizes = with_running_totals(
        sizes_by_key.filter("size > 0"), ["key"], {"so_far": "size"}, ["source"]
    )
    cutoff_keys = (
        lookup_join(cumulative_sizes, targets, "source", "inner")
        .filter("so_far - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )

    def build_mix_columns(plan: Column) -> dict[str, Column]:
        sampled = F.when(sampling_key <= plan["last_key"], 1).otherwise(0)
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": plan["epochs"] + sampled,
        }

    sampling_plans = broadcast_if_small(lookup_join(targets, cutoff_keys, "source"))
    return with_lookup(docs, source_key, sampling_plans, build_mix_columns)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``compute_mix`` output ``copies`` times."""
    return mixed_docs.withColumn(
        "copies", F.explode(F.array_repeat("copies", F.col("copies")))
    )


def _sampling_key(size: Column, seed: int) -> Column:
    weight = F.nanvl(F.col("quality_weight").cast("double"), F.lit(0.0))
    weight = F.greatest(weight, F.lit(_MIN_QUALITY_WEIGHT))
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", size, weight), 64 - _UNIFORM_BITS
    )
    return -F.log((bits + 0.5) / 2.0**_UNIFORM_BITS) / weight


def _compute_source_targets(
    sizes_by_key: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's size, its target and the number of full epochs in that target.

    This is a water-filling allocation: after redistribution, each target is
    min(cap, level * weight). With sources sorted by cap / weight in descending order, each prefix
    gives the level needed to spend the budget if only those sources were below their caps. The
    true level is the maximum of these, so one running sum is enough and no iteration is needed.
    """
    source_sizes = sizes_by_key.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        lookup_join(source_sizes, source_weights, "source").fillna(0.0, "weight")
    )
    cap = F.col("source_size") * max_epochs
    has_weight = F.col("weight") > 0
    total_size, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, cap))
    ).first()
    spare_capacity = (total_capacity or 0) - (
        (total_size or 0) if budget is None else budget
    )
    running_totals = with_running_totals(
        sources.filter(has_weight),
        [(cap / F.col("weight")).desc(), "source"],
        {"caps": cap, "weights": "weight"},
    )
    (level,) = running_totals.agg(
        F.max((F.col("caps") - spare_capacity) / F.col("weights"))
    ).first()
    target = F.least(cap.cast("double"), F.col("weight") * (level or 0.0))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
