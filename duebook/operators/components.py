"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
few iterations even for long chains, never increases the edge count, and finds a high-degree node's
minimum neighbour by ordinary aggregation, so no task holds a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node id in its component.

    ``edge_list`` has two columns of non-null node ids. Roots themselves get no row.
    """
    src, dst = edge_list.columns
    edges = (
        edge_list.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        .filter("high != low")
        .distinct()
    )
    edges = materialize(_collapse_chunks(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _collapse_chunks(edges: DataFrame) -> DataFrame:
    """Collapse the local components of each chunk of edges into stars, to save iterations.

    A chunk is a hundred Arrow batches, by default a million edges.
    """

    # Nested, with local imports, so that executors can run it without this package.
    def collapse(batches):
        from itertools import batched

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for chunk in batched(batches, 100):
            columns = pa.concat_batches(chunk).columns
            nodes = pc.unique(pa.concat_arrays(columns)).sort()
            high, low = (
                pc.index_in(endpoints, nodes).to_numpy() for endpoints in columns
            )
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                endpoints = root[high], root[low]
                np.minimum.at(root, np.maximum(*endpoints), np.minimum(*endpoints))
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
            )

    return edges.mapInArrow(collapse, edges.schema)


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_ids = _min_neighbors(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_ids, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbors(edges), "high", "inner")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()
