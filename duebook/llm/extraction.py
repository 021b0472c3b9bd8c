"""Extract the main text of web pages using per-host voting on DOM paths.

A site builds its pages from a few templates. Each page votes for the path of its highest-scoring
container: its tags and class names, without generated parts such as numbers. A host's top paths
are then applied to all its pages, including those where a long advert outscores a short article.
Only hashes of hosts and paths are shuffled for the vote, and counts are pre-aggregated map-side.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_strings, make_text_udf
from duebook.llm.frames import with_lookup
from duebook.llm.outline import OutlineParser
from duebook.llm.urls import url_host
from duebook.operators.joins import broadcast_if_small
from duebook.operators.running import with_group_total
from duebook.sources.workspace import materialize


def select_content_paths(
    pages: DataFrame, *, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the content ``paths`` for each ``site`` (host hash), by descending vote count.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host has
    at most 1 / ``min_share`` paths. Ties go to the smaller hash. A page does not vote if it has no
    host, or no container that scores higher than the page as a whole.
    """

    def find_best_path(html: pa.Array) -> pa.Array:
        return pa.array(
            [OutlineParser(page).best_path() for page in as_strings(html)], pa.int64()
        )

    path = make_text_udf(find_best_path, "long")("html")
    page_paths = pages.select(_host_hash().alias("site"), path.alias("path"))
    votes = materialize(
        page_paths.groupBy("site", "path").agg(F.count("*").alias("votes"))
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
    return (
        with_group_total(
            votes.filter("site IS NOT NULL AND path != 0"), "cast", "votes", ["site"]
        )
        .filter(
            F.col("votes") >= F.greatest(F.lit(min_votes), min_share * F.col("cast"))
        )
        .groupBy("site")
        .agg(ranking["path"].alias("paths"))
    )


def with_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add ``text``, the article extracted from each page's full ``html`` based on its ``url`` host.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed; article headings are kept. Character references are decoded, whitespace within a block
    is collapsed to a single space, and blocks are joined with newlines in document order.

    ``content_paths`` is the output of ``select_content_paths``, computed from ``pages`` by default.
    A page uses the first of its host's paths that it contains. If none matches, or it has no URL,
    it falls back to its own best container. Null or empty HTML gives an empty text, and duplicate
    rows each count as a vote. All rows and columns are preserved, except that an existing ``text``
    column is overwritten.
    """

    def extract_main_text(html: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(as_strings(html), paths.to_pylist())
        return pa.array(
            [OutlineParser(page).text(host_paths or ()) for page, host_paths in pairs],
            pa.string(),
        )

    extract_udf = make_text_udf(extract_main_text, "string")
    content_paths = broadcast_if_small(
        select_content_paths(pages) if content_paths is None else content_paths
    )
    return with_lookup(
        pages,
        _host_hash(),
        content_paths,
        lambda site: {"text": extract_udf("html", site["paths"])},
    )


def _host_hash() -> Column:
    host = url_host("url")
    return F.when(host != "", F.xxhash64(host))
