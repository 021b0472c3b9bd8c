"""Helpers for building small test corpora. All prose, languages and noisy text are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung keit ü ß ö ver ge ein tz pf ach".split(),
    "cc": "é è eau aux oi que ment ç ier elle ê ou".split(),
}
# Names of the operators' internal columns, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "id key _key _KEY_ _match _record _number _stays _slice _table__key count rank root chunk "
    "vector statistics document place score a.b with`tick"
).split()
MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.shuffle.partitions": "4",
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, sentence_count: int, lang: str = "aa") -> str:
    lengths = [rng.randint(4, 14) for _ in range(sentence_count)]
    return " ".join(
        " ".join(words(rng, length, lang)).capitalize() + "." for length in lengths
    )


def generate_noisy_text(rng: random.Random, word_count: int) -> str:
    add_noise = rng.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w} {w} {w}", lambda w: f"{w} |"]
    )
    return " ".join(map(add_noise, words(rng, word_count)))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    return [
        (-1, None, "aa", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\x0b\x0c", "aa", None),
        (-4, "12 345 ?!", "aa", "web"),
        (-5, "x" * 700_000, None, None),
        (-6, generate_prose(rng, 15_000), "aa", "books"),
        (None, generate_prose(rng, 9), "aa", "web"),
        (None, None, None, None),
        *[(-7, generate_prose(rng, 9), "aa", "web")] * 3,
        (-8, generate_prose(rng, 9), None, None),
        (-8, generate_prose(rng, 9), None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
