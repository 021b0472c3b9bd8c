"""Convert reply trees into training conversations.

A *messages* table has conv_id, message_id, parent_id, role, text and score. Self-joins on the ids
alone enumerate every root-to-leaf path by pointer doubling, so a depth of d takes about log2(d)
joins. The best paths of each tree are then combined with their texts and formatted. The texts of
a small tree are shuffled once, by tree. Those of a large tree are grouped by message to attach
their path positions, and then by conversation part.
"""

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.frames import settled, stored
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.running import with_running_totals

# A turn consists of TURN_START, the role, a newline, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every special token begins with "<|", so escaped text cannot contain one. Replacements are applied
# in this order and undone in reverse. Roles also escape newlines, since a newline ends the role.
_TEXT_ESCAPES = (("<\\", "<\\e"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "<\\n"))
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of conv_id, turn, role and text to messages, each replying to the previous row.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and then by the MD5 of the text, treating nulls as empty. Other columns are dropped.

    The ordering is range-partitioned, so a long conversation spans many tasks. To avoid shuffling
    text, a message's text and its parent are returned in separate rows. Message ids are arbitrary.
    """
    content_cols = [_null_to_empty(name).alias(name) for name in ("role", "text")]
    message_id = F.monotonically_increasing_id().alias("message_id")
    texts = stored(turns.select("conv_id", message_id, "turn", *content_cols))
    positions = with_running_totals(
        texts.withColumn("text", F.unhex(F.md5("text"))),
        [F.col("turn").asc_nulls_last(), "role", "text", "message_id"],
        {"place": F.lit(1)},
        ["conv_id"],
    )
    positions = settled(
        positions.select(F.struct("conv_id").alias("tree"), "place", "message_id")
    )
    parents = positions.selectExpr(
        "tree", "place + 1 AS place", "message_id AS parent_id"
    )
    replies = positions.join(parents, ["tree", "place"]).selectExpr(
        "tree.conv_id", "message_id", "parent_id", "CAST(NULL AS double) AS score"
    )
    return texts.drop("turn").unionByName(replies, allowMissingColumns=True)


def build_conversations(
    messages: DataFrame, *, branches: int = 1, part_turns: int = 1024
) -> DataFrame:
    """Format each of the top ``branches`` root-to-leaf paths per tree as a conversation.

    Returns conv_id, ``branch`` (the path's 1-based rank), ``leaf_id``, ``score``, ``n_turns``,
    ``part``, ``text`` and ``loss_spans``. The spans give the 0-based start and the length, in code
    points, of every assistant text within ``text``. ``parse_turns`` and ``unescape`` undo the
    formatting.

    A path of up to ``part_turns`` turns is a single row, part 0. A longer path is split into parts
    whose texts concatenate to the full conversation, so no task holds a whole large tree or path.

    A path's score is the mean of its messages' scores, ignoring nulls and NaNs. Paths with no
    score rank last, and ties go to the longer path, then to the smaller leaf id. A message whose
    parent is null or missing is a root. Messages with a null id, or whose ancestors form a cycle,
    are dropped. Rows that share an id are merged into one message, using the minimum parent, the
    maximum score and the minimum (role, text) among rows that have either. A null role or text is
    treated as empty, a null conv_id is a valid tree key, and other columns are ignored.
    """
    content = F.struct(
        _null_to_empty("role").alias("role"), _null_to_empty("text").alias("text")
    )
    # Wrap conv_id in a struct to make the join key null-safe.
    keyed = messages.filter("message_id IS NOT NULL").select(
        F.struct("conv_id").alias("tree"),
        F.col("message_id").alias("node"),
        "parent_id",
        # Decimal sums are exact, so equally scored paths tie regardless of summation order.
        F.col("score").try_cast("decimal(24,9)").alias("score"),
        F.when(F.isnotnull("role") | F.isnotnull("text"), content).alias("said"),
    )
    nodes = settled(
        keyed.groupBy("tree", "node").agg(
            F.min("parent_id").alias("parent"),
            F.max("score").alias("score"),
            F.count("*").alias("rows"),
        )
    )
    position = F.struct("branch", "leaf", "score", "n_turns", "height").alias("place")
    positions = settled(_select_best_paths(nodes.drop("rows"), branches)).select(
        "tree", "node", position
    )
    texts = keyed.filter("said IS NOT NULL").select("tree", "node", "said")
    rows = texts.unionByName(positions, allowMissingColumns=True)

    tree_sizes = nodes.groupBy("tree").agg(F.sum("rows").alias("rows"))
    large_trees = broadcast_if_small(
        tree_sizes.filter(F.col("rows") > part_turns).select("tree")
    )
    small_tree_rows, large_tree_rows = (
        lookup_join(rows, large_trees, "tree", how) for how in ("anti", "semi")
    )
    small_conversations = _format_conversations(
        _build_turns(small_tree_rows.repartition("tree")), part_turns
    )
    return small_conversations.union(
        _format_conversations(_build_turns(large_tree_rows), part_turns)
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn in a formatted conversation."""
    for turn in _TURN.finditer(text):
        yield unescape(turn[1]), unescape(turn[2])


def unescape(escaped: str) -> str:
    """Restore an escaped role or text to its original value."""
    for literal, escape_sequence in reversed(_ROLE_ESCAPES):
        escaped = escaped.replace(escape_sequence, literal)
    return escaped


def _null_to_empty(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _build_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` from each ``leaf`` to its root, with its ``height`` above the leaf."""
    join_keys = ["tree", "node"]
    jumps = nodes.filter("parent IS NOT NULL").selectExpr(
        *join_keys, "parent AS ancestor"
    )
    leaves = lookup_join(
        nodes,
        jumps.selectExpr("tree", "ancestor AS node").distinct(),
        join_keys,
        "anti",
    )
    paths = active_paths = leaves.selectExpr(
        "tree", "node AS leaf", "node", "0L AS height"
    )

    # ``jumps`` maps each node to its ancestor ``stride`` levels up. In a tree, doubling the stride
    # always reduces the number of jump pointers, so an unchanged count indicates a cycle. Only
    # ``active_paths`` are joined again, so a deep tree adds no work for the shallow ones.
    stride, count, prev_count = 1, jumps.count(), None
    while count not in (0, prev_count):
        ancestor = F.struct(
            F.col("ancestor").alias("node"), F.expr(f"height + {stride} AS height")
        )
        active_paths = settled(
            lookup_join(
                _filter_paths_by_leaf(active_paths, jumps, "semi"), jumps, join_keys
            )
            .select(
                "tree", "leaf", F.inline(F.array(F.struct("node", "height"), ancestor))
            )
            .filter("node IS NOT NULL")
        )
        paths = paths.union(active_paths.filter(F.col("height") >= stride))
        first_hops = jumps.selectExpr("tree", "node AS origin", "ancestor AS node")
        jumps = settled(
            lookup_join(first_hops, jumps, join_keys, "inner").selectExpr(
                "tree", "origin AS node", "ancestor"
            )
        )
        stride, count, prev_count = 2 * stride, jumps.count(), count
    return _filter_paths_by_leaf(paths, jumps, "anti") if count else paths


def _filter_paths_by_leaf(paths: DataFrame, jumps: DataFrame, how: str) -> DataFrame:
    """Keep the paths whose leaf still has a jump pointer ("semi") or has none ("anti")."""
    return lookup_join(
        paths, jumps.selectExpr("tree", "node AS leaf"), ["tree", "leaf"], how
    )


def _select_best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    paths = _build_leaf_paths(nodes)
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("n_turns"), "leaf"
    )
    top_paths = (
        lookup_join(paths, nodes.drop("parent"), ["tree", "node"], "inner")
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"), F.count("*").alias("n_turns"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
    )
    # A path may end in a reference to a missing parent, which the height filter drops.
    return lookup_join(paths, top_paths, ["tree", "leaf"], "inner").filter(
        "height < n_turns"
    )


def _build_turns(rows: DataFrame) -> DataFrame:
    """Pair each message's content with each of its path positions (at most one per branch)."""
    return (
        rows.groupBy("tree", "node")
        .agg(F.min("said").alias("said"), F.collect_list("place").alias("places"))
        .select("tree", "said", F.inline("places"))
    )


def _format_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    role = _null_to_empty("said.role")
    text = _null_to_empty("said.text")
    header = F.concat(F.lit(TURN_START), _escape(role, _ROLE_ESCAPES), F.lit("\n"))
    offset_window = Window.partitionBy("tree", "branch", "n_turns", "part").orderBy(
        F.desc("height")
    )
    with_offsets = (
        turns.withColumn(
            "turn", F.concat(header, _escape(text, _TEXT_ESCAPES), F.lit(TURN_END))
        )
        .withColumns({"header_size": F.length(header), "trained": role == "assistant"})
        .withColumn("part", F.expr(f"(n_turns - 1 - height) DIV {part_turns}"))
        .withColumn("size", F.length("turn").cast("long"))
        .withColumn("start", F.sum("size").over(offset_window) - F.col("size"))
    )
    span = F.struct(
        (F.col("start") + F.col("header_size")).alias("start"),
        (F.col("size") - F.col("header_size") - len(TURN_END)).alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "turn")))
    return (
        with_offsets.groupBy("tree", "branch", "leaf", "score", "n_turns", "part")
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
        .selectExpr(
            "tree.conv_id",
            "branch",
            "leaf AS leaf_id",
            "CAST(score AS double) AS score",
            "n_turns",
            "part",
            "text",
            "loss_spans",
        )
    )
