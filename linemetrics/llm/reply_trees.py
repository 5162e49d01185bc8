"""Select conversations from reply trees.

A message has a ``conv_id``, a ``message_id``, the ``parent_id`` it replies to, a ``role``, a
``text`` and a ``score``. Each root-to-leaf path is one candidate conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.operators.scans import RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.sources.files import written_out


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert numbered turns to reply trees in which each turn's parent is the previous turn.

    Rows with the same ``turn``, including duplicates, are chained in order of role and text.
    Nulls sort first.
    """
    order_cols = ["turn", "role", "text"]
    sequences = Sequences.of(
        turns.select("conv_id", *order_cols), ["conv_id"], order_cols
    )
    message_id = F.col("message_id")
    return sequences.scan(message_id=RunningSum(F.lit(1))).rows.select(
        "conv_id",
        message_id,
        F.when(message_id > 1, message_id - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_top_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns on the top ``branches`` root-to-leaf paths of each conversation.

    Returns ``conv_id``, ``branch`` (1 is the best), ``branch_score``, ``turn`` (0 is the root),
    ``role`` and ``text``; other columns are dropped. Paths are ranked by mean message score,
    then by length, longest first, and then by leaf id.

    Null scores count as 0, and null is treated as a valid id. A message with a missing parent is
    a root. Duplicate ids are resolved by keeping the minimum row. Messages in a reply cycle and
    their descendants are excluded.

    Uses pointer jumping, so a tree of depth d takes about log2(d) self-joins. These joins shuffle
    no text, and only the selected paths are expanded into turns.
    """
    nodes = written_out(_deduplicate_nodes(messages), "messages")
    jump_tables = _build_jump_tables(nodes)
    parents = nodes.select(F.col("up").alias("node")).distinct()
    leaves = (
        jump_tables.pop().where(F.col("up").isNull()).join(parents, "node", "left_anti")
    )

    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("turn"), "node"
    )
    paths = (
        leaves.select(
            "node.conv_id",
            "node",
            (F.col("total") / F.col("depth")).alias("branch_score"),
            (F.col("depth") - 1).alias("turn"),
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .where(F.col("branch") <= branches)
    )
    for level in reversed(range(len(jump_tables))):
        paths = _with_ancestors(paths, jump_tables[level], 2**level)
    turns = paths.join(nodes, "node")
    return turns.select(
        "node.conv_id", "branch", "branch_score", "turn", "role", "text"
    )


def _deduplicate_nodes(messages: DataFrame) -> DataFrame:
    def node_key(id_column: str) -> Column:
        return F.struct("conv_id", F.col(id_column).alias("id"))

    message = F.struct(
        F.when(F.col("parent_id").isNotNull(), node_key("parent_id")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        "role",
        "text",
    )
    deduplicated = messages.groupBy(node_key("message_id").alias("node")).agg(
        F.min(message).alias("message")
    )
    return deduplicated.select("node", "message.*")


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k maps each node to its 2^k-th ancestor, ``up``.

    ``depth`` and ``total`` are the node count and score sum along the jump. ``up`` is null once
    the jump passes the root. In the last table it is null for every node that has a root.
    """
    initial_depth = F.lit(1).cast("long").alias("depth")
    tables = [nodes.select("node", "up", initial_depth, F.col("score").alias("total"))]
    has_ancestor = F.col("up").isNotNull()
    prev_remaining = None
    while (remaining := tables[-1].where(has_ancestor).count()) not in (
        0,
        prev_remaining,
    ):
        table, prev_remaining = tables[-1], remaining
        ancestors = table.select(
            F.col("node").alias("up"), F.struct("*").alias("beyond")
        )
        doubled = table.where(has_ancestor).join(ancestors, "up", "left")
        doubled = doubled.selectExpr(
            "node",
            "beyond.up",
            "depth + coalesce(beyond.depth, 0) AS depth",
            "total + coalesce(beyond.total, 0) AS total",
        )
        tables.append(
            written_out(table.where(~has_ancestor).unionByName(doubled), "jumps")
        )
    return tables


def _with_ancestors(paths: DataFrame, jump_table: DataFrame, steps: int) -> DataFrame:
    """Return each turn in ``paths`` plus its ancestor ``steps`` levels up, if there is one."""
    current = F.struct("node", "turn")
    ancestor = F.struct(
        F.col("up").alias("node"), (F.col("turn") - steps).alias("turn")
    )
    return (
        paths.join(jump_table.select("node", "up").dropna(subset="up"), "node", "left")
        .select("branch", "branch_score", F.inline(F.array(current, ancestor)))
        .where(F.col("turn") >= 0)
    )
