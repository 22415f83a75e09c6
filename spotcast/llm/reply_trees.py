"""Select the highest-scoring root-to-leaf paths of reply trees.

Uses pointer jumping: each self-join of the messages doubles the distance to the known ancestor. A
tree of depth ``d`` therefore takes about ``log2(d)`` joins to score all paths, and as many again to
expand the selected paths into messages. The joins carry only ids and sums; text is joined back at
the end. Ids compress so well that file sizes underestimate memory use, so the joins use sort-merge
hints.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    row_number,
    struct,
)

from spotcast.llm.staging import StagingArea

_NODE_KEY = ["tree", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages with parent ids.

    Each row's parent is the previous row. Null turns sort last, ties are broken by role and text,
    and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.withColumn("number", row_number().over(turn_window))
    return numbered.selectExpr(
        "conv_id",
        "number AS message_id",
        "nullif(number - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` paths, or on all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch`` (one-based), ``path_score``, ``position`` (zero-based),
    ``role`` and ``text``. Paths are ranked by mean score, treating null and NaN as 0, then by
    length and leaf id.

    A message with a null or missing parent is a root. Messages are deduplicated by id, keeping the
    highest score. Messages with a null id, and those in or descending from a cycle, are dropped.
    """
    # Wrapping conv_id in a struct makes the join key null-safe.
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = struct(score.alias("score"), "parent_id", "role", "text")
    nodes = (
        messages.filter("message_id IS NOT NULL")
        .groupBy(struct("conv_id").alias("tree"), "message_id")
        .agg(F.max(content).alias("content"))
        .select(*_NODE_KEY, "content.*")
    )
    with StagingArea(messages.sparkSession, "reply_trees") as staging:
        nodes = staging.step(nodes)
        jump_tables, paths = _build_jump_tables(nodes, staging)
        parents = nodes.selectExpr("tree", "parent_id AS message_id").distinct()
        path_nodes = staging.step(
            _rank_leaves(paths.join(parents, _NODE_KEY, "anti"), branches)
        )
        for level in reversed(range(len(jump_tables))):
            path_nodes = staging.step(
                path_nodes.union(
                    _lookup_ancestors(path_nodes, jump_tables[level], 1 << level)
                )
            )
        path_messages = path_nodes.join(nodes.hint("merge"), _NODE_KEY)
        return staging.result(
            path_messages.select(
                "tree.conv_id", "branch", "path_score", "position", "role", "text"
            )
        )


def _build_jump_tables(
    nodes: DataFrame, staging: StagingArea
) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables and the ``length`` and ``total`` score of each message's root path.

    Table ``k`` maps each message to its ``ancestor`` ``2**k`` levels up, if it has one. Messages
    that have reached their root need no further lookups, so a few deep trees add little cost for
    the shallow ones.
    """
    paths = nodes.selectExpr(
        *_NODE_KEY, "parent_id AS ancestor", "1L AS length", "score AS total"
    )
    jump_tables, prev_n_pending = [], None
    # Each join resolves at least one more message to its root, unless only cycles remain.
    while (n_pending := paths.filter("ancestor IS NOT NULL").count()) not in (
        0,
        prev_n_pending,
    ):
        jump_tables.append(paths.filter("ancestor IS NOT NULL"))
        ancestor_paths = paths.toDF(
            "tree", "ancestor", "next", "more_length", "more_total"
        )
        extended = jump_tables[-1].join(
            ancestor_paths.hint("merge"), ["tree", "ancestor"], "left"
        )
        extended = extended.selectExpr(
            *_NODE_KEY,
            "next AS ancestor",
            "length + coalesce(more_length, 0) AS length",
            "total + coalesce(more_total, 0) AS total",
        )
        paths = staging.step(extended.union(paths.filter("ancestor IS NULL")))
        prev_n_pending = n_pending
    return jump_tables, paths.filter("ancestor IS NULL")


def _rank_leaves(leaves: DataFrame, branches: int | None) -> DataFrame:
    mean_score = col("total") / col("length")
    rank_window = Window.partitionBy("tree").orderBy(
        mean_score.desc(), desc("length"), "message_id"
    )
    ranked = leaves.select(
        *_NODE_KEY,
        row_number().over(rank_window).alias("branch"),
        mean_score.alias("path_score"),
        (col("length") - 1).alias("position"),
    )
    return ranked if branches is None else ranked.filter(col("branch") <= branches)


def _lookup_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Return the ancestor ``distance`` levels above each path node, where one exists."""
    return (
        path_nodes.filter(col("position") >= distance)
        .join(jump_table.hint("merge"), _NODE_KEY)
        .select("tree", "ancestor", "branch", "path_score", col("position") - distance)
        .toDF(*path_nodes.columns)
    )
