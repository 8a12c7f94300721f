"""Reply counts and PageRank on the graph of replies between authors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.reply_trees import materialize_latest_posts, with_parent
from threadmill.operators.skew import KeySalter, lookup_join
from threadmill.sources.scratch import materialize, create_snapshot

_HUB_KEY = "hub"
_ITERATIONS_PER_PLAN = 5


def author_pairs(
    comments: DataFrame,
    submissions: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Count replies, keyword replies and reverse-direction replies per ordered pair of authors.

    Both directions of a pair are aggregated in one group to avoid a self-join.
    """
    is_match = has_keyword(F.col("body"), keywords).alias("is_match")
    posts = materialize_latest_posts(comments, submissions, "author", is_match)
    replies = _replies_to_others(posts.filter("is_comment"), posts)
    is_forward = F.col("author") < F.col("parent_author")

    def build_edge(
        author: str, parent_author: str, matches_direction: Column
    ) -> Column:
        return F.struct(
            F.col(author).alias("author"),
            F.col(parent_author).alias("parent_author"),
            F.count_if(matches_direction).alias("n_replies"),
            F.count_if(matches_direction & F.col("is_match")).alias(
                "n_keyword_replies"
            ),
            F.count_if(~matches_direction).alias("n_returned"),
        )

    author_cols = ("author", "parent_author")
    pair_key = {"low": F.least(*author_cols), "high": F.greatest(*author_cols)}
    edges = F.array(
        build_edge("low", "high", is_forward), build_edge("high", "low", ~is_forward)
    )
    return (
        replies.withColumns(pair_key)
        .groupBy(*pair_key)
        .agg(edges.alias("both_ways"))
        .select(F.inline("both_ways"))
        .filter(F.col("n_replies") > 0)
    )


def author_influence(
    comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute author PageRank, treating each reply as an edge to the parent comment's author."""
    latest_comments = materialize(latest_fetch(comments, "parent_id", "author"))
    edges = (
        _replies_to_others(latest_comments, latest_comments)
        .groupBy(F.col("author").alias("node"), F.col("parent_author").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "author", "n_replies_received", "influence"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute ``(node, weight_in, value)`` from ``(node, target, weight)`` edges with string IDs.

    A node's PageRank is ``damping`` times its incoming contributions, plus a teleport term: an
    equal share of the rank mass not propagated along edges. Collecting that term would require an
    action per iteration, so a virtual hub node tracks it within the graph. The hub receives a copy
    of all propagated mass and distributes the teleport contributions on behalf of the source
    nodes. Each iteration then shuffles the ranks once and does not reshuffle the edges.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, node, 0L, weight, target, weight, 0L) AS (node, w_in, w_out)"
    )
    nodes = create_snapshot(
        endpoints.groupBy("node").agg(
            F.sum("w_in").alias("weight_in"), F.sum("w_out").alias("w_out")
        )
    )
    received = F.col("received")

    def teleport_term(propagated: Column | float) -> Column:
        return (1 - damping * F.lit(propagated)) / max(nodes.n_rows, 1)

    sent = F.when(F.col("key") == _HUB_KEY, teleport_term(received)).otherwise(
        damping * received
    )
    target = F.col("target").alias("key")
    incoming = F.sum(F.col("share") * sent).alias("received")
    transitions = _build_transitions(edges, nodes.rows)
    state = edges.sparkSession.range(1).selectExpr(
        f"'{_HUB_KEY}' AS key", "0D AS received"
    )
    with KeySalter(transitions, "key").pinned() as pinned:
        for iteration in range(1, iterations + 1):
            state = pinned.join(state.hint("merge")).groupBy(target).agg(incoming)
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                state = materialize(state)
    propagated = (
        state.filter(F.col("key") == _HUB_KEY).agg(F.sum(received)).first()[0] or 0.0
    )
    rank = teleport_term(propagated) + damping * F.coalesce(received, F.lit(0.0))
    joined = nodes.rows.join(state, _node_key("node") == F.col("key"), "left")
    return joined.select("node", "weight_in", rank.alias("value"))


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize ``(key, target, share)``: transition probabilities plus the hub's edges."""
    sources = nodes.filter(F.col("w_out") > 0)
    normalized = lookup_join(edges, sources, "node").select(
        _node_key("node").alias("key"),
        _node_key("target").alias("target"),
        (F.col("weight") / F.col("w_out")).alias("share"),
    )
    from_nodes = materialize(
        normalized.union(sources.select(_node_key("node"), F.lit(_HUB_KEY), F.lit(1.0)))
    )
    from_hub = from_nodes.groupBy(F.lit(_HUB_KEY).alias("key"), "target").agg(
        F.sum("share")
    )
    return from_nodes.union(materialize(from_hub.toDF(*from_nodes.columns)))


def _node_key(node_col: str) -> Column:
    """Prefix the node ID so that it cannot collide with the hub key."""
    return F.concat(F.lit(":"), node_col)


def _replies_to_others(replies: DataFrame, posts: DataFrame) -> DataFrame:
    joined = with_parent(replies, posts, "author")
    with_parent_author = joined.withColumn("parent_author", F.col("parent.author"))
    return with_parent_author.filter(F.col("author") != F.col("parent_author"))
