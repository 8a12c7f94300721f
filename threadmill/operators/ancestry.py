"""Traverse reply chains of any length in a logarithmic number of joins.

Traversing one parent at a time would join the full comment table once per step, a thousand times
for the longest chain. Instead, the edge table is self-joined to produce spans of 2, 4, 8, ...
comments (pointer doubling; Wyllie, 1979). Spans are retained only for comments reachable from a
descendant. Most comments have no replies and most chains are short, so each level is a fraction
of the size of the previous one.

A *link* table has one row per comment: ``name``, ``parent_id`` and any additional columns.
Parent references may be null or dangling, and may form cycles.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import add_totals
from threadmill.operators.skew import KeySalter
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

BROADCAST_SPANS_SETTING = "spark.threadmill.maxBroadcastSpans"
_DEFAULT_BROADCAST_SPANS = 200_000
_SMALL_FILE_ROWS = 40_000
# Below this path length, the seeds have not expanded into enough rows to justify pruning.
_MIN_PRUNE_LENGTH = 8
_SPAN_COLUMNS = ("name", "top_name", "parent_id", "depth")


def build_reply_links(comments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build a link table from comments, with optional extra aggregates per ``name``.

    If fetches of a comment have conflicting parents, the minimum ``parent_id`` is used.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return comments.groupBy("name").agg(
        F.min("parent_id").alias("parent_id"), *agg_exprs
    )


@dataclass(frozen=True)
class _Spans:
    """Path segments of ``depth`` comments from ``name`` up to ``top_name``.

    ``parent_id`` is the parent of ``top_name``.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def single(cls, links: Snapshot, carry: Sequence[str] = ()) -> "_Spans":
        columns = ["name", "name AS top_name", "parent_id", "1L AS depth", *carry]
        return cls(links.rows.selectExpr(*columns), links.n_rows)

    @cached_property
    def is_small(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(BROADCAST_SPANS_SETTING, None)
        return self.n_rows <= int(threshold or _DEFAULT_BROADCAST_SPANS)

    @cached_property
    def salting(self) -> KeySalter:
        return KeySalter(self.rows, "parent_id")

    def by_start(self) -> DataFrame:
        """Return the spans keyed by their starting comment, aliased to ``parent_id`` for joins."""
        span_expr = "struct(top_name, parent_id, depth) AS _up"
        keyed = self.rows.selectExpr("name AS parent_id", span_expr)
        return F.broadcast(keyed) if self.is_small else keyed

    def join_onto(self, df: DataFrame, salter: KeySalter, how: str) -> DataFrame:
        """Join each row to the span ``_up`` that starts at its parent."""
        if self.is_small:
            return df.join(self.by_start(), "parent_id", how)
        return salter.join(df, self.by_start(), how)

    def reached(self) -> DataFrame:
        """Return the spans that start at another span's ``parent_id``."""
        parent_ids = self.rows.selectExpr("parent_id AS name")
        parent_ids = F.broadcast(parent_ids) if self.is_small else parent_ids.distinct()
        return self.rows.join(parent_ids, "name", "left_semi")

    def continued(self, df: DataFrame, parent_spans: "_Spans", how: str) -> DataFrame:
        """Extend each span in ``df``, a subset of these spans, by its match in ``parent_spans``."""
        return parent_spans.join_onto(df, self.salting, how).selectExpr(
            "name",
            "if(_up IS NULL, top_name, _up.top_name) AS top_name",
            "if(_up IS NULL, parent_id, _up.parent_id) AS parent_id",
            "if(_up IS NULL, depth, depth + _up.depth) AS depth",
            *[column for column in self.rows.columns if column not in _SPAN_COLUMNS],
        )

    def doubled(self, df: DataFrame, how: str = "inner") -> "_Spans":
        extended = self.continued(df, self, how)
        if self.is_small:
            # A broadcast join does not shuffle, so coalesce to shrink the file count with the data.
            extended = extended.coalesce(1 + self.n_rows // _SMALL_FILE_ROWS)
        snapshot = create_snapshot(extended)
        return _Spans(snapshot.rows, snapshot.n_rows)


class ReplyForest:
    """Resolves the root of every chain in a link table, passing through the ``carry`` columns."""

    def __init__(self, links: Snapshot, carry: Sequence[str] = ()):
        self._levels = [_Spans.single(links, carry)]
        spans = _Spans.single(links)
        while True:
            next_spans = spans.doubled(spans.reached(), "left")
            # A tree always loses its deepest span, so an unchanged count means only cycles remain.
            if next_spans.n_rows in (0, spans.n_rows):
                break
            spans = next_spans
            self._levels.append(spans)
        self._loops = next_spans

    def on_loops(self) -> DataFrame:
        """Return the ``name`` of each comment that is part of a cycle."""
        return self._loops.rows.select("name")

    def tops(self) -> DataFrame:
        """Return ``(name, top_name, top_parent_id, depth, *carry)`` for every comment.

        ``depth`` counts the comments from ``name`` to its root, inclusive. ``top_name``,
        ``top_parent_id`` and ``depth`` are null for comments in a cycle and their descendants.
        """
        return self._down_from(
            self._loops.rows.selectExpr("name", "string(NULL) AS top_name")
        )

    def trees(self) -> DataFrame:
        """Like :meth:`tops`, but use a cycle's minimum name as ``top_name`` for its component."""
        cycle_links = self._levels[0].rows.join(self._loops.rows, "name", "left_semi")
        spans = cycle_links.selectExpr("name", "name AS top_name", "parent_id")
        # Propagate the minimum name, doubling the span length each iteration until convergence.
        n_updated = self._loops.n_rows
        while n_updated:
            parents = spans.selectExpr(
                "name AS parent_id", "struct(top_name, parent_id) AS _up"
            )
            extended = spans.join(parents, "parent_id").selectExpr(
                "name",
                "least(top_name, _up.top_name) AS top_name",
                "_up.parent_id",
                "_up.top_name < top_name AS is_lowered",
            )
            snapshot = create_snapshot(extended, n_lowered=F.count_if("is_lowered"))
            spans = snapshot.rows
            n_updated = snapshot.measures["n_lowered"]
        return self._down_from(spans if self._loops.n_rows else self._loops.rows)

    def _down_from(self, cycles: DataFrame) -> DataFrame:
        cycle_exprs = [
            "name",
            "top_name",
            "string(NULL) AS parent_id",
            "bigint(NULL) AS depth",
        ]
        resolved = _Spans(cycles.selectExpr(*cycle_exprs), self._loops.n_rows)
        for spans in reversed(self._levels):
            resolved = _Spans(
                spans.continued(spans.rows, resolved, "left"), spans.n_rows
            )
        roots = resolved.rows.withColumn("depth", F.col("depth").cast("int"))
        return roots.withColumnRenamed("parent_id", "top_parent_id")


def ancestor_paths(
    links: Snapshot,
    seeds: DataFrame,
    max_steps: int,
    prune: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row for each seed (``step`` 0) and each of its ancestors within ``max_steps``.

    ``seeds`` holds the ``name`` and ``parent_id`` of a subset of the links. In the result, these
    columns describe the ancestor, ``seed`` identifies the starting comment, and other seed columns
    are repeated along the path. A path that enters a cycle keeps traversing it. The optional
    ``prune`` callback filters intermediate rows when there are many long paths. It may only drop
    a row if all later steps of that path can be dropped too.
    """
    extra_columns = [column for column in seeds.columns if column not in _SPAN_COLUMNS]
    paths = seeds.selectExpr("*", "name AS seed", "0 AS step", "true AS _open")
    # Steps 0 to length - 1 each emit the ancestor one span higher, doubling every path. A row
    # with no matching span cannot match a longer one either, so it is marked closed.
    is_open = f"coalesce(step + _up.depth <= {max_steps}, false)"
    node = "struct(name, parent_id, step)"
    ancestor = (
        "struct(_up.top_name AS name, _up.parent_id, int(step + _up.depth) AS step)"
    )
    expand_exprs = [
        f"{is_open} AS _open",
        f"inline(if({is_open}, array({node}, {ancestor}), array({node})))",
    ]

    closed_parts = []
    for length, spans in _iter_doubling_spans(links, max_steps):
        if spans.is_small:
            joined = paths.join(spans.by_start(), "parent_id", "left")
        else:
            materialized = materialize(paths)
            closed_parts.append(materialized.filter("NOT _open"))
            open_paths = materialized.filter("_open")
            pruned = (
                prune(open_paths)
                if prune and length >= _MIN_PRUNE_LENGTH
                else open_paths
            )
            joined = spans.join_onto(pruned, KeySalter(open_paths, "parent_id"), "left")
        paths = joined.selectExpr(*extra_columns, "seed", *expand_exprs)
    return reduce(DataFrame.unionByName, closed_parts, paths).drop("_open")


def _iter_doubling_spans(
    links: Snapshot, max_length: int
) -> Iterator[tuple[int, _Spans]]:
    """Yield non-empty span tables of length 1, 2, 4, ... for comments that have replies."""
    parents = create_snapshot(
        _Spans.single(links).reached().select("name", "parent_id")
    )
    length, spans = 1, _Spans.single(parents)
    while spans.n_rows and length <= max_length:
        yield length, spans
        if 2 * length <= max_length:
            spans = spans.doubled(spans.rows)
        length *= 2


def subtree_sums(links: DataFrame, value_column: str) -> DataFrame:
    """Return ``(name, n_replies, n_descendants, height, total)`` for materialized links.

    Comments in a cycle and their descendants are excluded. ``total`` sums ``value_column`` over
    the comment and all its descendants, treating null as 0. Sums propagate upward along the
    longest spans first. Each distance decomposes uniquely into span lengths, so every value
    reaches each ancestor exactly once without enumerating ancestor-descendant pairs.
    """
    reply_stats = links.groupBy(F.col("parent_id").alias("name")).agg(
        F.count("*").alias("n"), F.sum(value_column).alias("total")
    )
    parents = create_snapshot(
        links.select("name", "parent_id").join(reply_stats, "name")
    )
    levels, cyclic_spans = _build_span_levels(
        _Spans.single(parents, carry=["n", "total"])
    )

    aggs = [
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("height").alias("height"),
    ]
    child_sums = parents.rows.selectExpr("name", "n", "total", "1L AS height")
    propagated = child_sums.limit(0)
    for spans in reversed(levels):
        propagated = _propagate_sums_up(propagated.groupBy("name").agg(*aggs), spans)
    descendant_sums = (
        child_sums.withColumn("n_replies", F.col("n"))
        .unionByName(propagated, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.sum("n_replies").alias("n_replies"), *aggs)
    )
    return (
        cyclic_spans.join_onto(links, KeySalter(links, "parent_id"), "left_anti")
        .join(descendant_sums, "name", "left")
        .fillna(0, ["n_replies", "n", "height"])
        .select(
            "name",
            "n_replies",
            F.col("n").alias("n_descendants"),
            F.col("height").cast("int"),
            add_totals(F.col(value_column), F.col("total")).alias("total"),
        )
    )


def _build_span_levels(spans: _Spans) -> tuple[list[_Spans], _Spans]:
    """Return the span levels that cover all acyclic chains, and the spans in or below a cycle."""
    levels = [spans]
    while True:
        next_spans = spans.doubled(spans.rows)
        # Every acyclic chain loses a span when the length doubles.
        if next_spans.n_rows in (0, spans.n_rows):
            return levels, next_spans
        spans = next_spans
        levels.append(spans)


def _propagate_sums_up(partial_sums: DataFrame, spans: _Spans) -> DataFrame:
    """Retain each comment's partial sums and propagate them, plus its own sums, one span up."""
    own_sums = spans.rows.selectExpr(
        "parent_id AS name", "n", "total", "depth + 1 AS height"
    )
    node_row = "parent_id, n, total, height"
    ancestor_row = "_up.parent_id, n, total, height + _up.depth"
    propagated = (
        partial_sums.withColumnRenamed("name", "parent_id")
        .join(spans.by_start(), "parent_id", "left")
        .selectExpr(f"stack(2, {node_row}, {ancestor_row})")
    )
    return own_sums.union(propagated).filter("name IS NOT NULL")
