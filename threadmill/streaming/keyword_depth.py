"""Incrementally update the keyword depth histogram as late parents, matches and fetches arrive.

Walks never cross reply trees, so the histogram is a sum over trees. Each stored link records its
tree and, if it is a match, its depth. A batch recomputes only the affected trees and replaces
their old depths in the histogram with the new ones. It reads only the stored partitions that
contain those trees, and writes only the links that change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.concurrency import map_concurrently
from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.operators.ancestry import ReplyForest, build_reply_links
from threadmill.operators.skew import lookup_join
from threadmill.operators.walks import MAX_DEPTH, Walks
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import Changes, commit_derived_changes

# A tree is identified by its root comment or, if it has a cycle, by the smallest name in the cycle.
_TABLES = {
    # A link that moves to another tree leaves a tombstone (null values) under its old key.
    "links": TableSpec(
        "tree string, name string, parent_id string, is_match boolean, stop_depth int",
        key=("tree", "name"),
        looked_up_by=("tree",),
    ),
    # Indexes each tree by its comment names and its missing parent. A stale row only causes an
    # unnecessary recomputation of a tree, so rows are never deleted.
    "names": TableSpec(
        "name string, tree string, is_awaited boolean", looked_up_by=("name",)
    ),
    "histogram": TableSpec("depth int, n bigint", ("depth",)),
}


class StreamingKeywordDepth:
    """Count the keyword walks that stop at each depth, over all comments processed so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        words: Sequence[str] = DEFAULT_KEYWORDS,
        max_depth: int = MAX_DEPTH,
    ):
        self._store = TableStore(spark, folder, _TABLES)
        self._words = words
        self._max_depth = max_depth

    def start(self, comments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of decoded comments."""
        is_match = has_keyword(F.col("body"), self._words).alias("is_match")
        fetches = comments.filter(F.isnotnull("name")).select(
            "name", "parent_id", is_match
        )
        return commit_derived_changes(fetches, self._store, self._absorb, interval)

    def read(self) -> DataFrame:
        """Return ``(depth, n)`` as of the last batch, omitting depths with a zero count."""
        return self._store.read("histogram").filter(F.col("n") > 0)

    def _absorb(self, fetches: DataFrame) -> Changes:
        old_links = self._touched_links(fetches)
        merged = old_links.select(*fetches.columns).union(fetches)
        links = create_snapshot(
            build_reply_links(
                merged, is_match=F.bool_or("is_match"), answers=F.min("parent_id")
            )
        )
        trees, depths = map_concurrently(
            self._store.spark,
            lambda compute: compute(links),
            [self._trees, self._depths],
        )
        histogram = (
            self._store.read("histogram")
            .union(old_links.select("stop_depth", F.lit(-1)))
            .union(depths.select("stop_depth", F.lit(1)))
            .dropna()
            .groupBy("depth")
            .agg(F.sum("n").alias("n"))
        )
        # Detect changes by comparing each link with its stored row.
        link_values = F.struct(*old_links.drop("name").columns)
        changed_links = materialize(
            trees.join(depths, "name", "left")
            .join(old_links.select("name", link_values.alias("was")), "name", "left")
            .filter(~link_values.eqNullSafe(F.col("was")))
        )
        tombstones = changed_links.filter("was.tree != tree").select("was.tree", "name")
        return {
            "links": changed_links.drop("was").unionByName(
                tombstones, allowMissingColumns=True
            ),
            "names": _get_new_names(changed_links),
            "histogram": histogram,
        }

    def _touched_links(self, fetches: DataFrame) -> DataFrame:
        """Return the links of stored trees containing a fetched comment, its parent or a reply."""
        if not self._store.next_version():
            return self._store.read("links")
        name_refs = fetches.selectExpr(
            "stack(2, name, true, parent_id, false) AS (name, arrived)"
        )
        distinct_refs = name_refs.groupBy("name").agg(
            F.bool_or("arrived").alias("arrived")
        )
        matched = lookup_join(
            self._store.partitions_for("names", name_refs), distinct_refs, "name"
        )
        # Sharing a missing parent with a fetched comment does not connect a tree to that comment.
        trees = materialize(
            matched.filter("arrived OR NOT is_awaited").select("tree").distinct()
        )
        return materialize(
            self._store.lookup("links", trees).filter(F.isnotnull("is_match"))
        )

    def _trees(self, links: Snapshot) -> DataFrame:
        trees = ReplyForest(links, carry=["answers", "is_match"]).trees()
        return trees.selectExpr(
            "top_name AS tree", "name", "answers AS parent_id", "is_match"
        )

    def _depths(self, links: Snapshot) -> DataFrame:
        walk_ends = Walks.from_matches(links, max_depth=self._max_depth).ends()
        return materialize(walk_ends.select(F.col("seed").alias("name"), "stop_depth"))


def _get_new_names(changed_links: DataFrame) -> DataFrame:
    is_same_tree = F.expr("was.tree <=> tree")
    new_members = changed_links.filter(~is_same_tree).selectExpr(
        "name", "tree", "false AS is_awaited"
    )
    roots = changed_links.filter("name = tree AND parent_id IS NOT NULL")
    changed_roots = roots.filter(
        ~(is_same_tree & F.expr("was.parent_id <=> parent_id"))
    )
    return new_members.union(changed_roots.selectExpr("parent_id", "tree", "true"))
