"""Keyword depth study: measure how deep in a reply chain keywords appear.

Each matching comment seeds a walk up its ancestors, as in a multi-source breadth-first search.
A walk stops when the next parent is missing from the input or was visited by any walk at an
earlier step; walks that reach a comment at the same step all continue. A walk's depth is the
number of comments it visited, so each comment is attributed to its nearest matching descendant.

The search is not simulated step by step. A comment's first visit is its minimum distance from
any match below it, so a walk continues if and only if it reaches the comment at that distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_year, year_start
from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.operators.ancestry import ancestor_paths, build_reply_links
from threadmill.operators.skew import lookup_join
from threadmill.operators.word_lists import WordLists
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

MAX_DEPTH = 100


def keyword_links(
    comments: DataFrame,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    single_line: bool = True,
    **extra_aggs: Column,
) -> DataFrame:
    """Build the link table, setting ``is_match`` if any fetch of a comment has a keyword."""
    # Match before aggregating so that the bodies are not sorted along with the grouping key.
    flagged = comments.withColumn(
        "is_match", has_keyword(F.col("body"), words, single_line)
    )
    return build_reply_links(flagged, is_match=F.bool_or("is_match"), **extra_aggs)


def first_visits(paths: DataFrame, study_cols: Sequence[str] = ()) -> DataFrame:
    """Return the visited set: one row per study and comment, with its minimum ``step``."""
    return paths.groupBy(*study_cols, "name").agg(F.min("step").alias("step"))


def exclude_revisits(paths: DataFrame, study_cols: Sequence[str] = ()) -> DataFrame:
    """Drop steps that reach an already visited comment, along with the rest of that path."""
    return lookup_join(
        paths, first_visits(paths, study_cols), *study_cols, "name", "step"
    )


@dataclass(frozen=True)
class Walks:
    """Results of the ancestor walks.

    ``trail`` has one row per ``seed`` and visited comment. ``visited`` has the same comments,
    deduplicated within each study.
    """

    trail: DataFrame
    visited: DataFrame
    max_depth: int
    study: tuple[str, ...]

    @classmethod
    def run(
        cls,
        links: Snapshot,
        seeds: DataFrame,
        max_depth: int = MAX_DEPTH,
        study_cols: Sequence[str] = (),
    ) -> "Walks":
        """Walk the ancestors of ``seeds``, given as ``(name, parent_id)`` plus any label columns.

        Each combination of ``study_cols`` values has its own visited set. All studies share
        one pass over the links.
        """
        if max_depth < 1:
            raise ValueError("max_depth must be at least 1")
        paths = ancestor_paths(
            links, seeds, max_depth, lambda df: exclude_revisits(df, study_cols)
        )
        stored = materialize(paths)
        trail = exclude_revisits(stored, study_cols)
        visited = first_visits(stored, study_cols)
        return cls(trail, visited, max_depth, tuple(study_cols))

    @classmethod
    def from_matches(
        cls, links: Snapshot, *label_cols: str, max_depth: int = MAX_DEPTH
    ) -> "Walks":
        """Run a single study seeded with the links where ``is_match`` is true."""
        seeds = links.rows.filter("is_match").select("name", "parent_id", *label_cols)
        return cls.run(links, seeds, max_depth)

    def ends(self) -> DataFrame:
        """Return each walk's labels and ``(seed, stop_depth, last_name, last_parent_id)``.

        ``stop_depth`` is null for a walk that is still active after ``max_depth`` steps.
        """
        n_comments = F.max("step") + 1
        walk_keys = self.trail.drop("name", "parent_id", "step").columns
        return self.trail.groupBy(*walk_keys).agg(
            F.when(n_comments <= self.max_depth, n_comments).alias("stop_depth"),
            F.max_by("name", "step").alias("last_name"),
            F.max_by("parent_id", "step").alias("last_parent_id"),
        )

    def outcomes(self) -> DataFrame:
        """Return :meth:`ends` with a stop reason: ``top`` of chain, ``visited`` or ``truncated``."""
        visited = self.visited.withColumnRenamed("name", "last_parent_id")
        ends = materialize(self.ends())
        outcome = (
            F.when(F.isnull("stop_depth"), "truncated")
            .when(F.isnull("step"), "top")
            .otherwise("visited")
        )
        joined = lookup_join(ends, visited, *self.study, "last_parent_id", how="left")
        return joined.withColumn("outcome", outcome).drop("last_parent_id", "step")

    def depth_counts(self, *label_cols: str) -> DataFrame:
        """Return ``(*label_cols, stop_depth, n)`` for :func:`histogram` and :func:`summary`."""
        return (
            self.ends().groupBy(*label_cols, "stop_depth").agg(F.count("*").alias("n"))
        )

    def summary_for(self, groups: DataFrame, label_col: str) -> DataFrame:
        """Left join ``groups`` to the per-label :func:`summary`, keeping groups with no walks."""
        totals = summary(self.depth_counts(label_col)).withColumnRenamed(
            label_col, "_label"
        )
        joined = groups.join(
            totals, F.col(label_col).eqNullSafe(F.col("_label")), "left"
        )
        return joined.drop("_label").fillna(0, ["n_matches", "n_truncated"])

    def frontier(self) -> DataFrame:
        """Return ``(step, n_walks, n_comments, n_visited)`` up to the last attempted step."""
        per_step = self.trail.groupBy("step").agg(
            F.count("*").alias("n_walks"), F.count_distinct("name").alias("n_comments")
        )
        # Collect into a single array indexed by step, with at most max_depth + 1 elements.
        steps = per_step.agg(F.array_sort(F.collect_list(F.struct("*"))).alias("steps"))
        last_step = F.least(F.size("steps"), F.lit(self.max_depth))
        prefix = F.slice("steps.n_comments", 1, F.col("step") + 1)
        frontier = steps.withColumn(
            "step", F.explode(F.sequence(F.lit(0), last_step))
        ).select(
            "step",
            F.get("steps.n_walks", "step").alias("n_walks"),
            F.get("steps.n_comments", "step").alias("n_comments"),
            F.aggregate(prefix, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "n_visited"
            ),
        )
        return frontier.fillna(0)


def histogram(depth_counts: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return ``(depth, n)`` for every attempted step, with zero where no walk stopped."""
    depth = F.col("stop_depth")
    # The input has at most max_depth + 1 rows, so the collected map stays small.
    overall = depth_counts.agg(
        F.max(F.coalesce(depth, F.lit(max_depth))).alias("last"),
        F.map_from_entries(
            F.collect_list(F.when(depth > 0, F.struct(depth, "n")))
        ).alias("counts"),
    )
    depths = overall.withColumn("depth", F.explode(F.sequence(F.lit(1), "last")))
    return depths.select(
        "depth", F.try_element_at("counts", "depth").alias("n")
    ).fillna(0)


def summary(depth_counts: DataFrame) -> DataFrame:
    """Compute ``(n_matches, n_truncated, avg_depth, max_depth)``, overall or per label."""
    depth, n = F.col("stop_depth"), F.col("n")
    totals = depth_counts.groupBy(*depth_counts.drop("stop_depth", "n").columns).agg(
        F.sum(n).alias("n_matches"),
        F.sum(F.when(depth.isNull(), n)).alias("n_truncated"),
        (F.sum(depth * n) / F.sum(F.when(depth.isNotNull(), n))).alias("avg_depth"),
        F.max(depth).alias("max_depth"),
    )
    return totals.fillna(0, ["n_matches", "n_truncated"])


def depth_by_match_mode(
    comments: DataFrame,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Run one depth study per match mode: single-line bodies only, and all bodies."""
    modes = {
        "single_line": has_keyword(F.col("body"), words, single_line=True),
        "whole_body": has_keyword(F.col("body"), words, single_line=False),
    }
    match_aggs = {mode: F.bool_or(mode) for mode in modes}
    links = create_snapshot(
        build_reply_links(comments.withColumns(modes), **match_aggs)
    )
    flags = links.rows.unpivot(["name", "parent_id"], list(modes), "mode", "is_match")
    walks = Walks.run(
        links, flags.filter("is_match").drop("is_match"), max_depth, ["mode"]
    )
    all_modes = comments.sparkSession.range(1).select(
        F.explode(F.lit(list(modes))).alias("mode")
    )
    return walks.summary_for(all_modes, "mode")


def depth_by_list(
    comments: DataFrame, lists: WordLists, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Run one depth study per non-empty word list."""
    links = create_snapshot(build_reply_links(comments))
    matches = lists.single_line_hits(comments.select("name", "body")).select(
        "list_name", "name"
    )
    walks = Walks.run(
        links, links.rows.join(matches.distinct(), "name"), max_depth, ["list_name"]
    )
    list_names = lists.entries.select("list_name").distinct()
    return walks.summary_for(list_names, "list_name").drop("max_depth")


def depth_by_community(
    comments: DataFrame,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Run a single depth study and group the results by the seed comment's community."""
    links = keyword_links(comments, words, subreddit=F.min("subreddit"))
    return _depth_by_label(links, "subreddit", max_depth)


def depth_by_year(
    comments: DataFrame,
    years: Sequence[int],
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Run one depth study per UTC year, using only the comments created in that year."""
    created = F.col("created_utc")
    # An epoch range filter can be pushed down to the scan, unlike one on the derived year.
    in_range = (created >= year_start(min(years))) & (
        created < year_start(max(years) + 1)
    )
    with_year = comments.filter(in_range).withColumn("year", utc_year(created))
    # Prefix the join keys with the year so that links never cross years.
    year_scoped = with_year.filter(F.col("year").isin(*years)).withColumns(
        {
            column: F.concat("year", F.lit(":"), column)
            for column in ("name", "parent_id")
        }
    )
    return _depth_by_label(
        keyword_links(year_scoped, words, year=F.min("year")), "year", max_depth
    )


def context_paths(
    comments: DataFrame,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_steps: int = MAX_DEPTH,
) -> DataFrame:
    """Return each match's deduplicated ancestor chain as ``(seed, step, name, is_match)``."""
    links = create_snapshot(keyword_links(comments, words))
    matches = links.rows.filter("is_match")
    paths = ancestor_paths(links, matches.select("name", "parent_id"), max_steps)
    acyclic_paths = materialize(first_visits(paths, ["seed"]))
    flagged = lookup_join(
        acyclic_paths, matches.select("name", "is_match"), "name", how="left"
    )
    return flagged.fillna({"is_match": False}).select(
        "seed", "step", "name", "is_match"
    )


def _depth_by_label(links: DataFrame, label_col: str, max_depth: int) -> DataFrame:
    snapshot = create_snapshot(links)
    walks = Walks.from_matches(snapshot, label_col, max_depth=max_depth)
    comment_counts = snapshot.rows.groupBy(label_col).agg(
        F.count("*").alias("n_comments")
    )
    return walks.summary_for(comment_counts, label_col).drop("max_depth")
