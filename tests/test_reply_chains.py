import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, create_df
from tests.tangled_forum import random_parents
from threadmill.operators.ancestry import ReplyForest, subtree_sums
from threadmill.operators.reply_graph import page_rank
from threadmill.operators.walks import Walks, histogram, summary
from threadmill.plans.replies import author_reply_influence
from threadmill.sources.scratch import create_snapshot

# Uppercase names are seed nodes.
PARENTS = {
    **{"a1": "t3_a", "a2": "a1", "A3": "a2"},
    **{"B1": "t3_b", "F1": "missing"},
    **{"C1": "t3_c", "c2": "C1", "C3": "c2"},
    **{"d1": "t3_d", "D2": "d1", "D3": "d1"},
    **{"e1": "t3_e", "e2": "e1", "E3": "e2", "e4": "e2", "E5": "e4"},
}
SEEDS = {name for name in PARENTS if name.isupper()}


def create_reply_links(spark, parents, seeds=()):
    rows = [(name, parent, name in seeds) for name, parent in parents.items()]
    return create_snapshot(
        create_df(spark, "name string, parent_id string, is_match boolean", rows)
    )


def chain(prefix, length):
    return {f"{prefix}{n}": f"{prefix}{n - 1}" for n in range(1, length + 1)}


@pytest.fixture(scope="module")
def walks(spark):
    return Walks.from_matches(create_reply_links(spark, PARENTS, SEEDS))


def test_walks_stop_at_visited_nodes_unless_reached_in_same_step(walks):
    assert_rows(
        walks.outcomes(),
        [
            ("A3", 3, "a1", "top"),
            ("B1", 1, "B1", "top"),
            ("C1", 1, "C1", "top"),
            ("C3", 2, "c2", "visited"),
            ("D2", 2, "d1", "top"),
            ("D3", 2, "d1", "top"),
            ("E3", 3, "e1", "top"),
            ("E5", 2, "e4", "visited"),
            ("F1", 1, "F1", "top"),
        ],
    )


def test_frontier_histogram_and_summary(walks):
    frontier = [(0, 9, 9, 9), (1, 6, 5, 14), (2, 2, 2, 16), (3, 0, 0, 16)]
    assert_rows(walks.frontier(), frontier)
    assert_rows(histogram(walks.depth_counts()), [(1, 3), (2, 4), (3, 2)])
    assert_rows(summary(walks.depth_counts()), [(9, 0, 17 / 9, 3)])


def test_mean_depth_excludes_truncated_walks(spark):
    walks = Walks.from_matches(create_reply_links(spark, PARENTS, SEEDS), max_depth=2)
    assert_rows(histogram(walks.depth_counts(), max_depth=2), [(1, 3), (2, 4)])
    assert_rows(summary(walks.depth_counts()), [(9, 2, 11 / 7, 2)])


def test_default_max_depth_is_100(spark):
    links = create_reply_links(
        spark, chain("x", 100) | chain("y", 101), {"x100", "y101"}
    )
    expected = [("x100", 100, "x1", "top"), ("y101", None, "y1", "truncated")]
    assert_rows(Walks.from_matches(links).outcomes(), expected)


def test_walks_with_no_matches(spark):
    walks = Walks.from_matches(create_reply_links(spark, PARENTS))
    assert_rows(walks.frontier(), [(0, 0, 0, 0)])
    assert_rows(histogram(walks.depth_counts()), [])
    assert_rows(summary(walks.depth_counts()), [(0, 0, None, None)])


@pytest.mark.parametrize("max_depth", [1, 16, 37])
def test_grouped_walks_match_lockstep_simulation(strained_spark, max_depth):
    rng = random.Random(max_depth)
    parents = random_parents(rng)
    seed_groups = {size: rng.sample(sorted(parents), size) for size in (3, 12, 60, 250)}
    rows = [
        (size, name, parents[name])
        for size, names in seed_groups.items()
        for name in names
    ]
    seeds = create_df(strained_spark, "size int, name string, parent_id string", rows)
    walks = Walks.run(
        create_reply_links(strained_spark, parents), seeds, max_depth, ["size"]
    )
    expected = [
        (size, *outcome)
        for size, names in seed_groups.items()
        for outcome in brute_force.simulate_lockstep_walks(parents, names, max_depth)
    ]
    assert_rows(walks.outcomes(), expected)


def test_roots_cycles_and_subtree_sums_match_brute_force(strained_spark):
    parents = random_parents(random.Random(5))
    chains = {name: brute_force.get_ancestor_chain(parents, name) for name in parents}
    acyclic = {
        name: path for name, (path, has_cycle) in chains.items() if not has_cycle
    }
    links = create_reply_links(strained_spark, parents)
    forest = ReplyForest(links)

    rooted_rows = [
        (name, path[-1], parents[path[-1]], len(path)) for name, path in acyclic.items()
    ]
    rootless_rows = [
        (name, None, None, None) for name in parents if name not in acyclic
    ]
    assert_rows(forest.tops(), rooted_rows + rootless_rows)
    cycle_nodes = [
        (name,) for name, (path, _) in chains.items() if parents[path[-1]] == name
    ]
    assert_rows(forest.on_loops(), cycle_nodes)

    expected = []
    for name in acyclic:
        subtree = {
            node: path.index(name) for node, path in acyclic.items() if name in path
        }
        depths = list(subtree.values())
        expected.append(
            (
                name,
                depths.count(1),
                len(subtree) - 1,
                max(depths),
                sum(map(len, subtree)),
            )
        )
    assert_rows(
        subtree_sums(links.rows.withColumn("size", F.length("name")), "size"), expected
    )


@pytest.mark.parametrize("parents", [{}, {"a": "b", "b": "a"}])
def test_handles_empty_and_cycle_only_graphs(spark, parents):
    links = create_reply_links(spark, parents)
    assert_rows(
        ReplyForest(links).tops(), [(name, None, None, None) for name in parents]
    )
    assert_rows(subtree_sums(links.rows.withColumn("one", F.lit(1)), "one"), [])


def test_page_rank_with_sinks_sources_and_high_degree_node(strained_spark):
    edges = [("hub", f"n{n}", 1 + n % 3) for n in range(30)]
    edges += [("n1", "hub", 2), ("n1", "", 1), ("", "n2", 4), ("lurker", "n1", 1)]
    edges_df = create_df(
        strained_spark, "node string, target string, weight bigint", edges
    )
    ranks_df = page_rank(edges_df, iterations=7, damping=0.85).select("node", "value")
    assert_rows(ranks_df, brute_force.page_rank(edges, 7, 0.85).items())


def test_author_influence_matches_page_rank_of_reply_graph(spark, tables, tables_dir):
    records = sorted(tables.comments.collect(), key=lambda row: row.retrieved_on)
    latest = {row.name: row for row in records}
    reply_counts = Counter(
        (row.author, latest[row.parent_id].author)
        for row in latest.values()
        if row.parent_id in latest
    )
    edges = [
        (*pair, n)
        for pair, n in reply_counts.items()
        if None not in pair and pair[0] != pair[1]
    ]
    expected = [
        (author, sum(n for _, target, n in edges if target == author), value)
        for author, value in brute_force.page_rank(edges, 20, 0.85).items()
    ]
    assert_rows(author_reply_influence(spark, tables_dir), expected, tolerance=1e-12)
