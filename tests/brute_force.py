"""Brute-force reference implementations of the library's algorithms, on plain Python values."""

from collections import Counter, defaultdict

import numpy as np


def get_ancestor_chain(parents, name):
    """Return the chain of comments from ``name`` upward and whether it reaches a cycle."""
    chain = [name]
    while parents[chain[-1]] in parents:
        if parents[chain[-1]] in chain:
            return chain, True
        chain.append(parents[chain[-1]])
    return chain, False


def simulate_lockstep_walks(parents, seeds, max_depth):
    """Simulate every step and return ``(seed, stop_depth, last_name, outcome)`` for each seed."""
    positions = {seed: seed for seed in seeds}
    visited = set(seeds)
    results = []
    for depth in range(1, max_depth + 1):
        for seed, name in list(positions.items()):
            if parents[name] in parents and parents[name] not in visited:
                positions[seed] = parents[name]
            else:
                results.append(
                    (
                        seed,
                        depth,
                        name,
                        "visited" if parents[name] in parents else "top",
                    )
                )
                del positions[seed]
        visited.update(positions.values())
    return results + [
        (seed, None, name, "truncated") for seed, name in positions.items()
    ]


def page_rank(edges, iterations, damping):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            ranks[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return ranks


def compute_ratings(posts):
    """Return ``{(author, subreddit): rating}`` from mappings with a name, author and subreddit."""
    ratings = Counter()
    for post in posts:
        if post["author"] is not None and post["subreddit"] is not None:
            weight = {"t1_": 1, "t3_": 2}.get(post["name"][:3], 0)
            ratings[post["author"], post["subreddit"]] += weight
    return ratings


def compute_k_core(triples, min_degree):
    core = [triple for triple in triples if triple[2] > 0]
    while True:
        authors, communities = (
            Counter(triple[side] for triple in core) for side in (0, 1)
        )
        filtered = [
            row
            for row in core
            if min(authors[row[0]], communities[row[1]]) >= min_degree
        ]
        if filtered == core:
            return core
        core = filtered


def refit_factors(ratings, side, fixed_factors, regularization=0.01, anchors=None):
    """Fit author (side 0) or community (side 1) ridge factors by augmented least squares."""
    observations = defaultdict(list)
    for pair, rating in ratings.items():
        observations[pair[side]].append((fixed_factors[pair[1 - side]], rating))
    solutions = {}
    for key, rows in observations.items():
        inputs, targets = (np.array(column, dtype=float) for column in zip(*rows))
        identity = np.eye(inputs.shape[1])
        inputs = np.vstack([inputs, np.sqrt(regularization * len(rows)) * identity])
        targets = np.concatenate([targets, np.zeros(len(identity))])
        if anchors is not None:
            inputs = np.vstack([inputs, identity])
            targets = np.concatenate([targets, anchors[key]])
        solutions[key] = np.linalg.lstsq(inputs, targets, rcond=None)[0]
    return solutions


def top_n_matches(queries, items, n, excluded=()):
    """Return ``(query, rank, item, score)`` for each query's top ``n``, from two dicts of vectors."""
    rows = []
    for query, vector in queries.items():
        candidates = [item for item in items if (query, item) not in excluded]
        scored = sorted(
            (-float(np.dot(vector, items[item])), item) for item in candidates
        )
        rows += [
            (query, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(scored[:n])
        ]
    return rows
