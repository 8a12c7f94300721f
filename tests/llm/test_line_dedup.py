import random
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
import regex

from tests.helpers import create_arrow_table, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    random_text,
    add_placeholder_columns,
)
from threadmill.llm import line_dedup, queries
from threadmill.llm.line_dedup import drop_repeated_lines
from threadmill.sources import scratch


def split_words(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(a, b, percent):
    max_edits = max(len(a), len(b)) * (100 - percent) // 100
    # Each word missing from the other line costs at least one edit.
    if len(set(a) - set(b)) > max_edits:
        return False
    upper_bound = sum(x != y for x, y in zip(a, b)) + abs(len(a) - len(b))
    return upper_bound <= max_edits or edit_distance(a, b) <= max_edits


def brute_force(rows, percent=80):
    lines_by_doc = {
        id_: [] if text is None else text.split("\n") for id_, text in sorted(rows)
    }
    variants = {
        split_words(line) for lines in lines_by_doc.values() for line in lines
    } - {()}
    edges = [(a, b) for a, b in combinations(variants, 2) if is_similar(a, b, percent)]
    components = find_components(variants, edges)
    seen, results = set(), []
    for id_, lines in lines_by_doc.items():
        retained = []
        for line in lines:
            component = components.get(split_words(line))
            if component is None or component not in seen:
                retained.append(line)
            seen.add(component)
        results.append(
            (
                id_,
                "\n".join(retained) if lines else None,
                len(lines),
                len(lines) - len(retained),
            )
        )
    return results


def edited(line, rng):
    words = line.split()
    index = rng.randrange(len(words))
    words[index : index + rng.randint(0, 1)] = random_text(
        rng.randint(0, 1), rng.random()
    ).split()
    return " ".join(words)


def make_near_duplicate_lines():
    """Generate lines with cumulative small edits, plus shuffled ones with the same fingerprint."""
    rng = random.Random(0)
    lines = [random_text(rng.randint(3, 90), seed) for seed in range(25)]
    for _ in range(200):
        lines.append(edited(rng.choice(lines), rng))
    lines += [
        " ".join(rng.sample(line.split(), len(line.split()))) for line in lines[:25]
    ]
    lines += [edited(line, rng) for line in lines[-25:]]
    lines += [f"  {line.upper()}!" for line in lines[:10]] + ["", "---"] * 5
    rng.shuffle(lines)
    return list(
        enumerate(["\n".join(lines[n::40]) for n in range(40)] + EDGE_CASE_TEXTS * 2)
    )


def test_edit_distance_threshold_is_exact_across_line_lengths(spark):
    rng, rows, expected = random.Random(1), [], []
    for n_words, extra_edits, substitute in product(
        [*range(2, 130), 320, 640], (0, 1), (False, True)
    ):
        id_ = len(rows)
        words = [f"w{id_}x{n}" for n in range(n_words)]
        edits = dict.fromkeys(
            rng.sample(words, n_words // 5 + extra_edits), f"new{id_}" * substitute
        )
        pair = [" ".join(words), " ".join(edits.get(word, word) for word in words)]
        rows.append((id_, "\n".join(rng.sample(pair, 2))))
        expected.append((id_, 1 - extra_edits))
    assert_rows(
        drop_repeated_lines(documents(spark, rows)).select("doc_id", "n_removed"),
        expected,
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_lines_with_repeated_words_match_brute_force_across_thresholds(spark, percent):
    rng, rows = random.Random(percent), []
    for id_ in range(150):
        vocabulary, n_words = random_text(rng.randint(2, 5), id_).split(), rng.randint(
            1, 20
        )
        lines = [
            rng.choices(vocabulary, k=n_words + rng.randint(0, 2)) for _ in range(3)
        ]
        rows.append(
            (id_, "\n".join(map(" ".join, lines + [sorted(line) for line in lines])))
        )
    result = drop_repeated_lines(documents(spark, rows), min_similarity=percent / 100)
    assert_rows(result, brute_force(rows, percent))


def test_query_matches_brute_force(spark, tmp_path):
    rows = make_near_duplicate_lines()
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )
    expected = brute_force(rows)
    assert sum(row[3] for row in expected) > 50 + sum(
        row[3] for row in brute_force(rows, 100)
    )
    assert_rows(queries.deduplicated_lines(spark, str(tmp_path)), expected)


def test_large_near_duplicate_cluster_is_split_and_matches_brute_force(unaided_spark):
    rows = make_near_duplicate_lines() + [
        (1000 + n, f"{random_text(70, 99)} {n}\nhot line") for n in range(900)
    ]
    assert_rows(drop_repeated_lines(documents(unaided_spark, rows)), brute_force(rows))


def test_clusters_sharing_a_passage_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_across_groups = line_dedup._across_groups

    def spy_across_groups(*dfs):
        pairs = original_across_groups(*dfs)
        pair_counts.append(pairs.count())
        return pairs

    def make_passage(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    # Synthetic 50-word lines. Cluster b is far from the others. Clusters a and c are 11 edits apart,
    # except for the two lines that end in 0.
    lines = [
        f"{make_passage('s', 25)} {make_passage(cluster, 24)} {n}"
        for cluster in "ab"
        for n in range(200)
    ]
    lines += [
        f"{make_passage('s', 25)} {make_passage('a', 14)} {make_passage('c', 10)} {n * 1000}"
        for n in range(4)
    ]
    rows = list(enumerate(lines))
    monkeypatch.setattr(line_dedup, "_across_groups", spy_across_groups)
    result = drop_repeated_lines(documents(spark, rows))
    assert_rows(result.filter("n_removed = 0").select("doc_id"), [(0,), (200,)])
    assert sum(pair_counts) <= 2 * len(rows)


def test_cell_pairs_are_not_duplicated_in_every_bucket_of_a_shared_passage(
    spark, monkeypatch
):
    counts = {}
    original_unordered = line_dedup._unordered

    def spy_unordered(pairs, column):
        distinct_pairs = original_unordered(pairs, column)
        if column == "cell":
            counts.update(meetings=pairs.count(), pairs=distinct_pairs.count())
        return distinct_pairs

    # Synthetic lines: most of a shared passage, then the same 40 words shuffled per line.
    rng = random.Random(2)
    passage, other_words = ([f"{prefix}{n}" for n in range(40)] for prefix in "po")
    rows = [
        (n, " ".join(passage[n % 12 :] + rng.sample(other_words, 40)))
        for n in range(36)
    ]
    monkeypatch.setattr(line_dedup, "_unordered", spy_unordered)
    assert_rows(drop_repeated_lines(documents(spark, rows)), brute_force(rows))
    assert counts["pairs"] == 36 * 35 // 2
    assert counts["meetings"] <= 2 * counts["pairs"]


def test_small_vocabulary_lines_with_partial_overlap_are_not_candidates(
    spark, monkeypatch
):
    pair_counts = []
    original_similar = line_dedup._similar

    def spy_similar(candidates, *args):
        pair_counts.append(candidates.count())
        return original_similar(candidates, *args)

    # Synthetic 100-word lines. Replacing the d and e words costs exactly the 20 allowed edits.
    common_prefix = "a " * 30 + "b " * 30
    lines = [
        common_prefix + f"c{n} " * 20 + f"d{n} " * 12 + f"e{n} " * 8 for n in range(60)
    ]
    lines.append(lines[0].replace("d0", "x").replace("e0", "y"))
    rows = list(enumerate(lines))
    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    result = drop_repeated_lines(documents(spark, rows))
    assert_rows(result.filter("n_removed = 1").select("doc_id"), [(60,)])
    assert sum(pair_counts) <= 2 * len(rows)


def test_dissimilar_lines_are_pruned_before_bucketing(spark, monkeypatch):
    line_counts = []
    original_shared_buckets = line_dedup.shared_buckets

    def spy_shared_buckets(lines, *args):
        line_counts.append(lines.count())
        return original_shared_buckets(lines, *args)

    # Synthetic lines with a common five-word prefix. Only the last nearly duplicates an earlier one.
    lines = [f"{random_text(5, 'start')} {random_text(60, n)}" for n in range(200)]
    rows = list(enumerate([*lines, f"{lines[7]} more"]))
    monkeypatch.setattr(line_dedup, "shared_buckets", spy_shared_buckets)
    assert_rows(drop_repeated_lines(documents(spark, rows)), brute_force(rows))
    assert line_counts == [2]


def test_word_weights_are_not_inlined_in_query_plans_or_rows(spark, monkeypatch):
    plans, original_store = [], scratch._store

    def spy_store(df, folder):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(df, folder)

    rows = [(1, random_text(30, 1)), (2, f"{random_text(30, 1)} more")]
    monkeypatch.setattr(scratch, "_store", spy_store)
    assert_rows(drop_repeated_lines(documents(spark, rows)), brute_force(rows))
    assert max(map(len, plans)) < 100_000
    assert not regex.search(r"subquery#\d+ \[\] AS ", "".join(plans))


def test_handles_long_lines_null_ids_duplicate_rows_and_column_collisions(spark):
    long_line = random_text(100_000, 1)
    rows = [
        (1, f"a\n{long_line}"),
        (2, f"new {long_line}\nb"),
        (3, "c\nC\nb"),
        (3, "c\nC\nb"),
        (None, "A."),
    ]
    extra_columns = "key", "row", "lines", "removed"
    result = drop_repeated_lines(
        add_placeholder_columns(documents(spark, rows), *extra_columns, "n_lines")
    )
    assert result.columns == ["doc_id", "text", *extra_columns, "n_lines", "n_removed"]
    assert_rows(
        result.filter("lines = 'own lines'").select("doc_id", "text", "n_removed"),
        [(1, long_line, 1), (2, "b", 1), (3, "c", 2), (3, "c", 2), (None, "A.", 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
