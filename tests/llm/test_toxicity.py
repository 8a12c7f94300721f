import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.block_max import BlockMaxIndex
from threadmill.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_sigmoid,
    select_toxic_terms,
    sample_labeled_examples,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Invented words that stand for insults in these tests.
TOXIC_WORDS = ["grobnik", "zarflox", "mudwump", "skreeb"]
COMMON_WORDS = random_text(300, 0).split()


def make_text(id_):
    rng = random.Random(id_)
    words = rng.choices(COMMON_WORDS, k=60) + (
        rng.choices(TOXIC_WORDS, k=4) if id_ % 5 == 0 else []
    )
    return " ".join(rng.sample(words, len(words)))


TRAINING_ROWS = [(id_, make_text(id_)) for id_ in range(100, 400)]
TRAINING_LABELS = [(id_, int(id_ % 5 == 0)) for id_, _ in TRAINING_ROWS]


@pytest.fixture(scope="module")
def examples(spark):
    edge_case_labels = [(None, 1), (101, None), (102, 7), (100, 0), (100, 1), (9999, 1)]
    return sample_labeled_examples(
        documents(spark, TRAINING_ROWS * 2),
        create_df(spark, LABEL_SCHEMA, TRAINING_LABELS + edge_case_labels),
    )


def build_index(matrix, block_rows):
    rows, terms = matrix.nonzero()
    return BlockMaxIndex(
        {"term": terms, "row": rows, "weight": matrix[rows, terms]}, block_rows
    )


@settings(deadline=None)
@given(
    st.integers(0, 10_000), st.integers(0, 80), st.integers(1, 9), st.integers(1, 12)
)
def test_index_matches_brute_force_including_ties(seed, n_rows, block_rows, k):
    rng = np.random.default_rng(seed)
    matrix = rng.choice([0, 0, 0, 0.25, 0.5], (n_rows, 6))
    query = rng.choice([0, 0.5, 1], 6)
    dot_products = matrix @ query
    expected = sorted(
        set(np.flatnonzero(dot_products)) - {3},
        key=lambda row: (-dot_products[row], row),
    )[:k]
    terms = np.flatnonzero(query)
    rows, scores = build_index(matrix, block_rows).nearest(
        terms, query[terms], k, without=3
    )
    assert (
        rows.tolist() == expected and scores.tolist() == dot_products[expected].tolist()
    )


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = build_index(np.linspace(0.1, 1, 1000)[:, None], block_rows=10)
    rows, _ = index.nearest(np.array([0]), np.array([1.0]), k=15)
    assert rows.tolist() == list(range(999, 984, -1)) and index.blocks_scored == 2


def test_fit_sigmoid_recovers_parameters_and_handles_perfect_separation():
    rng = np.random.default_rng(0)
    votes = rng.random(40_000)
    labels = (rng.random(len(votes)) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    assert fit_sigmoid(votes, labels) == pytest.approx((5, -3), abs=0.15)
    slope, intercept = fit_sigmoid(np.array([0, 0, 1.0]), np.array([0, 0, 1]))
    assert intercept < 0 < slope + intercept < 10


def test_term_selection_ignores_benign_words_in_toxic_near_duplicates(spark):
    near_duplicates = [
        (1000 + n, f"{random_text(300, 5)} grobnik {random_text(1, n)}")
        for n in range(30)
    ]
    labels = TRAINING_LABELS + [(id_, 1) for id_, _ in near_duplicates]
    examples_df = sample_labeled_examples(
        documents(spark, TRAINING_ROWS + near_duplicates),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert sorted(select_toxic_terms(examples_df)) == sorted(TOXIC_WORDS)


def test_term_selection_ignores_rare_words_shared_by_a_few_long_toxic_texts(spark):
    long_rows = [
        (1000 + n, f"{random_text(20_000, n + 10)} grobnik {random_text(30, 5)}")
        for n in range(8)
    ]
    labels = TRAINING_LABELS + [(id_, 1) for id_, _ in long_rows]
    examples_df = sample_labeled_examples(
        documents(spark, TRAINING_ROWS + long_rows),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert sorted(select_toxic_terms(examples_df)) == sorted(TOXIC_WORDS)


def test_toxic_terms_at_background_rate_are_flagged_only_when_clustered(spark):
    hard_negatives = [
        (1000 + n, f"{random_text(600, n + 10)} {TOXIC_WORDS[n % 4]}")
        for n in range(12)
    ]
    labels = TRAINING_LABELS + [(id_, 0) for id_, _ in hard_negatives]
    examples_df = sample_labeled_examples(
        documents(spark, TRAINING_ROWS + hard_negatives),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    rows = [(n, " ".join([random_text(n, 1), *TOXIC_WORDS * 2])) for n in (100, 50_000)]
    scattered_text = " ".join(
        f"{random_text(6250, n)} {word}" for n, word in enumerate(TOXIC_WORDS * 2)
    )
    clustered_text = " ".join(
        [random_text(24_996, 1), *TOXIC_WORDS * 2, random_text(25_004, 2)]
    )
    rows += [(1, scattered_text), (2, clustered_text)]
    assert_rows(
        drop_toxic(documents(spark, rows), examples_df).select("doc_id"), [(1,)]
    )


def test_evidence_matches_brute_force_and_edge_case_rows_are_scored(spark, examples):
    long_toxic_text = f"{random_text(100_000, 1)} Zarflox, MUDWUMP!"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_toxic_text),
        (51, "skreeb"),
        (51, "skreeb"),
        (None, "skreeb"),
    ]
    rows += [(id_, make_text(id_)) for id_ in range(500, 560)]
    df = add_placeholder_columns(
        documents(spark, rows), "score", "key", "words", "terms", "toxic"
    )
    scored_rows = score_toxicity(df, examples).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(id_ for id_, _ in rows)

    def count_terms(text):
        return np.array([(text or "").lower().count(term) for term in TOXIC_WORDS])

    doc_frequency = sum(count_terms(text) > 0 for _, text in rows)
    idf = 1 + np.log((1 + len(rows)) / (1 + doc_frequency))

    def compute_normalized_tfidf(text):
        weights = np.array([n and 1 + math.log(n) for n in count_terms(text)]) * idf
        return weights / (np.linalg.norm(weights) or 1)

    training_vectors = {
        id_: compute_normalized_tfidf(text) for id_, text in TRAINING_ROWS
    }
    for row in scored_rows:
        vector = compute_normalized_tfidf(dict(rows)[row.doc_id])
        top_similarities = sorted(
            filter(None, (vector @ other for other in training_vectors.values())),
            reverse=True,
        )[:15]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            top_similarities
        )
        assert [
            vector @ training_vectors[neighbor.doc_id] for neighbor in row.evidence
        ] == pytest.approx(top_similarities)
        assert 0 < row.score < 1 and (row.score >= 0.5) == vector.any()


def test_drop_toxic_preserves_all_clean_rows_and_columns(unaided_spark):
    spark = unaided_spark
    capped_settings = ToxicitySettings(max_examples=200, max_postings=80)
    examples_df = sample_labeled_examples(
        documents(spark, TRAINING_ROWS),
        create_df(spark, LABEL_SCHEMA, TRAINING_LABELS),
        capped_settings,
    )
    assert examples_df.count() == 200
    clean_rows = [(1, None), (2, "fine"), (2, "fine"), (None, ""), (3, "also fine")]
    df = add_placeholder_columns(
        documents(spark, [*clean_rows, (3, "grobnik skreeb")]), "key", "row"
    )
    assert_rows(
        drop_toxic(df, examples_df, capped_settings),
        [(*row, "own key", "own row") for row in clean_rows],
    )


def test_drop_toxic_keeps_all_rows_without_labels(spark):
    df = documents(spark, TRAINING_ROWS[:5])
    assert (
        drop_toxic(
            df, sample_labeled_examples(df, create_df(spark, LABEL_SCHEMA, []))
        ).count()
        == 5
    )


def test_empty_input_returns_no_rows(spark, examples):
    assert score_toxicity(documents(spark, []), examples).count() == 0


def test_query_is_accurate_and_calibrated_on_held_out_rows(spark, tables_dir):
    large_tables_dir = tables_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, large_tables_dir)
    rows = scores_df.join(
        queries.read_table(spark, large_tables_dir, "labels"), "doc_id"
    ).collect()
    held_out = [row for row in rows if row.held_out]
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out)
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    assert abs(np.mean([row.score - row.toxic for row in held_out])) < 0.02
    evidence_ids = {neighbor.doc_id for row in rows for neighbor in row.evidence}
    assert evidence_ids.isdisjoint(row.doc_id for row in held_out)
