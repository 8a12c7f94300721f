"""Toxicity scoring by k-nearest neighbors, with the labeled neighbors returned as evidence.

1. Take a bounded sample of labeled documents as examples and remove near duplicates.
2. Select words that are significantly more frequent in toxic examples as the vocabulary. Without
   feature selection, neighbors match on topic or language, and a few insults in a long text have
   no effect (see Yang and Pedersen, 1997).
3. Represent each document as a TF-IDF vector over that vocabulary, with document frequencies from
   the whole corpus. A block-max index finds its nearest examples by exact cosine similarity.
4. Take a similarity-weighted vote of the neighbors against a prior that the text is clean. A
   sigmoid, fitted to the examples' leave-one-out votes, calibrates the vote into a
   probability (Platt, 1999).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.batches import WorkerCache
from threadmill.llm.block_max import BlockMaxIndex
from threadmill.llm.selection import document_key, filter_by_key
from threadmill.llm.text import shingle_hashes, text_or_empty, words
from threadmill.sizing import estimate_partition_count
from threadmill.sources.scratch import materialize, create_snapshot

THRESHOLD = 0.5

# An example is a near duplicate if most hashes in its bottom-k sketch appear in earlier sketches.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 10
_MIN_SKETCH_OVERLAP = 0.8

# Examples with more distinct words than this are down-weighted, as each word is less informative.
_FULL_WEIGHT_WORDS = 2000
# Weights are quantized to multiples of this, so that their sums are exact in any order.
_WEIGHT_UNIT = 2**-20

# Longer texts are also scored on the passage of this length with the most term occurrences.
_PASSAGE_WORDS = 1000

_EVIDENCE_SCHEMA = "array<struct<doc_id: bigint, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Scoring settings. The first three bound the model, the only data collected or broadcast."""

    # Labeled rows are sampled by a hash of their id, until either limit is reached.
    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_terms: int = 5_000
    # Minimum ratio of a term's frequency in toxic examples to its frequency in clean ones.
    min_lift: float = 4.0
    # Multiple-testing correction: the threshold is this times the log of the number of words tested.
    significance: float = 1.4
    n_neighbors: int = 15
    # Weight of the prior that a text is clean, scaled by the log of its length.
    presumption: float = 2.0


def sample_labeled_examples(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``(key, toxic, words)`` for a deduplicated sample of the documents labeled 0 or 1.

    Other labels and null ids are ignored. A document with both labels counts as toxic.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    hashes = F.array_distinct(shingle_hashes("words", _SHINGLE_WORDS))
    examples = materialize(
        _select_id_and_text(documents)
        .join(F.broadcast(sample), "doc_id")
        .select(
            document_key().alias("key"), "toxic", words(text_or_empty()).alias("words")
        )
        .select(
            "key",
            "toxic",
            F.array_join("words", " ").alias("spaced"),
            F.slice(F.sort_array(hashes), 1, _SKETCH_SIZE).alias("sketch"),
        )
    )
    # Deduplicate, or copies of one toxic text would make all of its words look toxic.
    sketch_hashes = examples.select(
        "key", "toxic", F.explode("sketch").alias("value")
    ).distinct()
    sort_key = F.struct("key.text_hash", "key.doc_id")
    first_seen = sketch_hashes.groupBy("toxic", "value").agg(
        F.min(sort_key).alias("owner")
    )
    overlap_ratio = F.avg((F.col("owner") != sort_key).cast("int")).alias("shared")
    overlaps = (
        sketch_hashes.join(first_seen, ["toxic", "value"])
        .groupBy("key")
        .agg(overlap_ratio)
    )
    unique_keys = overlaps.filter(F.col("shared") < _MIN_SKETCH_OVERLAP).select("key")
    selected_keys = unique_keys.orderBy(sort_key).limit(settings.max_examples)
    grouped = examples.join(F.broadcast(selected_keys), "key").groupBy("key", "toxic")
    return materialize(grouped.agg(F.first("spaced").alias("spaced"))).select(
        "key", "toxic", F.split("spaced", " ").alias("words")
    )


def select_toxic_terms(
    examples: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> list[str]:
    """Return words associated with toxic examples by a likelihood-ratio test, strongest first.

    Long examples are down-weighted, or a few of them would make all their rare words look toxic.
    """
    raw_weight = F.least(
        F.lit(1), _FULL_WEIGHT_WORDS / F.greatest(F.size("words"), F.lit(1))
    )
    weighted = examples.select(
        "toxic", F.array_distinct("words").alias("words")
    ).select(
        (F.col("toxic") == 1).alias("is_toxic"),
        (F.ceil(raw_weight / _WEIGHT_UNIT) * _WEIGHT_UNIT).alias("weight"),
        "words",
    )
    class_counts = (
        F.expr("sum(if(is_toxic, weight, 0))").alias("toxic"),
        F.expr("sum(if(is_toxic, 0, weight))").alias("clean"),
    )
    n_toxic, n_clean = weighted.agg(*class_counts).first()
    if not n_toxic or not n_clean:
        return []
    doc_terms = weighted.withColumn("term", F.explode("words"))
    term_counts = create_snapshot(
        doc_terms.groupBy("term").agg(*class_counts).filter("toxic > 1")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic_count, clean_count)
        + _log_likelihood(n_toxic - toxic_count, n_clean - clean_count)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    has_min_lift = toxic_count * n_clean >= settings.min_lift * clean_count * n_toxic
    is_significant = g_statistic >= settings.significance * math.log(
        max(term_counts.n_rows, 2)
    )
    ranked_terms = term_counts.rows.filter(has_min_lift & is_significant).orderBy(
        g_statistic.desc(), "term"
    )
    return [row.term for row in ranked_terms.take(settings.max_terms)]


def score_toxicity(
    documents: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``(doc_id, score, evidence, key)`` for every input row.

    ``examples`` is the output of :func:`sample_labeled_examples`. The score estimates the
    probability that a row is toxic, based only on its full text. ``evidence`` lists the nearest
    examples as ``(doc_id, toxic, cosine)``, with ties broken by content.

    Texts with no vocabulary terms, including null and empty ones, have no evidence and are scored
    as a vote of 0. If the examples cover fewer than two classes, all rows get the smoothed fraction
    of toxic examples, which is below 0.5 unless most are toxic. Rows with null or duplicate ids are
    scored normally. Other columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = select_toxic_terms(examples, settings)
    tokenized = _select_id_and_text(documents).withColumn(
        "words", words(text_or_empty())
    )
    corpus = create_snapshot(
        _extract_term_features(
            tokenized.select(document_key().alias("key"), "words"), vocabulary
        )
    )
    doc_terms = corpus.rows.select(F.explode(F.array_distinct("terms")).alias("term"))
    doc_frequency = dict(doc_terms.groupBy("term").count().collect())
    idf = [
        1 + math.log((1 + corpus.n_rows) / (1 + doc_frequency.get(term, 0)))
        for term in vocabulary
    ]

    example_features = materialize(
        _extract_term_features(examples.select("key", "toxic", "words"), vocabulary)
    )
    indexed = _limit_to_budget(example_features, settings)
    source = {
        "vocabulary": vocabulary,
        "idf": idf,
        "examples": _vectorize_examples(indexed, vocabulary, idf),
    }
    index = WorkerCache(spark, source, _ExampleIndex)

    def with_evidence(df: DataFrame, exclude_self: bool) -> DataFrame:
        def find_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                evidence = index.get().nearest(
                    batch, settings.n_neighbors, exclude_self
                )
                yield batch.append_column("evidence", evidence)

        return df.mapInArrow(
            find_neighbors, f"{df.schema.toDDL()}, evidence {_EVIDENCE_SCHEMA}"
        )

    term_rate = F.try_divide(F.sum(F.size("terms")), F.sum("n_words"))
    vote = _weighted_neighbor_vote(
        indexed.filter("toxic = 0").agg(term_rate).first()[0] or 0.0,
        settings.presumption,
    )
    calibration_set = (
        with_evidence(indexed, True).select(vote.alias("vote"), "toxic").toArrow()
    )
    slope, intercept = fit_sigmoid(
        calibration_set["vote"].to_numpy(), calibration_set["toxic"].to_numpy()
    )
    score = (1 / (1 + F.exp(-(slope * vote + intercept)))).alias("score")
    return with_evidence(corpus.rows, False).select(
        "key.doc_id", score, "evidence", "key"
    )


def drop_toxic(
    documents: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    toxic_rows = score_toxicity(documents, examples, settings).filter(
        F.col("score") >= threshold
    )
    return filter_by_key(
        documents, document_key(), create_snapshot(toxic_rows.select("key")), keep=False
    )


def fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps both finite."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    params = np.array([0.0, math.log((n_toxic + 1) / (n_clean + 2))])
    if not n_toxic or not n_clean:
        return float(params[0]), float(params[1])
    order = np.lexsort((labels, votes))
    inputs = np.column_stack([votes[order], np.ones(len(votes))])
    targets = np.where(
        labels[order] == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )

    def log_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    while True:
        predicted = 0.5 + 0.5 * np.tanh(inputs @ params / 2)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs
        newton_step = np.linalg.lstsq(
            hessian, inputs.T @ (targets - predicted), rcond=None
        )[0]
        next_params = min(
            (params + newton_step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(params) - log_loss(next_params) < 1e-9:
            return float(params[0]), float(params[1])
        params = next_params


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text")


def _extract_term_features(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``words`` with ``n_words``, ``terms`` and ``peak``, the max term count per passage."""
    with_terms = df.withColumn(
        "terms", F.filter("words", lambda word: word.isin(vocabulary))
    )
    positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(vocabulary), pos))
    )
    # Sliding-window events: odd values mark a term entering the window, even values its exit.
    events = F.transform(
        positions, lambda pos: F.array(2 * pos + 1, 2 * (pos + _PASSAGE_WORDS))
    )

    def apply_event(acc: Column, event: Column) -> Column:
        window_count = acc["inside"] + event % 2 * 2 - 1
        return F.struct(
            window_count.alias("inside"),
            F.greatest(acc["most"], window_count).alias("most"),
        )

    initial = F.struct(F.lit(0).alias("inside"), F.lit(0).alias("most"))
    max_count = F.aggregate(F.sort_array(F.flatten(events)), initial, apply_event)[
        "most"
    ]
    n_words = F.size("words")
    n_terms = F.size("terms")
    peak = F.when((n_words > _PASSAGE_WORDS) & (n_terms > 1), max_count).otherwise(
        n_terms
    )
    return with_terms.withColumns({"n_words": n_words, "peak": peak}).drop("words")


def _weighted_neighbor_vote(clean_rate: float, prior_weight: float) -> Column:
    """Return the weight of a row's toxic neighbors divided by that of all neighbors plus the prior.

    Cosine similarity cannot distinguish one incidental term from many, so votes are scaled by the
    number of term occurrences above a chance baseline of twice the rate in clean examples.

    Occurrences are counted in both the full text and its densest passage, and the higher vote is
    used, so surrounding clean text cannot dilute a toxic passage. The baseline for the densest
    passage rises by one occurrence for every tenfold increase in the number of passages.
    """

    def sum_over_neighbors(weight_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "evidence", F.lit(0.0), lambda acc, neighbor: acc + weight_fn(neighbor)
        )

    n_passages = F.greatest(F.col("n_words") / _PASSAGE_WORDS, F.lit(1))
    text_excess = F.size("terms") - 2 * clean_rate * F.col("n_words")
    passage_excess = (
        F.col("peak") - 2 * clean_rate * _PASSAGE_WORDS - F.log10(n_passages)
    )
    n_excess = F.greatest(text_excess, passage_excess, F.lit(0))
    toxic_weight = sum_over_neighbors(
        lambda neighbor: neighbor["cosine"] * neighbor["toxic"]
    )
    total_weight = sum_over_neighbors(lambda neighbor: neighbor["cosine"])
    return (
        n_excess
        * toxic_weight
        / (n_excess * total_weight + prior_weight * F.log(F.col("n_words") + 2.0))
    )


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean))).otherwise(0)
        for n in (n_toxic, n_clean)
    )


def _limit_to_budget(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Limit the examples to ``max_examples`` rows and ``max_postings`` total postings.

    The unpartitioned window only holds one count for each of at most ``max_examples`` rows.
    """
    sizes = examples.select(
        "key", F.size(F.array_distinct("terms")).alias("n_postings")
    )
    sort_columns = "key.text_hash", "key.doc_id"
    limited = sizes.orderBy(*sort_columns).limit(settings.max_examples)
    running_totals = limited.withColumn(
        "used", F.sum("n_postings").over(Window.orderBy(*sort_columns))
    )
    selected_keys = running_totals.filter(
        F.col("used") <= settings.max_postings
    ).select("key")
    return materialize(
        examples.join(F.broadcast(selected_keys), "key").coalesce(
            estimate_partition_count(examples)
        )
    )


def _vectorize_examples(
    examples: DataFrame, vocabulary: list[str], idf: list[float]
) -> pa.Table:
    """Collect examples that have terms as sparse vectors of ``terms`` (ids) and ``weights``."""
    vectorizer = _TfIdfVectorizer(vocabulary, idf)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms, weights = zip(*vectorizer(batch["terms"]))
            columns = [batch["key"], batch["toxic"], pa.array(terms), pa.array(weights)]
            yield pa.record_batch(columns, ["key", "toxic", "terms", "weights"])

    non_empty = examples.filter(F.size("terms") > 0)
    base_ddl = non_empty.select("key", "toxic").schema.toDDL()
    vectors = non_empty.mapInArrow(
        vectorize, f"{base_ddl}, terms array<int>, weights array<double>"
    )
    return vectors.toArrow()


class _TfIdfVectorizer:
    """Converts word lists to L2-normalized TF-IDF vectors with sublinear term frequency."""

    def __init__(self, vocabulary: list[str], idf: list[float]):
        self._vocabulary = pa.array(vocabulary, pa.string())
        self._idf = np.array(idf)

    def __call__(
        self, term_lists: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        term_ids = pc.index_in(term_lists.values, self._vocabulary).to_numpy()
        for start, end in pairwise(term_lists.offsets.to_pylist()):
            if start == end:
                yield term_ids[:0], self._idf[:0]
                continue
            terms, counts = np.unique(term_ids[start:end], return_counts=True)
            weights = (1 + np.log(counts)) * self._idf[terms]
            yield terms, weights / np.linalg.norm(weights)


class _ExampleIndex:
    """Worker-side nearest-neighbor index over the labeled examples."""

    def __init__(self, source: dict):
        self._weigh = _TfIdfVectorizer(source["vocabulary"], source["idf"])
        examples = source["examples"].flatten()
        vectors = zip(examples["terms"].to_numpy(), examples["weights"].to_numpy())
        top_terms = pa.array(
            [terms[weights.argmax()] for terms, weights in vectors], pa.int32()
        )
        # Cluster examples into blocks by highest-weighted term to keep the block-max bounds tight.
        sort_keys = [
            (name, "ascending") for name in ("heaviest", "key.text_hash", "key.doc_id")
        ]
        examples = examples.append_column("heaviest", top_terms).sort_by(sort_keys)
        self._ids = examples["key.doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()
        keys = zip(self._ids.tolist(), examples["key.text_hash"].to_pylist())
        self._row_of = {key: row for row, key in enumerate(keys)}
        self._index = BlockMaxIndex(
            {
                "term": pc.list_flatten(examples["terms"]).to_numpy(),
                "row": pc.list_parent_indices(examples["terms"]).to_numpy(),
                "weight": pc.list_flatten(examples["weights"]).to_numpy(),
            }
        )

    def nearest(
        self, batch: pa.RecordBatch, k: int, exclude_self: bool
    ) -> pa.ListArray:
        """Return each row's ``k`` nearest examples as ``(doc_id, toxic, cosine)``."""
        excluded_rows = [-1] * len(batch)
        if exclude_self:
            keys = batch["key"].to_pylist()
            excluded_rows = [self._row_of.get(tuple(key.values()), -1) for key in keys]
        empty_result = np.empty(0, np.int64), np.empty(0)
        results = [
            (
                self._index.nearest(terms, weights, k, excluded_row)
                if len(terms)
                else empty_result
            )
            for (terms, weights), excluded_row in zip(
                self._weigh(batch["terms"]), excluded_rows
            )
        ]
        rows, cosines = (
            np.concatenate(column) for column in zip(empty_result, *results)
        )
        offsets = np.cumsum(
            [0, *(len(neighbors) for neighbors, _ in results)], dtype=np.int32
        )
        neighbors = pa.StructArray.from_arrays(
            [self._ids[rows], self._labels[rows], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        return pa.ListArray.from_arrays(offsets, neighbors)
