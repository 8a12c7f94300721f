"""Suggest additions to word lists based on distributional similarity.

Each word is represented by a context vector of its immediate left and right neighbors, weighted by
positive pointwise mutual information (PPMI; Levy, Goldberg and Dagan, 2015). A list's vector pools
the contexts of all its entries and is compared with each word's vector by cosine similarity. Only
aggregations and joins are used, so the vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ordering import top_per_group
from threadmill.operators.skew import KeySalter, lookup_join
from threadmill.operators.word_lists import WordLists
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

# A private-use character that replaces a list entry, whether a word, a phrase or symbols.
_ENTRY_PLACEHOLDER = "\ue000"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}\p{{So}}{_ENTRY_PLACEHOLDER}]+"
# Smoothing the context counts keeps rare contexts from dominating.
_CONTEXT_SMOOTHING = 0.75
_MAX_BROADCAST_HASHES = 4_000_000


def related_words(
    comments: DataFrame, word_lists: WordLists, n: int = 10, min_uses: int = 5
) -> DataFrame:
    """Return up to ``n`` new words per list as ``(list_name, position, word, similarity, n_uses)``.

    Words that the list already covers, or that occur fewer than ``min_uses`` times, are not
    suggested. Comment bodies are deduplicated so that boilerplate does not bias the vectors.
    """
    texts = distinct_bodies(comments)
    counts = materialize(
        _extract_word_contexts(texts, F.col("body")).groupBy("word", "context").count()
    )
    contexts = create_snapshot(
        counts.groupBy("context").agg(
            F.pow(F.sum("count"), _CONTEXT_SMOOTHING).alias("mass")
        ),
        all_mass=F.sum("mass"),
    )
    entry_counts = materialize(
        _extract_word_contexts(
            word_lists.hits(texts),
            F.replace("body", "word", F.lit(_ENTRY_PLACEHOLDER)),
            "list_name",
        )
        .filter(F.col("word").contains(_ENTRY_PLACEHOLDER))
        .groupBy("list_name", "context")
        .count()
    )
    word_weights = _weights(counts, "word", contexts, min_uses)
    list_weights = _weights(entry_counts, "list_name", contexts, min_uses=1)

    word_norms = _lengths(word_weights, "word")
    list_vectors = list_weights.select(
        "list_name", "context", F.col("weight").alias("list_weight")
    )
    list_norms = _lengths(list_weights, "list_name").toDF(
        "list_name", "list_uses", "list_length"
    )
    similarities = (
        lookup_join(word_weights, list_vectors, "context")
        .groupBy("list_name", "word")
        .agg(F.sum(F.col("weight") * F.col("list_weight")).alias("dot"))
        .join(
            _find_listed_words(word_norms, word_lists),
            ["list_name", "word"],
            "left_anti",
        )
        .join(word_norms, "word")
        .join(list_norms, "list_name")
        .withColumn(
            "similarity",
            F.round(F.col("dot") / F.col("length") / F.col("list_length"), 9),
        )
    )
    top_words = top_per_group(
        similarities, ["list_name"], [F.desc("similarity"), "word"], n
    )
    return top_words.select("list_name", "position", "word", "similarity", "n_uses")


def distinct_bodies(comments: DataFrame) -> DataFrame:
    """Deduplicate lowercased bodies, shuffling the text only for rows with a duplicate hash.

    If there are too many duplicate hashes to broadcast, all bodies are shuffled instead.
    """
    bodies = comments.select(F.lower("body").alias("body")).dropna()
    hashed = bodies.withColumn("hash", F.xxhash64("body"))
    duplicates = create_snapshot(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if duplicates.n_rows > _MAX_BROADCAST_HASHES:
        return materialize(bodies.distinct())
    hashes = F.broadcast(duplicates.rows)
    deduplicated = materialize(
        hashed.join(hashes, "hash", "left_semi").select("body").distinct()
    )
    return hashed.join(hashes, "hash", "left_anti").select("body").union(deduplicated)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _find_listed_words(words: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return ``(list_name, word)`` for words that contain a list entry or are a token of one."""
    tokens = word_lists.entries.select(
        "list_name", F.explode(_tokenize(F.col("word"))).alias("word")
    )
    matches = word_lists.hits(words.select(F.col("word").alias("text")), "text")
    return tokens.union(matches.select("list_name", "text"))


def _extract_word_contexts(df: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
    """Return two ``(word, context)`` rows per token, for its left and right neighbors."""
    size = F.size("words")
    padding = F.array(F.lit(""))
    before = F.slice(F.concat(padding, "words"), 1, size).alias("before")
    after = F.slice(F.concat("words", padding), 2, size).alias("after")
    contexts = F.array(F.concat(F.lit("<"), "before"), F.concat(F.lit(">"), "after"))
    return (
        df.select(*keep_cols, _tokenize(text).alias("words"))
        .select(
            *keep_cols,
            F.inline(F.arrays_zip(before, F.col("words").alias("word"), after)),
        )
        .select(*keep_cols, "word", F.explode(contexts).alias("context"))
    )


def _weights(
    counts: DataFrame, key: str, contexts: Snapshot, min_uses: int
) -> DataFrame:
    """Materialize ``(key, n_uses, context, weight)`` for key-context pairs with positive PMI."""
    frequencies = counts.groupBy(key).agg(
        (F.sum("count") / 2).cast("long").alias("n_uses")
    )
    frequent = lookup_join(counts, frequencies.filter(F.col("n_uses") >= min_uses), key)
    joined = KeySalter(counts, "context").join(frequent, contexts.rows)
    expected_count = 2 * F.col("n_uses") * F.col("mass") / contexts.measures["all_mass"]
    pmi = F.ln(F.col("count") / expected_count).alias("weight")
    return materialize(
        joined.select(key, "n_uses", "context", pmi).filter(F.col("weight") > 0)
    )


def _lengths(weights: DataFrame, key: str) -> DataFrame:
    l2_norm = F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    return materialize(weights.groupBy(key, "n_uses").agg(l2_norm))
