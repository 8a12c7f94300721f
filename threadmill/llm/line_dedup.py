"""Corpus-wide removal of exact and near-duplicate lines, using only the DataFrame API.

Each line is normalized to its lowercased words. Two lines match if their word-level edit similarity
is high. Every matching pair shares a bucket from :mod:`threadmill.llm.line_candidates`. Only lines
that pass the prefilter in :mod:`threadmill.llm.line_sieve` are bucketed.

Large clusters of near duplicates are never self-joined. Each bucket is sorted by the SimHash of the
lines' distinct words, and adjacent lines are matched first. After that, only lines still in
different clusters are compared. Fingerprints are never used to reject a pair, because changing one
word can flip many bits.

For the cross-cluster comparison, lines near their cluster center are grouped into a few cells by
length and distance. The triangle inequality prunes whole cells, and lines in the remaining cells
are paired once, regardless of how many buckets they share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.numbers import hash_bucket
from threadmill.llm.components import connected_components, min_per_component
from threadmill.llm.line_candidates import (
    BITMAP_COLUMNS,
    PROFILE_COLUMNS,
    GramOrder,
    max_edit_distance,
    assign_candidate_buckets,
    is_candidate_pair,
    count_missing_bits,
    shared_buckets,
)
from threadmill.llm.line_sieve import find_lines_with_repeated_ngrams
from threadmill.llm.selection import (
    document_key,
    can_broadcast,
    join_groups,
    join_lookup,
)
from threadmill.llm.simhash import with_simhash
from threadmill.llm.text import words
from threadmill.operators.skew import lookup_join
from threadmill.session import with_settings
from threadmill.sizing import estimate_partition_count
from threadmill.sources.scratch import (
    Snapshot,
    materialize,
    new_scratch_path,
    scratch_scope,
    create_snapshot,
)

MIN_SIMILARITY = 0.8

# A large bucket or cell is split into parts of about this size.
_PART_LINES = 256
# Long lines are first aligned in chunks of this many words, which takes linear time.
_STRETCH_WORDS = 256
# Each word is encoded as one code point outside the Basic Multilingual Plane.
_FIRST_SYMBOL, _N_SYMBOLS = 0x10000, 0x100000
_SPARE_DISK = {
    # Every step is materialized, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Read a few million word codes per task, which the prefilter can process without a shuffle.
_SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "12m",
    "parquet.block.size": str(4 * 2**20),
}


def drop_repeated_lines(
    documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` to every row.

    Text is split on line feeds. In each connected component of equal or similar lines, only the
    first occurrence is kept, ordered by ``doc_id`` and then position. Edit similarity is 1 minus
    the word-level Levenshtein distance divided by the larger word count, with words compared by
    their 20-bit hashes.

    Lines without a letter or digit are always kept. Null text stays null and has no lines; empty
    text has one. Rows are never dropped, even if all their lines are. Null ids sort first, and rows
    with the same id are ordered by a hash of their text. Duplicate rows count as one document and
    all get the same result. Other columns pass through unless an added column has the same name.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError(f"a similarity lies between 0 and 1, unlike {min_similarity}")
    spark = documents.sparkSession
    path = new_scratch_path(spark, "surplus")
    with scratch_scope(spark):
        texts = with_settings(
            documents.select("doc_id", "text"), _SPARE_DISK | _SMALL_SPLITS
        )
        duplicates = _find_duplicate_lines(texts, min_similarity)
        duplicates.write.parquet(path)
    return _drop_lines_at(documents, spark.read.schema(duplicates.schema).parquet(path))


def _find_duplicate_lines(documents: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(key, line_no)`` for every line except the first occurrence in each cluster."""
    n_words = F.coalesce(F.sum("n_words"), F.lit(0))
    with_ids = _compute_line_signatures(documents).withColumn(
        "node", F.monotonically_increasing_id()
    )
    signatures = create_snapshot(with_ids, n_words=n_words)
    variant_key = "digest", "checksum", "n_words"
    first_occurrences = signatures.rows.groupBy(*variant_key).agg(
        F.min("place").alias("first"),
        F.count("*").alias("n"),
        F.min("node").alias("node"),
    )
    variants = materialize(
        first_occurrences.coalesce(estimate_partition_count(signatures.rows))
    )
    lines, distinct = _get_all_and_distinct_lines(
        signatures, _build_node_bitmasks(variants)
    )
    # Most lines have no near duplicate, so filter them out early.
    filtered = _filter_by_bitmasks(
        distinct,
        _build_node_bitmasks(find_lines_with_repeated_ngrams(distinct, min_similarity)),
    )
    filtered_snapshot = create_snapshot(
        filtered.coalesce(estimate_partition_count(distinct)), n_words=n_words
    )
    order = GramOrder.fit(filtered_snapshot, min_similarity)
    with filtered_snapshot.folder:
        with_cutoffs = materialize(
            order.with_cutoff(
                filtered_snapshot.rows, estimate_partition_count(filtered_snapshot.rows)
            )
        )
    corpus_fraction = filtered_snapshot.measures["n_words"] / max(
        signatures.measures["n_words"], 1
    )
    buckets = shared_buckets(with_cutoffs, order, corpus_fraction)
    members = assign_candidate_buckets(
        buckets,
        _filter_by_bitmasks(with_cutoffs, _build_node_bitmasks(buckets)),
        min_similarity,
    )
    member_masks = _build_node_bitmasks(members)
    features = materialize(
        _add_similarity_features(
            _filter_by_bitmasks(with_cutoffs, member_masks).coalesce(
                estimate_partition_count(with_cutoffs)
            )
        )
    )
    components = _cluster_similar_lines(members, features, min_similarity)
    first_in_cluster = min_per_component(
        _filter_by_bitmasks(variants, member_masks), components, "first"
    )
    canonical = (
        variants.join(first_in_cluster, "node", "left")
        .filter("n > 1 OR least IS NOT NULL")
        .select(*variant_key, F.coalesce("least", "first").alias("keeper"))
    )
    return (
        lookup_join(lines, canonical, *variant_key)
        .filter("place != keeper")
        .select("place.*")
    )


def _get_all_and_distinct_lines(
    signatures: Snapshot, distinct_masks: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return all lines without ``codes``, and the distinct lines with ``codes``."""
    lines = signatures.rows.drop("codes")
    distinct = _filter_by_bitmasks(
        signatures.rows.select("node", "n_words", "codes"), distinct_masks
    )
    if can_broadcast(distinct_masks):
        return lines, distinct
    # This join shuffles the codes, so run it once and replace its input on disk with the result.
    with signatures.folder:
        n_partitions = estimate_partition_count(signatures.rows)
        return materialize(lines.coalesce(n_partitions)), materialize(
            distinct.coalesce(n_partitions)
        )


def _block_and_bit() -> tuple[Column, Column]:
    return F.shiftright("node", 6).alias("block"), F.expr("1L << (node & 63)")


def _build_node_bitmasks(members: DataFrame) -> Snapshot:
    """Encode the set of node ids in a materialized table as bitmasks."""
    # Node ids come in contiguous ranges, so one bit per node is far smaller than a list of ids.
    block, bit = _block_and_bit()
    by_block = members.groupBy(block).agg(F.bit_or(bit).alias("mask"))
    return create_snapshot(by_block.coalesce(estimate_partition_count(members)))


def _filter_by_bitmasks(lines: DataFrame, node_masks: Snapshot) -> DataFrame:
    """Keep the materialized lines whose node is set in masks from :func:`_build_node_bitmasks`."""
    block, bit = _block_and_bit()
    masks = (
        F.broadcast(node_masks.rows) if can_broadcast(node_masks) else node_masks.rows
    )
    matched = (
        lines.select("*", block)
        .join(masks, "block")
        .filter(bit.bitwiseAND(F.col("mask")) != 0)
    )
    return matched.select(*lines.columns)


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _compute_line_signatures(documents: DataFrame) -> DataFrame:
    """Return the position, hashes and word codes of each line with words, dropping the text."""
    # Compute the key first: in the same select as the explode, it would rehash the text per line.
    keyed = documents.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    tokenized = lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).select(
        F.struct("key", "line_no").alias("place"), words(F.col("line")).alias("words")
    )

    def encode_word(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(_N_SYMBOLS - 1).cast("int")

    return tokenized.select(
        "place",
        F.xxhash64("words").alias("digest"),
        F.hash("words").alias("checksum"),
        F.size("words").alias("n_words"),
        F.transform("words", encode_word).alias("codes"),
    )


def _add_similarity_features(lines: DataFrame) -> DataFrame:
    """Compute each line's SimHash, one-character-per-word encoding, unigrams and bigrams."""
    code_points = F.transform(
        "codes", lambda code: F.lpad(F.hex(code + _FIRST_SYMBOL), 8, "0")
    )
    symbols = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    next_codes = F.slice("codes", 2, F.col("n_words"))
    with_unigrams = lines.withColumn("singles", F.array_distinct("codes"))
    features = with_unigrams.select(
        "node",
        symbols.alias("symbols"),
        "singles",
        F.zip_with("codes", next_codes, lambda x, y: F.hash(x, y)).alias("doubles"),
        F.transform("singles", lambda code: F.xxhash64(code)).alias("features"),
    )
    return with_simhash(features, "features", "fingerprint")


def _cluster_similar_lines(
    members: DataFrame, features: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the connected components of similar lines, verifying as few pairs as possible."""
    n_partitions = estimate_partition_count(members, features)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = materialize(
            _unordered(pairs.filter(is_candidate_pair()), "node").coalesce(n_partitions)
        )
        return materialize(_similar(candidates, features, min_similarity))

    fingerprinted = _split_large_keys(members, "bucket").join(
        features.select("node", "fingerprint"), "node"
    )
    members = materialize(fingerprinted.coalesce(n_partitions))
    initial_clusters = connected_components(verify_pairs(_pair_adjacent_lines(members)))
    cross_cluster_edges = verify_pairs(
        _across_groups(members, _assign_cells(members, initial_clusters))
    )
    return connected_components(
        initial_clusters.toDF("a", "b").union(cross_cluster_edges)
    )


def _unordered(pairs: DataFrame, column: str) -> DataFrame:
    """Return the distinct ``(a, b)`` pairs of ``column`` values, with the smaller value first."""
    pair_cols = f"a.{column}", f"b.{column}"
    return pairs.select(
        F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b")
    ).distinct()


def _split_large_keys(df: DataFrame, key: str) -> DataFrame:
    """Add each key's ``size`` and ``n_parts``, and a ``part`` salt, to materialized rows."""
    n_parts = F.ceil(F.count("*") / _PART_LINES).cast("int")
    sizes = df.groupBy(key).agg(F.count("*").alias("size"), n_parts.alias("n_parts"))
    salt = hash_bucket(F.col("n_parts"), key, "node")
    return join_groups(df, sizes, key).withColumn("part", salt)


def _pair_adjacent_lines(members: DataFrame) -> DataFrame:
    """Pair each line with the previous one, by fingerprint, in the same bucket and part."""
    line = F.struct("node", *PROFILE_COLUMNS)
    window = Window.partitionBy("bucket", "part").orderBy("fingerprint", "node")
    return members.select(line.alias("a"), F.lag(line).over(window).alias("b"))


def _assign_cells(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each line's profile, ``root`` and ``cell``, and the ``outline`` shared by that cell.

    An outline is a representative profile: each line's bitmap differs from it by at most ``slack``
    bits in either direction. A line far from its cluster center gets its own cell.
    """
    n_partitions = estimate_partition_count(members)
    lines = members.groupBy("node", *PROFILE_COLUMNS).agg(F.sum("size").alias("n_met"))
    line = F.struct("n_met", "node", *PROFILE_COLUMNS).alias("line")
    root = F.coalesce("root", "node").alias("root")
    labeled = materialize(
        lines.join(clusters, "node", "left").select(line, root).coalesce(n_partitions)
    )
    # The line with the most bucket co-occurrences is the most representative of its cluster.
    centers = labeled.groupBy("root").agg(F.max("line").alias("center"))
    distance = F.greatest(
        count_missing_bits("line", "center"), count_missing_bits("center", "line")
    )
    anchored = (
        join_groups(labeled, centers, "root")
        .withColumn("apart", distance)
        .withColumn("anchor", F.expr("if(apart <= line.n_spare, center, line)"))
        .withColumn("slack", F.expr("if(apart <= line.n_spare, apart, 0)"))
    )
    cell = F.xxhash64("anchor.node", "line.n_words", "line.n_spare", "slack").alias(
        "cell"
    )
    bitmap_cols = [f"anchor.{column}" for column in BITMAP_COLUMNS]
    count_cols = "line.n_words", "line.n_edits", "line.n_spare"
    cell_profile = F.struct("slack", *count_cols, *bitmap_cols).alias("outline")
    return materialize(
        anchored.select("line.*", "root", cell, cell_profile).coalesce(n_partitions)
    )


def _find_multi_group_buckets(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the cells of multi-cluster buckets, each with its ``previous`` such bucket.

    All cells use the same bucket ordering, so two cells never have the same ``previous`` in the
    first bucket they share. An equal ``previous`` means an earlier bucket already covers the pair.
    """
    n_partitions = estimate_partition_count(members)
    assignments = members.select("bucket", "node").join(
        lines.select("node", "root", "cell"), "node"
    )
    cells = assignments.groupBy("bucket", "root", "cell").agg(
        F.min("node").alias("node")
    )
    cells = materialize(cells.coalesce(n_partitions))
    buckets = cells.groupBy("bucket").agg(
        F.count("*").alias("n_cells"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    # Buckets from one passage contain nearly the same cells, so sorting by size keeps them adjacent.
    prev_bucket = F.lag("bucket").over(
        Window.partitionBy("cell").orderBy(F.desc("n_cells"), "bucket")
    )
    multi_cluster = join_groups(cells, buckets.filter("is_mixed"), "bucket")
    return materialize(
        multi_cluster.select(*cells.columns, prev_bucket.alias("previous")).coalesce(
            n_partitions
        )
    )


def _flag_outsiders(cells: DataFrame) -> DataFrame:
    """Add ``is_outsider``, which is true for at least one cell of every pair left to compare.

    It is false for a bucket's largest set of cells sharing a ``root`` or a ``previous`` bucket.
    """
    by_root = cells.groupBy("bucket", "root").count()
    by_previous = (
        cells.filter("previous IS NOT NULL").groupBy("bucket", "previous").count()
    )
    set_sizes = by_root.unionByName(by_previous, allowMissingColumns=True)
    largest = F.max(F.struct("count", "root", "previous")).alias("largest")
    is_outsider = F.expr(
        "(root = largest.root OR previous = largest.previous) IS NOT TRUE"
    )
    joined = join_groups(cells, set_sizes.groupBy("bucket").agg(largest), "bucket")
    return joined.select(*cells.columns, is_outsider.alias("is_outsider"))


def _find_candidate_cell_pairs(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return cross-cluster cell pairs ``(a, b)`` that share a bucket and whose lines may match."""
    n_partitions = estimate_partition_count(members)
    cells = _flag_outsiders(_find_multi_group_buckets(members, lines))
    cell_profiles = cells.join(lines.select("node", "outline.*"), "node")
    salted = _split_large_keys(
        materialize(cell_profiles.coalesce(n_partitions)), "bucket"
    )
    outsiders = salted.filter("is_outsider")
    replicated = outsiders.withColumn(
        "part", F.expr("explode(sequence(0, n_parts - 1))")
    )
    join_condition = F.expr(
        "a.bucket = b.bucket AND a.part = b.part AND a.root != b.root"
    )
    is_new_pair = F.expr("(a.previous = b.previous) IS NOT TRUE")
    is_canonical_order = F.expr("a.root < b.root OR NOT b.is_outsider")
    pairs = replicated.alias("a").join(
        salted.alias("b"), join_condition & is_new_pair & is_canonical_order
    )
    candidates = pairs.filter(is_candidate_pair(F.expr("a.slack + b.slack")))
    return materialize(_unordered(candidates, "cell").coalesce(n_partitions))


def _across_groups(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Expand the result of :func:`_find_candidate_cell_pairs` into unique line pairs."""
    line = F.struct("node", *PROFILE_COLUMNS)
    left = lines.select(F.col("cell").alias("left"), line.alias("a"))
    right = _split_large_keys(lines, "cell").select(
        F.col("cell").alias("right"), "part", line.alias("b")
    )
    cell_pairs = _find_candidate_cell_pairs(members, lines).toDF("left", "right")
    salted_pairs = cell_pairs.join(right.select("right", "part").distinct(), "right")
    return (
        salted_pairs.join(left, "left")
        .repartition("right", "part")
        .join(right, ["right", "part"])
    )


def _similar(
    candidates: DataFrame, features: DataFrame, min_similarity: float
) -> DataFrame:
    lines = features.select("node", "symbols", F.struct("singles", "doubles"))
    left_lines = lines.toDF("a", "left", "x")
    right_lines = lines.toDF("b", "right", "y")
    pairs = candidates.join(left_lines, "a").join(right_lines, "b")
    max_length = F.greatest(F.size("x.doubles"), F.size("y.doubles"))
    max_edits = max_edit_distance(max_length, min_similarity)
    chunks = [
        F.regexp_extract_all(side, F.lit(f".{{1,{_STRETCH_WORDS}}}"), 0)
        for side in ("left", "right")
    ]
    chunk_distances = F.zip_with(
        *chunks,
        lambda x, y: F.levenshtein(F.coalesce(x, F.lit("")), F.coalesce(y, F.lit(""))),
    )
    # Chunked alignment gives an upper bound on the distance, so passing it needs no exact check.
    upper_bound = F.aggregate(chunk_distances, F.lit(0), lambda acc, x: acc + x)
    exact_distance = F.call_function(
        "levenshtein", F.col("left"), F.col("right"), max_edits
    )
    is_definite_match = (max_length > 2 * _STRETCH_WORDS) & (upper_bound <= max_edits)

    def differs_by_at_most(limit: Column, field: str) -> Column:
        x, y = F.col("x")[field], F.col("y")[field]
        return (F.size(F.array_except(x, y)) <= limit) & (
            F.size(F.array_except(y, x)) <= limit
        )

    # An edit removes at most one unigram and two bigrams, which can be checked in linear time.
    is_possible_match = differs_by_at_most(
        2 * max_edits, "doubles"
    ) & differs_by_at_most(max_edits, "singles")
    return pairs.filter(
        is_possible_match & (is_definite_match | (exact_distance >= 0))
    ).select("a", "b")


def _drop_lines_at(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Rebuild each text without the lines at the given ``(key, line_no)`` positions."""
    removals = positions.groupBy("key").agg(F.collect_set("line_no").alias("removed"))
    joined = join_lookup(
        documents.drop("n_lines", "n_removed"), document_key(), removals, "left"
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cleaned = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return (
        joined.withColumn("lines", _split_lines("row.text"))
        .select(
            F.col("row")
            .withField("text", F.coalesce(cleaned, "row.text"))
            .alias("row"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )
        .select("row.*", "n_lines", "n_removed")
    )
