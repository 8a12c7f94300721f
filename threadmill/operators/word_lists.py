"""Match text against a table of word lists."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.keywords import is_single_line

MAX_INLINE_ENTRIES = 2_000


@dataclass(frozen=True)
class WordLists:
    """Lists of literal words, matched as case-insensitive substrings.

    Small lists are inlined as a literal and searched for in each text. Otherwise, texts are split
    into character n-grams of each word length and joined to the entries, which scales to any size.
    """

    entries: DataFrame
    _inline: Column | None
    _lengths: tuple[int, ...]

    @classmethod
    def prepare(
        cls, lists: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
    ) -> "WordLists":
        """Build from ``(list_name, word)`` rows, dropping null, empty and duplicate words."""
        non_empty = lists.filter(F.col("word") != "")
        entries = non_empty.select(
            "list_name", F.lower("word").alias("word")
        ).distinct()
        head = entries.take(max_inline + 1)
        if len(head) <= max_inline:
            literal = F.lit(json.dumps([entry.asDict() for entry in head]))
            inline = F.from_json(
                literal, "array<struct<list_name: string, word: string>>"
            )
            return cls(entries, inline, ())
        lengths = entries.agg(F.collect_set(F.length("word"))).first()[0]
        return cls(entries, None, tuple(lengths))

    def hits(self, df: DataFrame, text_col: str = "body") -> DataFrame:
        """Return one row per input row and matching entry, adding ``list_name`` and ``word``.

        This is stateless, so ``df`` may be a streaming DataFrame.
        """
        lowercased = df.withColumn("_text", F.lower(text_col))
        if self._inline is not None:
            matches = F.filter(
                self._inline, lambda entry: F.col("_text").contains(entry["word"])
            )
            return lowercased.select(*df.columns, F.inline(matches))
        # A zero-width lookahead captures overlapping n-grams, one at every position.
        patterns = [F.lit(f"(?s)(?=(.{{{length}}}))") for length in self._lengths]
        ngrams = [F.regexp_extract_all("_text", pattern) for pattern in patterns]
        word = F.explode(F.array_distinct(F.concat(*ngrams))).alias("word")
        candidates = lowercased.select(*df.columns, word)
        return candidates.join(self.entries, "word").select(
            *df.columns, "list_name", "word"
        )

    def single_line_hits(self, comments: DataFrame) -> DataFrame:
        """Return :meth:`hits` for comments with a single-line body."""
        return self.hits(comments.filter(is_single_line(F.col("body"))))


def count_list_matches(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Count the words from each list that appear in the latest fetch of each comment.

    All fetches are matched before the shuffle and stale hits are dropped afterwards, which is
    cheaper than shuffling the bodies to deduplicate them first.
    """
    hits = (
        lists.hits(comments.select("name", "retrieved_on", "body"))
        .withColumn("single_line", is_single_line(F.col("body")))
        .groupBy("list_name", "name", "word", "single_line")
        .agg(F.max("retrieved_on").alias("last_hit"))
    )
    latest_fetches = comments.groupBy("name").agg(
        F.max("retrieved_on").alias("last_fetch")
    )
    return (
        latest_fetches.join(hits, "name")
        .filter(F.col("last_hit") >= F.col("last_fetch"))
        .groupBy("list_name", "name", "single_line")
        .agg(F.count("*").cast("int").alias("n_words"))
        .select("list_name", "name", "n_words", "single_line")
    )
