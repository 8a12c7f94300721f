"""URL allowlist and blocklist filtering by longest-prefix match against a broadcast trie.

The trie branches on host labels from the top-level domain down, and then on path segments. Lookup
cost therefore depends on URL length rather than the number of rules, and no shuffle is needed.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.text import ascii_lower

ALLOW = "allow"
BLOCK = "block"
# Every Python worker holds the trie, which takes about 30 bytes per character of the rules.
MAX_RULE_CHARACTERS = 8 * 2**20

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel key for a node's terminal entries. Labels and segments never contain a slash.
_END_MARKER = "/"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def parse_rules(lines: Iterable[str]) -> list[Rule]:
    """Parse rules such as ``block example.com/ads/``, skipping blank lines and ``#`` comments."""
    rules = []
    for line in map(str.strip, lines):
        if line and not line.startswith("#"):
            verdict, pattern = line.split(maxsplit=1)
            host, slash, path = pattern.partition("/")
            rules.append(Rule(verdict, host, slash + path))
    return rules


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    max_rule_characters: int = MAX_RULE_CHARACTERS,
) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path follows, up to ``?`` or ``#``. The rule with the longest host takes
    precedence, then the one with the longest path, and block rules win ties. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows produce duplicate
    results. Other columns pass through, unless an added column of the same name replaces them.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")
    if sum(len(rule.host) + len(rule.path) + 1 for rule in rules) > max_rule_characters:
        raise ValueError(f"the rules exceed {max_rule_characters} characters")
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))

    @F.arrow_udf("rule string, verdict string")
    def longest_match_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                next(_iter_matching_rules(trie.value, *url), (None, default))
                for url in urls
            ],
            _MATCH_TYPE,
        )

    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    parsed = pages.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"),
        ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    matched = parsed.withColumn("match", longest_match_udf("host", "path"))
    return matched.select("row.*", "host", "path", "match.*")


def _build_trie(rules: Sequence[Rule]) -> dict:
    """Build the rule trie as nested dicts.

    The keys for a rule are its reversed host labels, ``_END_MARKER``, its complete path segments,
    ``_END_MARKER``, and the prefix of its last segment.
    """
    root: dict = {}
    for verdict, host, path in sorted(rules, key=lambda rule: rule.verdict == BLOCK):
        if not host or _END_MARKER in host:
            raise ValueError(f"{host!r} is not a host")
        host = host.translate(_LOWER_CASE)
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _END_MARKER, *segments, _END_MARKER):
            node = node.setdefault(key, {})
        node[prefix] = host + path, verdict
    return root


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield ``(rule, verdict)`` for each matching rule, longest match first."""
    segments = path.split("/")
    for _, path_trie in _find_prefix_matches(trie, reversed(host.split("."))):
        for depth, rules_by_prefix in _find_prefix_matches(path_trie, segments[:-1]):
            segment = segments[depth]
            if len(rules_by_prefix) <= len(segment):
                prefixes = [
                    prefix for prefix in rules_by_prefix if segment.startswith(prefix)
                ]
            else:
                prefixes = rules_by_prefix.keys() & {
                    segment[:end] for end in range(len(segment) + 1)
                }
            yield from (
                rules_by_prefix[prefix] for prefix in sorted(prefixes, reverse=True)
            )


def _find_prefix_matches(root: dict, keys: Iterable[str]) -> list[tuple[int, dict]]:
    """Return ``(depth, entries)`` for each terminal node along ``keys``, deepest first."""
    visited = [root]
    for key in keys:
        if key not in visited[-1]:
            break
        visited.append(visited[-1][key])
    return [
        (depth, node[_END_MARKER])
        for depth, node in enumerate(visited)
        if _END_MARKER in node
    ][::-1]
