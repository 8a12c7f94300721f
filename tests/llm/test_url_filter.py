import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_arrow_table, assert_rows, create_df
from tests.llm.corpus import run_sql, add_placeholder_columns
from threadmill.llm import queries
from threadmill.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, parse_rules

SCHEMA = "page_id bigint, url string"
# Synthetic test cases: each URL with its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?x=/en/", "example.com", "", None, ALLOW),
    ("http://EXAMPLE.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://É.Example.com/en/#a?b", "É.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    (
        "://a.www.example.com/en/x\ny",
        "a.www.example.com",
        "/en/x\ny",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
    ("a://net/fr/b://com/", "net", "/fr/b://com/", "net/fr/", BLOCK),
    ("a://net/es" + "/x" * 200_000, "net", "/es" + "/x" * 200_000, "net/es/", BLOCK),
]


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    df = create_df(spark, SCHEMA, [(None, case[0]) for case in CASES * 2])
    verdicts_df = judge_urls(
        add_placeholder_columns(df, "row", "match", "host"), queries.URL_RULES
    )
    assert_rows(
        verdicts_df,
        [(None, url, "own row", "own match", *rest) for url, *rest in CASES * 2],
    )


def test_trie_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [""] + [
        "/" + "".join(chars) for n in range(4) for chars in product("ab/", repeat=n)
    ]
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), rng.choice(hosts[1:15]), rng.choice(paths))
        for _ in range(150)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(rule.host), len(rule.path), rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches)[2:] if matches else (None, BLOCK)

    df = create_df(
        spark,
        SCHEMA,
        [(0, f"x://{host}{path}") for host, path in product(hosts, paths)],
    )
    verdicts_df = judge_urls(df, rules, default=BLOCK).drop("page_id", "url")
    assert_rows(
        verdicts_df,
        [(*url, *find_longest_match(*url)) for url in product(hosts, paths)],
    )


def test_rules_are_parsed_and_validated(spark):
    lines = ["# ads", "", "block Example.com/ads/", " allow org "]
    assert parse_rules(lines) == [
        Rule(BLOCK, "Example.com", "/ads/"),
        Rule(ALLOW, "org", ""),
    ]
    empty_df = create_df(spark, SCHEMA, [])
    assert judge_urls(empty_df, []).count() == 0
    with pytest.raises(ValueError, match="exceed"):
        judge_urls(empty_df, parse_rules(lines), max_rule_characters=10)
    with pytest.raises(ValueError, match="verdict"):
        judge_urls(empty_df, parse_rules(["deny org"]))


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "odd"])
def test_query_matches_reference_sql(spark, tables_dir, tmp_path, odd):
    rows = list(enumerate(case[0] for case in CASES))
    pq.write_table(create_arrow_table(SCHEMA, rows), tmp_path / "pages.parquet")
    input_dir = str(tmp_path) if odd else tables_dir
    expected_columns, expected_rows = run_sql(
        "pages", f"{input_dir}/pages.parquet", queries.URL_VERDICTS_SQL
    )
    verdicts_df = queries.url_verdicts(spark, input_dir)
    assert verdicts_df.columns == expected_columns
    assert_rows(verdicts_df, expected_rows)
