"""Small test corpora. All texts are synthetic."""

import os
import random
import string
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tests.helpers import create_df

BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "It's 'they'll' 's   we'Re  'd'd 12,345.60 -- ''ve",
    "Ünï ÉCOLE straße İi 漢字かな 🙂🙂\u00a0x\u2028\u3000y\u0085\x1c\x00 e\u0301 ٣²",
    "a<|endoftext|>b  <|endoftext|><|endoftext|>'s <|endoftext| x",
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows)


def add_placeholder_columns(df, *names):
    return df.withColumns({name: F.lit(f"own {name}") for name in names})


def random_text(n_words, seed):
    """Generate a text of random lowercase words."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in parent}


def simhash_from_hashes(hashes):
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def run_sql(table, path, sql):
    """Run a DuckDB query over one Parquet file and return its column names and rows."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW {table} AS FROM '{path}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()
