import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import random_text, add_placeholder_columns
from threadmill.llm import queries
from threadmill.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)

SCHEMA = "doc_id bigint, text string, source string, x double, y bigint"


def assert_balanced_shards(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_dimensions, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=n_dimensions)]
    index = hilbert_index("cell", n_dimensions, bits)
    path = sorted(
        create_df(spark, "cell array<int>", cells).select(index, "cell").collect()
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    for (_, current_cell), (_, next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(current_cell, next_cell)) == 1


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "", "s", rng.lognormvariate(0, 3), rng.randrange(10**9))
        for n in range(4000)
    ]
    sharded_df = assign_hilbert_shards(create_df(spark, SCHEMA, rows), ["x", "y"], 64)
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(row.x.low <= 2.0 <= row.x.high for row in bounds) <= 16
    assert sum(row.y.low <= 3 * 10**8 <= row.y.high for row in bounds) <= 16

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=40)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 40
        for slots in slots_per_file
    )


def test_edge_case_rows_are_sharded_evenly_regardless_of_partitioning(
    spark, strained_spark
):
    rows = [(7, "same", "hot", 1.0, None)] * 50 + [
        (n, None, "hot", 1.0, None) for n in range(50)
    ]
    rows += [
        (None, "", None, None, None),
        (60, random_text(100_000, 1), "É", float("inf"), None),
    ]
    rows += [(n, "x", f"s{n % 3}", -n / 7, None) for n in range(100, 125)]
    results = []
    for df in (
        create_df(spark, SCHEMA, rows),
        create_df(strained_spark, SCHEMA, rows).repartition(5),
    ):
        df = add_placeholder_columns(df, "row", "cell", "position", "count", "shard")
        sharded_df = assign_hilbert_shards(
            df, ["source", "x", "y"], 16, tie_breakers=["doc_id", "text"]
        )
        results.append(sharded_df.collect())
    assert_balanced_shards(results[0], 16)
    assert_rows([row[:6] for row in results[0]], [(*row, "own row") for row in rows])
    assert_rows(*results)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    df = create_df(
        spark, SCHEMA, [(n, "", "s", float("nan"), n) for n in range(n_rows)]
    )
    rows = assign_hilbert_shards(df, ["x", "y"], 16).collect()
    assert len(rows) == n_rows
    assert_balanced_shards(rows, 16)


def test_query_assigns_every_document_to_a_shard(spark, tables_dir):
    rows = queries.document_shards(spark, tables_dir).collect()
    assert_balanced_shards(rows, 16)
    texts = (
        queries.read_table(spark, tables_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (id_, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for id_, text in texts
    ]
    assert_rows([row[:4] for row in rows], expected)
