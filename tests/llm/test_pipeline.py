import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import create_arrow_table, assert_rows
from tests.llm.corpus import documents, random_text, add_placeholder_columns
from tests.llm.test_toxicity import LABEL_SCHEMA, TRAINING_LABELS, TRAINING_ROWS
from threadmill.sources.scratch import materialize

LONG_TEXT = random_text(50_000, 1)
PLANTED_ROWS = [
    (1, f"{random_text(40, 2)} grobnik skreeb"),
    *[(2, random_text(40, 3)), (3, random_text(40, 3).upper())],
    *[(4, LONG_TEXT), (5, f"{LONG_TEXT} more")],
    *[(6, None), (7, ""), (8, " ")],
    *[(9, "repeated row"), (9, "repeated row"), (None, "no id")],
]
EXPECTED_KEPT_IDS = [3, 4, 7, 9, None]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = create_arrow_table(
        "doc_id bigint, text string", TRAINING_ROWS + PLANTED_ROWS
    )
    pq.write_table(texts, path / "documents.parquet")
    pq.write_table(
        create_arrow_table(LABEL_SCHEMA, TRAINING_LABELS), path / "labels.parquet"
    )
    return str(path)


def test_packs_only_deduplicated_non_toxic_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    non_toxic_ids = [id_ for id_, is_toxic in TRAINING_LABELS if not is_toxic]
    assert_rows(
        packed.filter("start = 0").select("doc_id"),
        [(id_,) for id_ in non_toxic_ids + EXPECTED_KEPT_IDS],
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(PLANTED_ROWS, [10, 7, 5]), ([], [0, 0, 0])],
    ids=["odd", "empty"],
)
def test_filter_stages_preserve_schema_and_return_expected_row_counts(
    spark, folder, rows, counts
):
    docs = add_placeholder_columns(
        documents(spark, rows), "key", "row", "score", "kept", "ids"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), n_rows in zip(filters, counts, strict=True):
        filtered = materialize(stage(spark, docs, folder))
        assert (filtered.dtypes, filtered.count()) == (docs.dtypes, n_rows)
        docs = filtered
    assert pack(spark, docs, folder).filter("start = 0").count() == counts[-1]
