"""Process streaming recommendation requests into an outbox table. No email is sent here."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.recommendations import (
    build_recommendation_lists,
    with_request_status,
)
from threadmill.operators.scoring import Catalog
from threadmill.sources.models import FactorModel
from threadmill.sources.scratch import materialize, new_scratch_path
from threadmill.sources.tables import SCHEMAS
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import Changes, commit_derived_changes

_DEDUP_KEY = ("author", "email", "n")
_TABLES = {
    "outbox": TableSpec(
        "author string, email string, n int, communities string", (), _DEDUP_KEY
    ),
    "set_aside": TableSpec(f"{SCHEMAS['recommendation_requests']}, status string"),
}
_AUTHORS_TABLE = TableSpec(
    "author string, author_id bigint, features array<double>", (), ("author",)
)


class RequestOutbox:
    """An outbox of recommendation messages, deduplicated on author, email and ``n``."""

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        self._store = TableStore(spark, folder, _TABLES)
        self._model = model

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of requests.

        The model is prepared once, so that a batch reads only the partitions of its own authors.
        """
        spark, model = self._store.spark, self._model
        catalog = Catalog.prepare(model.communities)
        author_store = TableStore(
            spark, new_scratch_path(spark, "authors"), {"authors": _AUTHORS_TABLE}
        )
        authors = model.author_ids.join(model.author_factors, "author_id", "left")
        author_store.create({"authors": authors})

        def process_batch(batch: DataFrame) -> Changes:
            batch_authors = materialize(author_store.lookup("authors", batch))
            ids = batch_authors.drop("features")
            factors = batch_authors.drop("author").dropna()
            batch_model = replace(model, author_ids=ids, author_factors=factors)
            return self._answer(batch, batch_model, catalog)

        return commit_derived_changes(requests, self._store, process_batch, interval)

    def read(self) -> DataFrame:
        """Return the messages, each with a comma-separated list of communities, best first."""
        return self._store.read("outbox")

    def set_aside(self) -> DataFrame:
        """Return the rejected requests, with the reason in ``status``."""
        return self._store.read("set_aside")

    def _answer(
        self, requests: DataFrame, model: FactorModel, catalog: Catalog
    ) -> Changes:
        is_ok = F.col("status") == "ok"
        has_email = F.col("email").contains("@")
        status = F.when(~is_ok | has_email, F.col("status")).otherwise("bad_email")
        with_status = materialize(
            with_request_status(requests, model).withColumn("status", status)
        )
        valid_requests = with_status.filter(is_ok).select(*_DEDUP_KEY).distinct()
        existing_messages = self._store.lookup("outbox", valid_requests)
        new_requests = materialize(
            valid_requests.join(existing_messages, list(_DEDUP_KEY), "left_anti")
        )
        community_names = F.array_join("matches.subreddit", ",").alias("communities")
        messages = build_recommendation_lists(new_requests, model, catalog).select(
            *_DEDUP_KEY, community_names
        )
        return {"outbox": messages, "set_aside": with_status.filter(~is_ok)}
