"""The recommender's factor model and its versioned storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmill.concurrency import map_concurrently
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import materialize
from threadmill.sources.versions import list_complete_versions, new_version

_PART_SCHEMAS = {
    "author_ids": "author string, author_id bigint",
    "community_ids": "subreddit string, subreddit_id bigint",
    "author_factors": "author_id bigint, features array<double>",
    "community_factors": "subreddit_id bigint, features array<double>",
}


@dataclass(frozen=True)
class FactorModel:
    """Author and community factor vectors keyed by ID, with their ID-to-name lookup tables.

    An author's predicted interest in a community is the dot product of their vectors.
    """

    author_ids: DataFrame
    community_ids: DataFrame
    author_factors: DataFrame
    community_factors: DataFrame

    def rank(self) -> int:
        """Return the number of latent factors, inferred from one row, or 1 for an empty model."""
        sample = self.author_factors.first() or self.community_factors.first()
        return len(sample.features) if sample else 1

    @property
    def authors(self) -> DataFrame:
        """``(author, features)`` for authors that have both an ID and factors."""
        return self.author_ids.join(self.author_factors, "author_id").select(
            "author", "features"
        )

    @property
    def communities(self) -> DataFrame:
        """``(subreddit, features)`` for communities that have both an ID and factors."""
        joined_df = self.community_ids.join(self.community_factors, "subreddit_id")
        return joined_df.select("subreddit", "features")

    def stored_communities(self) -> DataFrame:
        """Materialize :attr:`communities` so the planner can decide whether to broadcast it."""
        return materialize(self.communities)


def save_model(model: FactorModel, path: str) -> FactorModel:
    """Save all four model tables as a new version and return the saved model.

    Earlier versions are not modified, and readers see the new one only once it is complete.
    """
    spark = model.author_ids.sparkSession
    with new_version(Location(spark, path)) as folder:

        def write_table(table: str) -> None:
            df = getattr(model, table).to(StructType.fromDDL(_PART_SCHEMAS[table]))
            df.write.parquet(f"{folder}/{table}")

        map_concurrently(spark, write_table, list(_PART_SCHEMAS))
    return _read_parts(spark, folder)


def load_model(spark: SparkSession, path: str) -> FactorModel | None:
    """Load the latest complete version that still has all its tables, or return ``None``."""
    for folder in reversed(list_complete_versions(Location(spark, path)).values()):
        if set(_PART_SCHEMAS) <= set(Location(spark, folder).glob("*")):
            return _read_parts(spark, folder)
    return None


def require_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the model from ``path`` or the recommender job's ``model`` subfolder; fail if absent."""
    model = load_model(spark, path) or load_model(spark, f"{path}/model")
    if model is None:
        raise FileNotFoundError(f"{path} holds no complete model")
    return model


def _read_parts(spark: SparkSession, folder: str) -> FactorModel:
    tables = {
        table: spark.read.schema(schema).parquet(f"{folder}/{table}")
        for table, schema in _PART_SCHEMAS.items()
    }
    return FactorModel(**tables)
