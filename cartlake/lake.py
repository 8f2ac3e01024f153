"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.sources.storage import join_path
from cartlake.workspace import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Paths under a lake root, which may be on any file system that Spark can write to."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root`, or a new one in the session's shared scratch directory if no root is given."""
        return cls(root or new_scratch_path(spark, "lake"))

    def bronze(self, *parts: str) -> str:
        """Return a path in the bronze layer, which holds raw copies of the sources."""
        return join_path(self.root, "bronze", *parts)

    def silver(self, *parts: str) -> str:
        """Return a path in the silver layer, which holds typed, cleaned and joined datasets."""
        return join_path(self.root, "silver", *parts)

    def gold(self, *parts: str) -> str:
        """Return a path in the gold layer, which holds the tables that dashboards read."""
        return join_path(self.root, "gold", *parts)

    def quarantine(self, *parts: str) -> str:
        """Return a path for quarantined rows and their rejection reasons."""
        return join_path(self.root, "quarantine", *parts)

    def models(self, *parts: str) -> str:
        """Return a path for fitted models."""
        return join_path(self.root, "models", *parts)

    def progress(self, *parts: str) -> str:
        """Return a path for the stage markers and streaming checkpoints used to resume interrupted jobs."""
        return join_path(self.root, "progress", *parts)
