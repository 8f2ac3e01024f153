"""Versioned full-table replacement, so readers never see a failed or partially written version."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.catalog import register_table
from cartlake.sources.parquet_files import (
    is_complete,
    get_partition_columns,
    write_parquet,
)
from cartlake.sources.storage import Storage, join_path

RELEASES_FOLDER = "_releases"

_SERVED = "served"
# ID of the version exported directly to the table's own directory, if any.
_IN_PLACE = "export"


class VersionedTable:
    """An external table that stores each version in its own directory under `<layer>/_releases/<folder>`.

    Follows write-audit-publish: a version is written and validated before the catalog entry points to it. Each
    switch is logged as an empty, numbered marker file, so any session can resolve the current version. Data is never
    renamed or overwritten, so in-flight queries finish on the version they started with. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, name: str, layer: str, folder: str) -> None:
        self.spark, self.name = spark, name
        self._storage = Storage(spark)
        self._in_place = join_path(layer, folder)
        self._releases = join_path(layer, RELEASES_FOLDER, folder)

    def location(self) -> str | None:
        """Return the current version's directory, or None if nothing has been published."""
        history = self._history()
        return self._folder(history[-1]) if history else None

    def refuse_if_occupied(self) -> None:
        """Raise FileExistsError if the table has a published version or its directory contains any files."""
        if self._history() or self._storage.holds_files(self._in_place):
            raise FileExistsError(
                f"{self.location() or self._in_place} already holds files"
            )

    def publish(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write `df` as Snappy Parquet and make it the current version, unless the write or `validate` raises."""
        version = uuid.uuid4().hex
        staged = write_parquet(df, self._folder(version), mode="errorifexists")
        if validate:
            validate(staged)
        published = register_table(
            self.spark, self.name, self._folder(version), df.schema
        )
        self._note(version)
        return published

    def roll_back(self) -> DataFrame:
        """Roll back to the previous version."""
        history = self._history()
        if len(history) < 2 or not is_complete(self.spark, self._folder(history[-2])):
            raise FileNotFoundError(f"{self.name} has no earlier release")
        self._note(history[-2])
        return self.restore()

    def is_rolled_back(self) -> bool:
        """Return whether the current version is older than the most recently published one."""
        published_versions = list(dict.fromkeys(self._moves()))
        return published_versions[-1:] != self._history()[-1:]

    def restore(self) -> DataFrame:
        """Register the current version in a catalog that does not have it."""
        location = self.location()
        schema = self.spark.read.parquet(location).schema
        return register_table(
            self.spark,
            self.name,
            location,
            schema,
            get_partition_columns(self.spark, location),
        )

    def retired_paths(self) -> list[str]:
        """Return the directories eligible for cleanup: all versions except the current and previous ones."""
        expired_versions = {_IN_PLACE, *self._storage.names(self._releases)} - {
            _SERVED,
            *self._history()[-2:],
        }
        return sorted(filter(self._storage.exists, map(self._folder, expired_versions)))

    def _folder(self, version: str) -> str:
        return (
            self._in_place
            if version == _IN_PLACE
            else join_path(self._releases, version)
        )

    def _moves(self) -> list[str]:
        markers = sorted(self._storage.names(join_path(self._releases, _SERVED)))
        return [_IN_PLACE] * is_complete(self.spark, self._in_place) + [
            marker.partition("-")[2] for marker in markers
        ]

    def _history(self) -> list[str]:
        """Return the version history up to the current version, excluding rolled-back versions."""
        history = []
        for version in self._moves():
            history = (
                history[: history.index(version) + 1]
                if version in history
                else [*history, version]
            )
        return history

    def _note(self, version: str) -> None:
        marker_dir = join_path(self._releases, _SERVED)
        self._storage.write_text(
            join_path(
                marker_dir, f"{len(self._storage.names(marker_dir)):09d}-{version}"
            )
        )
