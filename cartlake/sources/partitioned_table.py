"""An append-only partitioned Parquet table, exposed as a view, with online small-file compaction."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from cartlake.functions.digests import hash_columns
from cartlake.operators.joins import lookup_join
from cartlake.sources.catalog import (
    parquet_sql_source,
    publish_stored_view,
    to_sql_literal,
)
from cartlake.sources.parquet_files import (
    FIRST_BATCH,
    batch_folder,
    list_batch_numbers,
    empty_frame,
    write_atomically,
)
from cartlake.sources.storage import Storage, join_path
from cartlake.workspace import pin_as_table

_MERGED = "_merged"


class PartitionedTable:
    """A table stored as `batch=N` directories, each partitioned by the non-null string `column`.

    Compaction rewrites a partition's rows up to a given batch under `_merged`. The `view` then reads that partition
    from the compacted files plus any later batches, so readers always see each row exactly once and batches
    appended during compaction are preserved. One job may append while another compacts.
    """

    def __init__(self, spark: SparkSession, view: str, path: str, column: str) -> None:
        self.spark = spark
        self.view = view
        self.path = path
        self.column = column
        self._storage = Storage(spark)
        self._merged = join_path(path, _MERGED)

    def append(self, rows: DataFrame) -> None:
        """Append a batch atomically. It becomes visible in the view once fully written."""
        batch_ids = list_batch_numbers(self.spark, self.path)
        if not batch_ids:
            # Write a zero-row file so readers can infer the schema even if every batch is empty.
            empty_df = empty_frame(self.spark, rows.drop(self.column).schema)
            write_atomically(
                empty_df,
                batch_folder(self.path, FIRST_BATCH),
                subfolder=f"{self.column}=none",
            )
        if len(batch_ids) <= 1:
            self._serve()
        write_atomically(
            rows,
            batch_folder(self.path, max([0, *batch_ids]) + 1),
            partition_by=[self.column],
        )

    def files(self) -> DataFrame:
        """Return each active, non-empty `file` with its partition value, `row_count` and `bytes`."""
        return self._describe(
            self._located_rows(list_batch_numbers(self.spark, self.path)[-1])
        )

    def compact(
        self, target_rows: int = 500_000, max_rows: int = 1_000_000
    ) -> DataFrame:
        """Compact partitions that have more files than `target_rows` requires, or a file exceeding `max_rows`.

        The compacted files are published only if their rows match the originals. Superseded files are left in
        place for in-flight queries and are listed by `retired_paths`. Returns each partition's file count and
        size in bytes before and after compaction.
        """
        last_batch_id = list_batch_numbers(self.spark, self.path)[-1]
        rows = self._located_rows(last_batch_id)
        files_before = pin_as_table(self._describe(rows))
        # These windows are cheap: they hold one narrow row per file.
        window = Window.partitionBy(self.column)
        has_too_many_files = count("*").over(window) > ceil(
            F.sum("row_count").over(window) / target_rows
        )
        needs_compaction = has_too_many_files | (
            F.max("row_count").over(window) > max_rows
        )
        offset = F.sum("row_count").over(window.orderBy("file")) - col("row_count")
        to_compact = files_before.select(
            "file", offset.alias("offset"), needs_compaction.alias("is_due")
        ).where("is_due")
        if not to_compact.isEmpty():
            self._rewrite(
                rows,
                files_before.join(to_compact, "file"),
                last_batch_id,
                min(target_rows, max_rows),
            )
        self._serve()

        def summarize(files: DataFrame, suffix: str) -> DataFrame:
            aggregations = count("*").alias(f"files_{suffix}"), F.sum("bytes").alias(
                f"bytes_{suffix}"
            )
            return files.groupBy(self.column).agg(*aggregations)

        return pin_as_table(
            summarize(files_before, "before")
            .join(summarize(self.files(), "after"), self.column, "full")
            .fillna(0)
        )

    def retired_paths(self) -> list[str]:
        """Return the directories that compaction has superseded and that are eligible for cleanup."""
        compacted_through = self._merged_through()
        batch_paths = (
            path
            for batch_id, value, path in self._parts(self.path)
            if 0 < batch_id <= compacted_through.get(value, 0)
        )
        return [
            *batch_paths,
            *(
                path
                for batch_id, value, path in self._parts(self._merged)
                if batch_id < compacted_through[value]
            ),
        ]

    def _rewrite(
        self, rows: DataFrame, files: DataFrame, last: int, rows_per_file: int
    ) -> None:
        """Rewrite the files, repartitioning by row position to avoid skew from duplicate keys or rows."""
        partition_values = [
            row[0] for row in files.select(self.column).distinct().collect()
        ]
        selected = rows.where(col(self.column).isin(partition_values))
        original = selected.drop("file", "bytes", "row_index")
        file_index = floor((col("offset") + col("row_index")) / rows_per_file)
        repartitioned = lookup_join(
            selected, files.select("file", "offset"), "file", "inner"
        ).repartition(self.column, file_index)
        with self._storage.temporary_folder(self.path) as temp_dir:
            staging_path = join_path(temp_dir, "rows")
            writer = repartitioned.select(original.columns).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(staging_path, partitionBy=self.column)
            if _fingerprint(
                self.spark.read.schema(original.schema).parquet(staging_path)
            ) != _fingerprint(original):
                raise RuntimeError(
                    f"the merged files of {self.path} differ from the old ones"
                )
            if last in list_batch_numbers(self.spark, self._merged):
                # Recompacting with different limits and no new data: add an empty batch to get a unique batch ID.
                last += 1
                self._storage.write_text(join_path(temp_dir, "load", "_SUCCESS"))
                self._storage.rename(
                    join_path(temp_dir, "load"), batch_folder(self.path, last)
                )
            self._storage.rename(staging_path, batch_folder(self._merged, last))

    def _describe(self, rows_with_metadata: DataFrame) -> DataFrame:
        return rows_with_metadata.groupBy(self.column, "file", "bytes").agg(
            count("*").alias("row_count")
        )

    def _located_rows(self, last: int) -> DataFrame:
        """Return the rows through batch `last`, with the file metadata columns `file`, `bytes` and `row_index`."""
        metadata_columns = "_metadata.file_path AS file, _metadata.file_size AS bytes, _metadata.row_index, batch"
        rows = self.spark.sql(
            self._select(
                f"* EXCEPT (batch), {metadata_columns}",
                self._storage.qualify(self.path),
            )
        )
        return rows.where(col("batch") <= last).drop("batch")

    def _serve(self) -> None:
        publish_stored_view(
            self.spark, self.view, self.path, self._select("* EXCEPT (batch)")
        )

    def _select(self, columns: str, root: str | None = None) -> str:
        """Build the SQL query for the table's rows. Partition pruning ensures superseded files are never opened."""
        batches_sql = f"SELECT {columns} FROM {parquet_sql_source(root=root)}"
        if not (compacted_through := self._merged_through()):
            return batches_sql
        cases = " ".join(
            f"WHEN {to_sql_literal(value)} THEN {batch_id}"
            for value, batch_id in compacted_through.items()
        )
        cutoff_expr = f"CASE {self.column} {cases} ELSE 0 END"
        compacted_sql = f"SELECT {columns} FROM {parquet_sql_source(_MERGED, root=root)} WHERE batch = {cutoff_expr}"
        return f"{batches_sql} WHERE batch > {cutoff_expr} UNION ALL {compacted_sql}"

    def _merged_through(self) -> Mapping[str, int]:
        """Map each compacted partition to the last batch ID included in its compacted files."""
        return {
            value: batch_id for batch_id, value, _ in sorted(self._parts(self._merged))
        }

    def _parts(self, directory: str) -> list[tuple[int, str, str]]:
        """List the batch ID, partition value and path of every partition directory."""
        paths = self._storage.find(directory, f"batch=*/{self.column}=*")
        partition_values = (
            [segment.partition("=")[2] for segment in path.split("/")[-2:]]
            for path in paths
        )
        return [
            (int(batch_id), unquote(value), path)
            for (batch_id, value), path in zip(partition_values, paths)
        ]


def _fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum."""
    return rows.agg(
        count("*"), F.sum(hash_columns(*sorted(rows.columns)).cast("decimal(28)"))
    ).first()
