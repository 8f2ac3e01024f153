"""Run documents through a pipeline of checkpointed stages, so that a long run can be resumed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cartlake.llm.corpus import read_table
from cartlake.operators.stacking import union_by_name
from cartlake.sources.parquet_files import write_atomically
from cartlake.sources.storage import Storage, join_path

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]
"""(name, transform) pairs. Each transform takes the session, the remaining documents and the corpus directory."""

_ORIGIN = "_origin"


def run_stages(
    spark: SparkSession, stages: Stages, data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Run the stages on a corpus's `documents` table and return the last stage's output.

    Each output is written atomically under the stage's name in `checkpoint_dir`, and completed stages are skipped.
    The corpus must not change until the run finishes. Raises FileExistsError if the existing checkpoints were
    created with a different corpus directory or different stages.
    """
    storage = Storage(spark)
    manifest = "\n".join([storage.qualify(data_dir), *dict(stages)])
    if not any(storage.exists(join_path(checkpoint_dir, name)) for name, _ in stages):
        storage.write_text(join_path(checkpoint_dir, _ORIGIN), manifest)
    elif storage.read_text(join_path(checkpoint_dir, _ORIGIN)) != manifest:
        raise FileExistsError(f"{checkpoint_dir} holds the results of another run")

    documents = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        path = join_path(checkpoint_dir, name)
        if not storage.exists(path):
            write_atomically(stage(spark, documents, data_dir), path)
        documents = spark.read.parquet(path)
    return documents


def count_retained_by_stage(
    spark: SparkSession, stages: Stages, data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Count a completed run's input `documents` per `source`, with one column per stage for the number retained."""
    paths = {"documents": join_path(data_dir, "documents.parquet")}
    paths |= {name: join_path(checkpoint_dir, name) for name, _ in stages}
    rows = union_by_name(
        spark.read.parquet(path).select("source", lit(name).alias("stage"))
        for name, path in paths.items()
    )
    return rows.groupBy("source").agg(
        *(count_if(col("stage") == name).alias(name) for name in paths)
    )
