"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its output is written to
Parquet and read back, which truncates lineage between stages and limits recomputation after executor loss.

    python corpus_pipeline.py --data corpus --output prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, length, size, when

from cartlake.llm.abuse import fit_abuse_rule
from cartlake.llm.byte_pairs import BytePairs, encode_and_verify, read_vocabulary
from cartlake.llm.contamination import drop_contaminated
from cartlake.llm.corpus import read_table, make_unique_column_name
from cartlake.llm.jaccard import Similarity, drop_near_duplicates
from cartlake.llm.jobs import RANK_FILE
from cartlake.llm.passages import remove_repeated_passages
from cartlake.llm.quality_classifier import drop_low_quality, train_quality_model
from cartlake.llm.stages import count_retained_by_stage, run_stages
from cartlake.session import build_session
from cartlake.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop documents that are low quality, abusive or have no words."""
    abuse_rule = fit_abuse_rule(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_model(docs), abuse_rule)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each group of exact or near duplicates. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur in an earlier document, and drop documents left blank as a result.

    `n_chars` is recomputed for modified documents. Rows without an ID or text pass through unchanged.
    """
    removed_count_col = make_unique_column_name(docs, "n_removed_words")
    deduped_df = remove_repeated_passages(docs, count_column=removed_count_col)
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows without text are kept, and an empty benchmark drops nothing."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` (empty for null text) and flag whether they decode back to the original."""
    encoded_df = encode_and_verify(docs, BytePairs(read_vocabulary(RANK_FILE)))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result.

    Stage outputs are persisted in `folder`, so an interrupted run resumes from its first incomplete stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, folder or new_scratch_path(spark, "pipeline")
    )


def main() -> None:
    """Run or resume the pipeline, and show how many documents of each source are left after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per corpus table"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one Parquet table per stage"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.output)
    count_retained_by_stage(spark, STAGES, args.data, args.output).orderBy(
        desc("documents"), "source"
    ).show(100)


if __name__ == "__main__":
    main()
