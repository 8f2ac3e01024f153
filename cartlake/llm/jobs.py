"""Corpus processing jobs that run the operators with production parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html), `labels` (doc_id,
toxic) and `benchmark` (item_id, text). Each job returns one row per document or page; see the underlying operator
for how it handles edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.abuse import fit_abuse_rule
from cartlake.llm.archive_reader import read_packages
from cartlake.llm.archive_writer import PAGE_ID_HEADER, write_packages
from cartlake.llm.batches import sanitize_text
from cartlake.llm.byte_pairs import BytePairs, decode_ids, encode_texts, read_vocabulary
from cartlake.llm.contamination import find_benchmark_items
from cartlake.llm.corpus import deduplicate_by_doc_id, read_table
from cartlake.llm.fertility import Vocabularies, apply_fertility_rules
from cartlake.llm.jaccard import Similarity, find_similarity_groups
from cartlake.llm.language import identify_languages, train_language_model
from cartlake.llm.main_text import extract_main_text, fit_token_weights, label_by_markup
from cartlake.llm.passages import remove_repeated_passages
from cartlake.llm.quality_classifier import classify_quality, train_quality_model
from cartlake.llm.sharding import assign_shards, link_exact_duplicates
from cartlake.operators.joins import lookup_join
from cartlake.workspace import new_scratch_path, pin_as_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; flag the rest as `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a `shard` and `slot`, balancing shards by bytes and co-locating exact duplicates.

    `size` is the text's byte length plus one separator byte, and `text_crc32` is a checksum for shard readers. `law`
    names the balancing strategy. With this one, adding a shard requires a full reassignment, so `grown_shard` is null.
    """
    documents = deduplicate_by_doc_id(read_table(spark, data_dir, "documents"))
    text_bytes = sanitize_text().cast("binary")
    size = (octet_length(text_bytes).cast("long") + 1).alias("size")
    sizes = pin_as_table(
        documents.select("doc_id", size, crc32(text_bytes).alias("text_crc32"))
    )
    assignment = assign_shards(
        sizes.withColumnRenamed("size", "weight"),
        link_exact_duplicates(documents),
        shards,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sizes.join(assignment, "doc_id").select(
        *sizes.columns, strategy, "shard", "slot", grown_shard
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to web archives in an empty `folder`, then read them back and return the record metadata.

    Each record has the size and SHA-256 of its full payload. Revisit records inherit both from the original
    response, whose page ID is given in `refers_to`.
    """
    folder = folder or new_scratch_path(spark, "archives")
    write_packages(read_table(spark, data_dir, "pages"), folder)
    records = pin_as_table(
        read_packages(spark, folder).select(
            regexp_extract("warc_headers", rf"\n{PAGE_ID_HEADER}: (\S+)", 1)
            .try_cast("long")
            .alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response"),
        )
    )
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = lookup_join(
        revisits.select("page_id", "record_type", "response"), originals, "response"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's `quality` with the weakly supervised classifier and flag whether it is `kept`."""
    documents = read_table(spark, data_dir, "documents")
    abuse_rule = fit_abuse_rule(documents, read_table(spark, data_dir, "labels"))
    classified = classify_quality(documents, train_quality_model(documents), abuse_rule)
    return classified.select("doc_id", "quality", "n_abusive_words", "kept")


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute text statistics and tokenizer metrics per document, and flag those that pass the rules as `kept`."""
    ranks, sp_model = (
        read_vocabulary(name, tokenizer_dir)
        for name in (RANK_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    results = apply_fertility_rules(
        read_table(spark, data_dir, "documents"),
        Vocabularies(BytePairs(ranks), sp_model),
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in an earlier document from each `text`, and report the number of words removed."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeat", col("n_removed_words") > 0)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    tokenizer = BytePairs(read_vocabulary(RANK_FILE, tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main `text`, using weights trained on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, benchmark match count, and the item with the highest `coverage`."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))
    best_match = F.min(struct((-col("coverage")).alias("shortfall"), "item_id")).alias(
        "best"
    )
    match_stats = matches.groupBy("text_hash").agg(
        count_distinct("item_id").alias("n_items"), best_match
    )
    return lookup_join(
        documents.select("doc_id", xxhash64(sanitize_text()).alias("text_hash")),
        match_stats,
        "text_hash",
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        zeroifnull(-col("best.shortfall")).alias("coverage"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose 3-word shingles have Jaccard similarity of at least 0.9."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), Similarity(width=3, threshold=0.9)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        page_texts,
        document_languages,
        fertility_verdicts,
        document_quality,
        similar_document_groups,
        texts_without_repeats,
        benchmark_contamination,
        token_digests,
        balanced_shards,
    )
}
