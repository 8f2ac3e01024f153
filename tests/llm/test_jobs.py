"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlake.llm import jobs
from cartlake.llm.byte_pairs import BytePairs, read_vocabulary
from cartlake.workspace import pin_as_table
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.test_lost_executors import losing_executors

TABLES = ("documents", "pages", "labels", "benchmark")


def read(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def run_sql_definition(job, data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
        )
    return connection.sql(
        Path(jobs.__file__).with_name(f"{job.__name__}.sql").read_text("utf-8")
    ).fetchall()


@pytest.fixture(scope="module")
def corpus(small_tables, tmp_path_factory):
    """Return a directory containing the small sample tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            {"page_id": -1 - i, "html": html}
            for i, html in enumerate(EDGE_CASE_TEXTS * 3)
        ],
    }
    for name in TABLES:
        table = read(small_tables, name)
        edge_cases = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name in TABLES:
        pq.write_table(
            read(small_tables, name).slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(corpus):
    return {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read(corpus, "documents").to_pylist()
    }


@pytest.mark.parametrize("job", [jobs.archived_pages, jobs.similar_document_groups])
def test_job_matches_sql_definition_despite_executor_loss(spark, corpus, job):
    with losing_executors(spark):
        assert_rows_equal(job(spark, corpus), run_sql_definition(job, corpus))


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read(corpus, "documents").to_pylist()
    }
    rows = jobs.document_languages(spark, corpus).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and labels[row.doc_id]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_balanced_shards_report_metadata_and_colocate_duplicates(spark, corpus, texts):
    rows = jobs.balanced_shards(spark, corpus, shards=3).collect()
    expected_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected_metadata)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(3)
    ]
    assert max(shard_sizes) <= 1.05 * min(shard_sizes)


def test_token_digests_match_sha256_of_token_ids_and_text(spark, corpus, texts):
    encoding = BytePairs(read_vocabulary(jobs.RANK_FILE)).encoding

    def compute_digests(text):
        ids = encoding.encode_ordinary(text.decode())
        return len(ids), *(
            hashlib.sha256(content).hexdigest()
            for content in (" ".join(map(str, ids)).encode(), text)
        )

    assert_rows_equal(
        jobs.token_digests(spark, corpus),
        [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()],
    )


def test_flags_only_documents_containing_benchmark_items(spark, corpus, texts):
    items = [
        " ".join(item.split()) for item in read(corpus, "benchmark")["text"].to_pylist()
    ]
    normalized_texts = {
        doc_id: " ".join(text.decode().split()) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        jobs.benchmark_contamination(spark, corpus).select("doc_id", "contaminated"),
        expected,
    )


def test_pipeline_stages_drop_expected_documents_and_preserve_schema(spark, corpus):
    passage = make_prose("passage", 60)
    item = read(corpus, "benchmark")["text"][0].as_py()
    test_cases = {
        # Synthetic low-quality documents.
        **{-100 - seed: "### ".join(make_prose(seed, 90).split()) for seed in range(8)},
        -50: None,
        -40: f"{make_prose(1, 96)} {passage}",
        -30: f"{make_prose(1, 96)} {passage} Again.",
        -20: f"{passage} {make_prose(2, 96)}",
        -15: passage,
        -10: f"{make_prose(3, 96)} {item}",
    }
    clean = [(-1000 - seed, make_prose(f"clean {seed}", 120)) for seed in range(30)]
    rows = [*test_cases.items(), *clean, clean[0], (None, make_prose(4, 60), None)]
    docs = with_conflicting_columns(documents(spark, rows), "n_removed_words")
    input_dtypes, retained_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = pin_as_table(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
        retained_by_stage.append(
            {row.doc_id: row for row in docs.collect() if row.doc_id in test_cases}
        )
    assert list(map(sorted, retained_by_stage)) == [
        [-40, -30, -20, -15, -10],
        [-40, -20, -15, -10],
        [-40, -20, -10],
        [-40, -20],
    ]
    assert (retained_by_stage[-1][-20].text, retained_by_stage[-1][-20].n_chars) == (
        make_prose(2, 96),
        len(make_prose(2, 96)),
    )

    tokenized_df = corpus_pipeline.tokenize(spark, docs, corpus).select(
        "doc_id", "round_trips"
    )
    assert_rows_equal(
        tokenized_df, [(doc_id, True) for doc_id in [-40, -20, None, *dict(clean)]]
    )
