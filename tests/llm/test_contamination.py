import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import contamination
from cartlake.llm.contamination import (
    TilingRule,
    drop_contaminated,
    find_benchmark_items,
    greedy_tiles,
)
from cartlake.llm.words import mix64
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_words,
    make_prose,
    with_conflicting_columns,
)

ITEM = make_words("item", 40)
OTHER = make_words("other", 30)
SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=25)


def benchmark(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).coalesce(1)


def brute_force_tiles(item, text, min_tile):
    item, text, tiles = list(item), list(text), []
    while True:
        matches = [
            (-length, i, j)
            for i in range(len(item))
            for j in range(len(text))
            for length in range(min_tile, min(len(item) - i, len(text) - j) + 1)
            if item[i : i + length] == text[j : j + length]
        ]
        if not matches:
            return tiles
        neg_length, i, j = min(matches)
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = ["taken"] * -neg_length, [
            "marked"
        ] * -neg_length


@settings(deadline=None, derandomize=True)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_tile):
    assert greedy_tiles(
        mix64(np.array(item)), mix64(np.array(text)), min_tile
    ) == brute_force_tiles(item, text, min_tile)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 200], ids=["one_block", "several_blocks"]
)
def test_detects_embedded_reordered_and_reformatted_items(spark, block_bytes):
    texts = [
        f"{make_prose(1, 30_000)} {' '.join(ITEM)} {make_prose(2, 50)}",
        " zzz ".join(" ".join(ITEM[start : start + 5]) for start in range(35, -1, -5)),
        ",\n".join(ITEM).upper(),
        " ".join(ITEM[:20] + OTHER),
        " ".join(ITEM[:19] * 3),
        " ".join(sorted(ITEM)),
        "so " * 5_000,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = benchmark(
        spark,
        " ".join(ITEM),
        " ".join(OTHER),
        " ".join(ITEM),
        None,
        "",
        "two words",
        "so " * 12,
    )
    docs = with_conflicting_columns(documents(spark, texts), "coverage")
    matches = find_benchmark_items(
        docs, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.item_id, row.coverage, len(row.tiles)) for row in matches],
        [
            (0, 0, 1.0, 1),
            (1, 0, 1.0, 8),
            (2, 0, 1.0, 1),
            (3, 0, 0.5, 1),
            (3, 1, 1.0, 1),
            (6, 6, 1.0, 1),
        ],
    )
    assert [row.tiles for row in matches if row.doc_id == 0] == [[(0, 30_000, 40)]]


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    benchmark_df = benchmark(spark, " ".join(ITEM), " ".join(OTHER))
    collected_columns = []
    original_to_arrow = type(benchmark_df).toArrow

    def spy_to_arrow(df):
        collected_columns.extend(df.columns)
        return original_to_arrow(df)

    monkeypatch.setattr(type(benchmark_df), "toArrow", spy_to_arrow)
    matches_df = find_benchmark_items(
        documents(spark, ["clean", " ".join(OTHER)]), benchmark_df, block_bytes=200
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "coverage"), [(1, 1, 1.0)])
    assert "text" not in collected_columns


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    leaked_text = " ".join(ITEM)
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (1, "clean"),
        (None, leaked_text),
        (None, "clean"),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "text_hash")
    clean_df = drop_contaminated(docs, benchmark(spark, leaked_text))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] != leaked_text],
    )
    assert drop_contaminated(docs, benchmark(spark)).count() == len(rows)


def find_item_matches(text, *items):
    block = pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    return [
        match[1:]
        for match in contamination._BenchmarkIndex(block, TilingRule()).found_in(
            pa.array([" ".join(text)])
        )
    ]


def test_tiles_do_not_span_unmatched_words():
    item = [f"item{i}" for i in range(20)]
    text = [*item[:8], item[11], "far", "apart", *item[12:]]
    assert find_item_matches(text, item) == [(0, 0.8, brute_force_tiles(item, text, 4))]


def test_tiling_cost_is_linear_for_document_containing_entire_benchmark(monkeypatch):
    text_lengths = []

    def spy_greedy_tiles(item, text, min_tile):
        text_lengths.append(len(text))
        return greedy_tiles(item, text, min_tile)

    monkeypatch.setattr(contamination, "greedy_tiles", spy_greedy_tiles)
    items = [make_words(item_id, 30) for item_id in range(300)]
    assert find_item_matches(sum(items, []), *items) == [
        (item_id, 1.0, [(0, 30 * item_id, 30)]) for item_id in range(300)
    ]
    assert sum(text_lengths) < 2 * 300 * 30
