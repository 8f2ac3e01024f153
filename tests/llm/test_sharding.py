import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import sharding
from cartlake.llm.sharding import (
    assign_shards,
    count_cut_links,
    link_exact_duplicates,
    write_shards,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import documents, with_conflicting_columns


def make_graph_frames(spark, weights, links):
    dfs = spark.createDataFrame(
        weights, "doc_id long, weight long"
    ), spark.createDataFrame(links, "a long, b long")
    return [with_conflicting_columns(df.coalesce(2), "shard", "neighbor") for df in dfs]


def group_by_shard(assignment_df):
    members = defaultdict(list)
    for doc_id, shard, slot in assignment_df.orderBy("slot").collect():
        assert slot == len(members[shard])
        members[shard].append(doc_id)
    return list(members.values())


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda order: tuple(order[:2])),
        st.integers(1, 50),
    ),
    st.lists(st.integers(0, 40), min_size=4, max_size=4),
)
def test_quotas_respect_shard_capacity(flows, free_capacity):
    quotas = sharding._compute_quotas(flows, np.array(free_capacity))
    assert all(0 <= quotas[route] <= requested for route, requested in flows.items())
    assert (sharding._compute_net_inflow(quotas, 4) <= free_capacity).all()


def test_label_propagation_colocates_communities_and_keeps_shards_balanced(spark):
    rng = random.Random(0)
    community_pairs = (
        pair
        for start in range(0, 120, 12)
        for pair in combinations(range(start, start + 12), 2)
    )
    weights_df, links_df = make_graph_frames(
        spark,
        [(n, 1) for n in range(203)],
        [pair for pair in community_pairs if rng.random() < 0.5],
    )
    before_df, after_df = (
        assign_shards(weights_df, links_df, 8, rounds, slack=0) for rounds in (0, 3)
    )
    members = group_by_shard(after_df)
    assert sorted(sum(members, [])) == list(range(203)) and set(map(len, members)) == {
        25,
        26,
    }
    assert (
        count_cut_links(after_df, links_df) < count_cut_links(before_df, links_df) / 3
    )


def test_splits_oversized_group_and_assigns_edge_case_rows_once(spark):
    sizes = {n: 10 + n * 7 % 50 for n in range(900)}
    edge_case_weights = [(None, 5), (0, 1), (900, None)]
    edge_case_links = [(5, 5), (None, 1), (700, -1), (1, 0), (0, 1)]
    pairs = [(n, n + 1) for n in range(300, 400, 2)]
    links = [(n, 0) for n in range(1, 300)] + pairs + edge_case_links
    members = group_by_shard(
        assign_shards(
            *make_graph_frames(spark, [*sizes.items(), *edge_case_weights], links), 4
        )
    )
    shard_by_doc = {
        doc_id: shard for shard, ids in enumerate(members) for doc_id in ids
    }
    loads = [sum(sizes.get(doc_id, 1) for doc_id in ids) for ids in members]
    assert sorted(sum(members, [])) == list(range(901)) and max(
        loads
    ) <= 1.02 * np.mean(loads)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) <= 1
    assert max(Counter(shard_by_doc[n] for n in range(300)).values()) > 150


def test_links_exact_duplicates_to_first_occurrence(spark):
    links_df = link_exact_duplicates(
        documents(spark, ["a", "b", "a", "a", None, "", "A"])
    )
    assert_rows_equal(links_df, [(2, 0), (3, 0), (5, 4)])


def test_shards_are_written_in_slot_order(spark, tmp_path):
    assignment_df = spark.range(20).selectExpr(
        "id AS doc_id", "int(id % 2) AS shard", "9 - id DIV 2 AS slot"
    )
    write_shards(
        with_conflicting_columns(documents(spark, ["text"] * 20), "slot"),
        assignment_df,
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(19, 0, -2))
