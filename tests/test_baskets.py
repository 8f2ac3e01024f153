import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit

from cartlake.operators import graph
from cartlake.operators.baskets import (
    count_neighbors,
    find_recurring_links,
    find_recurring_pairs,
)
from cartlake.operators.graph import basket_pagerank, connected_components
from cartlake.reports import copurchases
from cartlake.workspace import pin_as_table
from tests import brute_force
from tests.comparing import assert_rows_equal, executed_plan, query
from tests.tables import order, write_tables


@pytest.fixture(scope="module")
def members():
    """Return (basket, item) rows: many small baskets with a hot item, and three overlapping multi-tile baskets."""
    rng = random.Random(0)
    sizes = [620, 600, 600, 40, 40] + [rng.randint(1, 4) for _ in range(400)]
    rows = {
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(1500), size)
    }
    return sorted(rows | {(basket, 7) for basket in range(0, len(sizes), 3)})


def make_basket_frame(spark, rows):
    return pin_as_table(spark.createDataFrame(rows, "basket long, item long"))


def test_recurring_pairs_match_brute_force(spark, members):
    expected = {
        (*pair, count)
        for pair, count in brute_force.count_pairs(members).items()
        if count >= 2
    }
    actual = find_recurring_pairs(make_basket_frame(spark, members)).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


@pytest.mark.parametrize("giants", [0, 2, 8])
def test_neighbor_counts_match_brute_force(spark, members, giants):
    neighbors = Counter(
        item for pair in brute_force.count_pairs(members) for item in pair
    )
    assert_rows_equal(
        count_neighbors(make_basket_frame(spark, members), giants),
        {(item, neighbors[item]) for _, item in members},
    )


def test_recurring_links_are_subset_of_pairs_with_same_components(spark, members):
    pairs = {
        pair for pair, count in brute_force.count_pairs(members).items() if count >= 2
    }
    links = {
        tuple(sorted(row))
        for row in find_recurring_links(make_basket_frame(spark, members)).collect()
        if row.a != row.b
    }
    assert links <= pairs and len(links) < len(pairs) / 10
    components = brute_force.components(links)
    assert all(b in components[a] for a, b in pairs)


def test_counts_include_basket_too_large_to_enumerate_pairs(spark):
    large_basket_df = spark.range(200_000).select(
        lit(0).cast("long").alias("basket"), col("id").alias("item")
    )
    baskets_df = pin_as_table(
        large_basket_df.union(make_basket_frame(spark, [(1, 5), (1, 6), (1, -1)]))
    )
    assert_rows_equal(find_recurring_pairs(baskets_df), [(5, 6, 2)])
    assert_rows_equal(
        count_neighbors(baskets_df).groupBy("neighbor_count").count(),
        [(2, 1), (199_999, 199_998), (200_000, 2)],
    )


def test_counts_neighbors_across_few_large_overlapping_baskets(spark):
    large_baskets_df = spark.range(600_000).selectExpr(
        "id div 200000 AS basket", "id - id div 200000 * 100000 AS item"
    )
    counts_df = (
        count_neighbors(pin_as_table(large_baskets_df))
        .groupBy("neighbor_count")
        .count()
    )
    assert_rows_equal(counts_df, [(199_999, 200_000), (299_999, 200_000)])


def test_counts_neighbors_across_many_large_overlapping_baskets(spark):
    chain_df = spark.range(40 * 20_000).selectExpr(
        "id div 20000 AS basket", "id - id div 20000 * 10000 AS item"
    )
    singletons_df = spark.range(410_000).selectExpr("-1 - id AS basket", "id AS item")
    counts_df = (
        count_neighbors(pin_as_table(chain_df.union(singletons_df)))
        .groupBy("neighbor_count")
        .count()
    )
    assert_rows_equal(counts_df, [(19_999, 20_000), (29_999, 390_000)])


def test_pagerank_raises_on_non_convergence(spark):
    with pytest.raises(ArithmeticError, match="does not converge"):
        basket_pagerank(
            make_basket_frame(spark, [(1, 1), (1, 2)]), damping=float("nan")
        )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(150, 250)),
        (300, 301),
        (301, 300),
    ]
    expected = [
        (node, min(component))
        for node, component in brute_force.components(edges).items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_product_groups_match_components_of_recurring_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    order_products = query(data_dir, "SELECT order_id, product_id FROM baskets")
    components = brute_force.components(
        pair
        for pair, count in brute_force.count_pairs(order_products).items()
        if count >= 2
    )
    groups = {
        product: components.get(product, {product}) for _, product in order_products
    }
    expected = [(product, min(group), len(group)) for product, group in groups.items()]
    assert_rows_equal(copurchases.copurchase_product_groups(spark, data_dir), expected)


@pytest.fixture
def slowly_mixing_tables(tmp_path):
    """Write a star and a path graph, where PageRank oscillates, plus an isolated product and an undelivered order."""
    baskets = [
        *(("hub", f"leaf{n}") for n in range(40)),
        *pairwise("abcdefgh"),
        ("a", "b", "b"),
        ("lone", None),
        "xy",
    ]
    orders = [order(f"o{index}") for index in range(len(baskets) - 1)]
    items = [
        {"order_id": f"o{index}", "order_item_id": position, "product_id": product}
        for index, basket in enumerate(baskets)
        for position, product in enumerate(basket)
    ]
    return write_tables(tmp_path, shop_orders=orders, order_items=items)


@pytest.mark.parametrize(
    "tables", ["slowly_mixing_tables", "awkward_tables", "empty_tables"]
)
def test_product_rank_matches_exact_pagerank_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = brute_force.count_pairs(
        query(data_dir, "SELECT order_id, product_id FROM baskets")
    )
    ranked_rows = copurchases.copurchase_product_rank(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in ranked_rows],
        Counter(product for pair in weights for product in pair).items(),
    )
    assert {row.product_id: row.score for row in ranked_rows} == pytest.approx(
        brute_force.pagerank(weights), rel=1e-3
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_frequent_category_sets_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    order_categories = query(
        data_dir,
        "SELECT order_id, product_category_name FROM baskets JOIN products USING (product_id)",
    )
    baskets = [
        sorted(names)
        for names in brute_force.group_into_sets(
            row for row in order_categories if row[1] is not None
        ).values()
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(len(basket))
        for itemset in combinations(basket, size + 1)
    )
    expected = [
        ("|".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= max(3, len(baskets) / 500)
    ]
    assert_rows_equal(copurchases.frequent_category_sets(spark, data_dir), expected)


def test_pagerank_iteration_does_not_shuffle_membership_table(
    spark, many_tasks, monkeypatch
):
    plans = []

    def capture_plan_and_pin(df):
        plans.extend([executed_plan(df)] * ("response" in df.columns))
        return pin_as_table(df)

    monkeypatch.setattr(graph, "pin_as_table", capture_plan_and_pin)
    monkeypatch.setattr(graph, "_FEW_SPOKES", 1, raising=False)
    basket_pagerank(make_basket_frame(spark, [(1, 1), (1, 2), (2, 2), (2, 3)]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    assert shuffle_inputs and not [
        columns
        for columns in shuffle_inputs
        if "hub#" in columns and "node#" in columns
    ]


def test_pagerank_handles_hot_item_and_large_basket(
    spark, few_rows_are_hot, monkeypatch
):
    monkeypatch.setattr(graph, "_FEW_SPOKES", 1)
    rows = [(0, item) for item in range(1, 31)] + [
        (basket, item) for basket in range(11, 41) for item in (0, basket)
    ]
    expected = brute_force.pagerank(brute_force.count_pairs(rows))
    assert dict(
        basket_pagerank(make_basket_frame(spark, rows)).collect()
    ) == pytest.approx(expected, rel=1e-3)
