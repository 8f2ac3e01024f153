from datetime import timedelta

from cartlake.reports.sellers import seller_rating_at_purchase
from tests.comparing import assert_rows_equal
from tests.tables import on_day, order, write_tables

TICK = timedelta(microseconds=1)


def make_item(order_id, item_id, seller_id):
    return {"order_id": order_id, "order_item_id": item_id, "seller_id": seller_id}


def make_review(order_id, score, answered_at):
    return {
        "review_id": "r",
        "order_id": order_id,
        "review_score": score,
        "review_answer_timestamp": answered_at,
    }


def test_rating_uses_reviews_strictly_before_purchase_with_90_day_lookback(
    spark, tmp_path
):
    reviews = [
        (1, on_day(10) - TICK),
        (2, on_day(10)),
        (3, on_day(100) - TICK),
        (4, on_day(100)),
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[order("bought", str(on_day(100)))],
        order_items=[
            make_item(order_id, i, "s")
            for order_id in ("bought", "1", "2", "3", "4")
            for i in (1, 2)
        ],
        order_reviews=[
            make_review(str(score), score, answered_at)
            for score, answered_at in reviews
        ],
    )
    assert_rows_equal(
        seller_rating_at_purchase(spark, data_dir), [("bought", "s", 3, 2.0, 2, 2.5)]
    )


def test_rating_includes_order_with_extreme_seller_review_fanout(spark, tmp_path):
    count = 50_000
    data_dir = write_tables(
        tmp_path,
        shop_orders=[order("bought", str(on_day(1)))],
        order_items=[
            make_item("bought", 1, "s7"),
            *(make_item("bulk", i, f"s{i}") for i in range(count)),
        ],
        order_reviews=[
            make_review("bulk", 4, on_day(0) + i * TICK) for i in range(count)
        ],
    )
    assert_rows_equal(
        seller_rating_at_purchase(spark, data_dir),
        [("bought", "s7", count, 4.0, count, 4.0)],
    )
