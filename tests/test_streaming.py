"""Streaming job tests. Each micro-batch uses a new job instance, so the tests also cover restarts from a checkpoint."""

import uuid

import pytest

from cartlake import cli
from cartlake.marketplace import Marketplace
from cartlake.session import settings
from cartlake.sources.batch_table import BatchTable
from cartlake.streaming.follow_up import DeliveryReviewMatch, OverdueShipments
from cartlake.streaming.ingest import ItemEnrichment, PaymentIngest
from cartlake.streaming.job import read_file_stream
from cartlake.streaming.orders import DeliveredOrders, HourlyStatusCounts
from tests.comparing import assert_rows_equal
from tests.measuring import measure_bytes_read, get_file_mtimes, measure_stored_bytes
from tests.tables import (
    PAYMENT_HEADER,
    make_change,
    make_frame,
    on_day,
    order,
    write_table,
    write_tables,
)


class Inbox:
    """File stream source for tests, with one input directory per table."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def stream(self, table):
        (self.folder / table).mkdir(parents=True, exist_ok=True)
        return read_file_stream(self.spark, str(self.folder / table), table)

    def deliver(self, table, *rows):
        write_table(self.folder / table / f"{uuid.uuid4().hex}.parquet", table, rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that crashes a job after its first table write, so Spark replays the batch on restart."""

    def run_until_crash(job):
        original_write = BatchTable.write

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise InterruptedError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(BatchTable, "write", write_and_crash)
            job.catch_up()

    return run_until_crash


def run_and_read(job):
    job.catch_up()
    return job.read()


def test_payment_ingest_is_exactly_once_after_crash_between_table_writes(
    spark, tmp_path, lake, crash_once
):
    def make_job():
        return PaymentIngest.from_files(spark, str(input_dir), lake)

    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{PAYMENT_HEADER}\no1,1,card,1,5.00\no1,1,card,1,5.00\n"
    )
    assert_rows_equal(
        run_and_read(make_job()).select("line_number", "order_id"),
        [(2, "o1"), (3, "o1")],
    )
    (input_dir / "b.csv").write_text("o2,1,card,1,7.00\no3,1,card\n")
    crash_once(make_job())
    assert_rows_equal(
        run_and_read(make_job()).select("line_number", "order_id"),
        [(2, "o1"), (3, "o1"), (1, "o2")],
    )
    assert_rows_equal(
        make_job().quarantine().select("line_number", "reason"),
        [(1, "header"), (2, "shape")],
    )


def test_item_enrichment_deduplicates_across_batches(
    spark, tmp_path, inbox, lake, crash_once
):
    translations = [
        {
            "_id": name,
            "product_category_name": "toys",
            "product_category_name_english": name,
        }
        for name in "ab"
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        shop_orders=[order("o1")] * 2,
        shop_products=[{"product_id": "p", "product_category_name": "toys"}] * 2,
        category_translations=translations,
    )

    def make_job():
        return ItemEnrichment(
            inbox.stream("order_items"), Marketplace(spark, data_dir), lake
        )

    matched = {"order_id": "o1", "order_item_id": 1, "product_id": "p"}
    unmatched = {"order_id": "o2", "order_item_id": 1}
    assert make_job().read().collect() == []
    inbox.deliver("order_items", matched, matched)
    crash_once(make_job())
    inbox.deliver("order_items", matched, unmatched)
    enriched_df = run_and_read(make_job()).select(
        "order_id", "order_status", "product_category_name_english"
    )
    assert_rows_equal(enriched_df, [("o1", "delivered", "b"), ("o2", None, None)])
    assert_rows_equal(
        spark.read.parquet(lake.silver("enriched_items")).select("order_id"),
        [("o1",), ("o2",)],
    )


def test_small_batch_reuses_materialized_lookup_without_full_scan(
    spark, tmp_path, inbox, lake
):
    ids = [uuid.uuid4().hex for _ in range(150_000)]
    market = Marketplace(
        spark, write_tables(tmp_path / "tables", shop_orders=list(map(order, ids)))
    )

    def process_batch(order_ids):
        inbox.deliver(
            "order_items",
            *({"order_id": order_id, "order_item_id": 1} for order_id in order_ids),
        )
        ItemEnrichment(inbox.stream("order_items"), market, lake).catch_up()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        process_batch(ids[:100])
        mtimes_before = get_file_mtimes(lake.silver("lookups"))
        assert (
            measure_bytes_read(spark, lambda: process_batch(ids[-2:]))
            < measure_stored_bytes(lake.silver("lookups")) / 5
        )
    assert get_file_mtimes(lake.silver("lookups")) == mtimes_before
    assert_rows_equal(
        spark.table("silver.enriched_items").groupBy("order_status").count(),
        [("delivered", 102)],
    )


def test_delivered_orders_applies_upserts_and_deletes_and_ignores_stale_changes(
    spark, inbox, lake, crash_once
):
    orders_df = make_frame(
        spark,
        "shop_orders",
        [
            order(order_id)
            for order_id in ("kept", "kept", "returned", "deleted", "blanked")
        ],
    )

    def make_job():
        return DeliveredOrders(inbox.stream("order_changes"), orders_df, lake)

    timestamps = {
        "order_purchase_timestamp": "2024-01-01T23:59:00.7",
        "order_delivered_customer_date": "2024-01-02",
    }
    removals = [
        make_change(1, "returned", 5, "returned"),
        make_change(2, "deleted", 5, None, "delete"),
        make_change(3, "blanked", 5, None),
    ]
    inbox.deliver("order_changes", *removals)
    assert_rows_equal(run_and_read(make_job()).select("order_id"), [("kept",)])
    stale_changes = [
        make_change(4, "returned", 4, "delivered"),
        make_change(5, "deleted", 4, "delivered"),
    ]
    inbox.deliver(
        "order_changes",
        *stale_changes,
        make_change(6, "new", 1, "delivered", **timestamps),
    )
    crash_once(make_job())
    assert_rows_equal(
        run_and_read(make_job()).drop("customer_id"),
        [
            ("kept", "2024-01-01 00:00:00", None, None),
            ("new", "2024-01-01 23:59:00", "2024-01-02 00:00:00", 1),
        ],
    )


def test_hourly_counts_include_late_changes_without_double_counting(
    inbox, lake, crash_once
):
    def make_job():
        return HourlyStatusCounts(inbox.stream("order_changes"), lake)

    duplicate = make_change(1, "o1", 0.01, None, "insert")
    inbox.deliver(
        "order_changes",
        duplicate,
        duplicate,
        make_change(2, "o2", 0.02, "shipped"),
        make_change(3, "o3", 300, "shipped"),
    )
    make_job().catch_up()
    inbox.deliver(
        "order_changes", duplicate, make_change(4, "o4", 0.03, None, "delete")
    )
    crash_once(make_job())
    assert_rows_equal(
        run_and_read(make_job()),
        [
            (on_day(0), None, 2, 1, on_day(0.03)),
            (on_day(0), "shipped", 1, 0, on_day(0.02)),
            (on_day(300), "shipped", 1, 0, on_day(300)),
        ],
    )


@pytest.mark.parametrize(
    ("copies_within", "counted"), [("1 day", 1), ("1 millisecond", 2)]
)
def test_deduplication_state_expires_only_after_configured_interval(
    inbox, lake, copies_within, counted
):
    duplicate = make_change(1, "o1", 0, "created")
    for batch in (
        [duplicate, duplicate],
        [make_change(2, "o2", 1, "shipped")],
        [duplicate],
    ):
        inbox.deliver("order_changes", *batch)
        counts_df = run_and_read(
            HourlyStatusCounts(inbox.stream("order_changes"), lake, copies_within)
        )
    assert_rows_equal(
        counts_df.select("order_status", "change_count"),
        [("created", counted), ("shipped", 1)],
    )


def test_deliveries_and_reviews_match_regardless_of_arrival_order(
    inbox, lake, crash_once
):
    def make_job():
        return DeliveryReviewMatch(
            inbox.stream("order_changes"), inbox.stream("order_reviews"), lake
        )

    def make_review(review_id, order_id, day):
        return {
            "review_id": review_id,
            "order_id": order_id,
            "review_answer_timestamp": on_day(day),
        }

    inbox.deliver(
        "order_changes",
        make_change(1, "o1", 10, "delivered"),
        make_change(3, "o3", 400, "delivered"),
    )
    inbox.deliver("order_reviews", make_review("first", "o2", 10))
    assert_rows_equal(
        run_and_read(make_job()).select("change_id", "review_id"),
        [(1, None), (3, None)],
    )

    review_days = {"in time": 17, "late": 17.001, "early": 9.999}
    inbox.deliver(
        "order_reviews",
        *(make_review(review_id, "o1", day) for review_id, day in review_days.items()),
    )
    crash_once(make_job())
    inbox.deliver(
        "order_changes",
        make_change(2, "o2", 10, "delivered"),
        make_change(4, "o2", 10, "delivered", "delete"),
    )
    inbox.deliver("order_reviews", make_review("first", "o2", 10))
    assert_rows_equal(
        run_and_read(make_job()).select("change_id", "review_id"),
        [(1, "in time"), (2, "first"), (3, None)],
    )


def test_overdue_alerts_are_raised_updated_and_retracted(inbox, lake, crash_once):
    def make_job():
        return OverdueShipments(inbox.stream("order_changes"), lake)

    shipped = [
        make_change(i, order_id, 10, "shipped")
        for i, order_id in enumerate(["lost", "found", "slow"])
    ]
    inbox.deliver("order_changes", *shipped, make_change(3, "slow", 24, "delivered"))
    assert run_and_read(make_job()).collect() == []

    inbox.deliver("order_changes", make_change(4, "other", 24.001, "created"))
    assert_rows_equal(
        run_and_read(make_job()),
        [(order_id, on_day(10), on_day(24), None) for order_id in ("lost", "found")],
    )

    inbox.deliver(
        "order_changes",
        make_change(5, "found", 12, None, "delete"),
        make_change(6, "slow", 2, "shipped"),
    )
    crash_once(make_job())
    assert_rows_equal(
        run_and_read(make_job()),
        [
            ("lost", on_day(10), on_day(24), None),
            ("slow", on_day(2), on_day(16), on_day(24)),
        ],
    )


def test_small_batch_updates_alerts_without_scanning_full_history(spark, inbox, lake):
    def process_batch(*changes):
        inbox.deliver("order_changes", *changes)
        return run_and_read(OverdueShipments(inbox.stream("order_changes"), lake))

    ids = [uuid.uuid4().hex for _ in range(50_000)]
    history = (
        make_change(0, order_id, day, status)
        for order_id in ids
        for day, status in ((20, "shipped"), (25, "delivered"))
    )
    process_batch(
        *history,
        make_change(1, "again", 30, "returned"),
        make_change(2, "other", 300, "created"),
    )
    process_batch(
        make_change(3, "again", 301, "shipped"),
        make_change(4, "waiting", 302, "shipped"),
    )
    new_changes = make_change(5, "again", 320, "delivered"), make_change(
        6, ids[0], 1, "shipped"
    )
    assert (
        measure_bytes_read(spark, lambda: process_batch(*new_changes))
        < measure_stored_bytes(lake.silver(), lake.gold()) / 10
    )
    alerts_df = spark.table("gold.overdue_shipments").select("order_id", "settled_at")
    assert_rows_equal(
        alerts_df, [("again", on_day(320)), ("waiting", None), (ids[0], on_day(25))]
    )


def test_stream_raises_when_output_exists_without_checkpoint(spark, inbox, lake):
    BatchTable(spark, lake.gold("hourly_status_counts")).write(0, spark.range(1))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        HourlyStatusCounts(inbox.stream("order_changes"), lake)


def test_started_stream_processes_new_files(inbox, lake):
    job = HourlyStatusCounts(inbox.stream("order_changes"), lake)
    inbox.deliver("order_changes", make_change(1, "o1", 0, "created"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and job.read().count() == 1
    finally:
        query.stop()


def test_stream_runs_from_cli(spark, inbox, lake, empty_tables, capsys):
    inbox.deliver(
        "order_changes",
        make_change(1, "stuck", 0, "shipped"),
        make_change(2, "other", 30, "created"),
    )
    cli.main(
        [
            "stream",
            "overdue_shipments",
            "--inbox",
            str(inbox.folder),
            "--lake",
            lake.root,
            "--data",
            empty_tables,
        ]
    )
    assert "stuck" in capsys.readouterr().out
    spark.sql("DROP VIEW gold.overdue_shipments")
    cli.main(
        [
            "sql",
            "SELECT upper(order_id) FROM gold.overdue_shipments",
            "--lake",
            lake.root,
        ]
    )
    assert "STUCK" in capsys.readouterr().out


def test_batch_bytes_limit_splits_backlog_into_micro_batches(
    spark, inbox, lake, empty_tables
):
    for change_id in range(3):
        inbox.deliver("order_changes", make_change(change_id, "o1", 0, "created"))
    path_args = [
        "--inbox",
        str(inbox.folder),
        "--lake",
        lake.root,
        "--data",
        empty_tables,
    ]
    cli.main(["stream", "hourly_status_counts", *path_args, "--batch-bytes", "1"])
    counts_table = BatchTable(
        spark, lake.gold("hourly_status_counts"), ["window_start", "order_status"]
    )
    assert counts_table.last_batch() == 2
    assert_rows_equal(counts_table.read().select("change_count"), [(3,)])
