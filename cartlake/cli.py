"""Command-line interface. Each command is a thin wrapper around the library."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlake.config import Config
from cartlake.jobs import JOBS
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.stacking import count_rows
from cartlake.plans.bronze import Bronze, load_typed_tables
from cartlake.plans.compaction import append_items, items_by_month
from cartlake.plans.erasure import erase_expired_customers
from cartlake.plans.full_run import STAGES, LakeRun, refuse_unfinished
from cartlake.plans.gold import (
    gold_table,
    compute_line_totals,
    release_silver,
    restore_catalog,
)
from cartlake.plans.held_orders import HeldOrders
from cartlake.plans.loading import load_payment_lines, load_translations
from cartlake.plans.silver import ORDER_LINES, SilverRules
from cartlake.quality.fanout import reconcile_layers
from cartlake.quality.inference import infer_column_types
from cartlake.quality.payment_lines import judge_lines, rejected_lines
from cartlake.schemas import SCHEMAS
from cartlake.session import build_session
from cartlake.sources.csv_files import preview_csv, read_csv
from cartlake.sources.parquet_files import write_parquet
from cartlake.sources.storage import join_path
from cartlake.sources.text_files import read_lines
from cartlake.streaming.follow_up import DeliveryReviewMatch, OverdueShipments
from cartlake.streaming.ingest import ItemEnrichment, ItemIngest, PaymentIngest
from cartlake.streaming.job import StreamJob, read_file_stream
from cartlake.streaming.orders import DeliveredOrders, HourlyStatusCounts
from cartlake.workspace import pin

_STREAMS = (
    "payments",
    "raw_items",
    "items",
    "delivered_orders",
    "hourly_status_counts",
    "delivery_reviews",
    "overdue_shipments",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it to `--output`."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "describe":
        print(_format_job_help(JOBS[options.job]))
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.output:
        write_parquet(result, options.output, mode="errorifexists")
    elif result is not None:
        result.show(100, truncate=40)


def _format_job_help(job: Callable) -> str:
    """A job's documentation, followed by the arguments that `--parameters` can set and their defaults."""
    job_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {
        parameter.name: parameter.default
        for parameter in job_params
        if parameter.default is not None
    }
    return inspect.getdoc(job) + (
        f"\n\nParameters: {json.dumps(defaults)}" if defaults else ""
    )


def _load_payments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite the relational payments table with the valid CSV lines and show the rejected ones."""
    lines = read_lines(spark, options.csv)
    sources = options.config.sources
    load_payment_lines(lines, sources.database, sources.payments_table)
    return rejected_lines(judge_lines(lines))


def _load_translations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the records of a translation CSV to the document collection."""
    load_translations(spark, options.csv, options.config.translations)


def _load_lake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the bronze, silver and gold layers, or resume an interrupted run."""
    return _build_lake_run(spark, options).run(options.stages)


def _replay_quarantined(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reprocess quarantined orders whose timestamps parse with --time-format, and show those that remain."""
    _build_lake_run(spark, options).replay()
    return HeldOrders(spark, options.config.lake).read()


def _publish_gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the delivered order lines from silver as the gold table."""
    lake = Lake(options.lake)
    refuse_unfinished(spark, lake, "silver")
    silver_df = spark.read.parquet(options.silver or lake.silver(ORDER_LINES))
    return compute_line_totals(release_silver(silver_df, lake, replace=options.replace))


def _rollback_gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Roll back the gold table to its previous release."""
    return compute_line_totals(gold_table(spark, Lake(options.lake)).roll_back())


def _erase_personal_data(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Erase personal data from every layer for customers whose last purchase was before a cutoff date."""
    return erase_expired_customers(
        spark, options.config.lake, _load_bronze(spark, options.config), options.before
    )


def _append_items(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a CSV batch of order items to silver.items_by_month."""
    append_items(
        read_csv(spark, options.csv, SCHEMAS["order_items"]), Lake(options.lake)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files in silver.items_by_month."""
    return items_by_month(spark, Lake(options.lake)).compact(
        options.target_rows, options.max_rows
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against the lake's published views and tables."""
    restore_catalog(spark, Lake(options.lake))
    return spark.sql(options.statement)


def _load_typed_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the bronze data and translations as the typed tables that the jobs read."""
    tables = load_typed_tables(spark, _load_bronze(spark, options.config), options.data)
    name = "category_translations"
    translations_df = options.config.translations.read(spark, SCHEMAS[name])
    tables[name] = write_parquet(
        translations_df, Marketplace(spark, options.data).path(name)
    )
    return count_rows(tables, "table_name")


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile silver and gold with the typed tables, and fail on any row or amount mismatch."""
    report_df = pin(
        reconcile_layers(Marketplace(spark, options.data), Lake(options.lake))
    )
    unbalanced_df = report_df.where("NOT is_balanced")
    if not unbalanced_df.isEmpty():
        unbalanced_df.show(100)
        raise SystemExit("the lake does not match the tables")
    return report_df


def _infer_types(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Infer the column types of the bronze tables from their string values."""
    return infer_column_types(_load_bronze(spark, options.config).read_as_text(spark))


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show up to 100 records of any CSV file."""
    return preview_csv(spark, options.csv)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a registered job on a directory of typed tables."""
    job = JOBS[options.job]
    parameters = dict(options.parameters)
    if "lake_root" in inspect.signature(job).parameters:
        parameters["lake_root"] = options.lake
    return job(spark, options.data, **parameters)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Process all available input files, or keep streaming at the --every trigger interval."""
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    return job.read()


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    market = Marketplace(spark, options.data)
    lake = Lake(options.lake)
    reader_options = (
        {"maxBytesPerTrigger": options.batch_bytes} if options.batch_bytes else {}
    )

    def read_stream(table: str) -> DataFrame:
        return read_file_stream(
            spark, join_path(options.inbox, table), table, **reader_options
        )

    match options.stream:
        case "payments":
            return PaymentIngest.from_files(
                spark, join_path(options.inbox, "payment_files"), lake, **reader_options
            )
        case "raw_items":
            return ItemIngest(read_stream("order_items"), lake, options.copies_within)
        case "items":
            return ItemEnrichment(
                read_stream("order_items"), market, lake, options.copies_within
            )
        case "delivered_orders":
            return DeliveredOrders(
                read_stream("order_changes"), market.table("shop_orders"), lake
            )
        case "hourly_status_counts":
            return HourlyStatusCounts(
                read_stream("order_changes"), lake, options.copies_within
            )
        case "delivery_reviews":
            return DeliveryReviewMatch(
                read_stream("order_changes"), read_stream("order_reviews"), lake
            )
        case _:
            return OverdueShipments(read_stream("order_changes"), lake)


def _build_lake_run(spark: SparkSession, options: argparse.Namespace) -> LakeRun:
    config = options.config
    on_parse_error = options.unreadable_times
    rules = SilverRules(
        options.keep_ids,
        options.delivery_time,
        on_parse_error != "null",
        options.time_format,
    )
    locations = config.sources, config.translations, config.lake
    return LakeRun(
        spark,
        *locations,
        options.run_id,
        rules,
        quarantine=on_parse_error == "quarantine",
    )


def _load_bronze(spark: SparkSession, config: Config) -> Bronze:
    refuse_unfinished(spark, config.lake, "bronze")
    return Bronze.filled_from(spark, config.sources, config.lake.bronze())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlake", description="Lake jobs for an online marketplace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` knows.")
    describe = subparsers.add_parser(
        "describe", help="Show what a job does and which parameters it takes."
    )
    describe.add_argument("job", choices=JOBS, metavar="job")
    shared_options = {
        "config": {
            "type": Config.read,
            "help": "JSON file that names the lake and its sources",
        },
        "csv": {"help": "a CSV file or a folder of them"},
        "data": {"help": "folder with one <table>.parquet per marketplace table"},
        "lake": {"help": "the lake's root folder"},
    }

    def add_command(
        name: str, action: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in required_options:
            command.add_argument(f"--{option}", required=True, **shared_options[option])
        command.add_argument(
            "--output", help="new folder in which to store the result as Parquet"
        )
        return command

    add_command("load-payments", _load_payments, "config", "csv")
    add_command("load-translations", _load_translations, "config", "csv")
    load_lake = add_command("load-lake", _load_lake, "config")
    load_lake.add_argument(
        "--run-id", required=True, help="name of this load; give it again to resume"
    )
    load_lake.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    load_lake.add_argument(
        "--unreadable-times",
        choices=("null", "fail", "quarantine"),
        default="null",
        help="store them as null, fail the run, or hold their orders back",
    )
    replay = add_command("replay", _replay_quarantined, "config")
    replay.set_defaults(run_id="replay", unreadable_times="quarantine")
    for command in (load_lake, replay):
        command.add_argument(
            "--keep-ids",
            action="store_true",
            help="silver and gold have the four id columns",
        )
        command.add_argument(
            "--delivery-time",
            action="store_true",
            help="they have time_taken_to_deliver",
        )
        command.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="further pattern of the text times",
        )

    release = add_command("release", _publish_gold, "lake")
    release.add_argument("--silver", help="another silver dataset than the lake's own")
    release.add_argument(
        "--replace", action="store_true", help="replace a table that is served already"
    )
    add_command("roll-back", _rollback_gold, "lake")
    add_command("erase", _erase_personal_data, "config").add_argument(
        "--before", required=True, help="first day to retain, as yyyy-MM-dd"
    )
    add_command("append-items", _append_items, "lake", "csv")
    compact = add_command("compact", _compact, "lake")
    compact.add_argument(
        "--target-rows", type=int, default=500_000, help="rows in a merged file"
    )
    compact.add_argument(
        "--max-rows",
        type=int,
        default=1_000_000,
        help="rows above which a file is split",
    )
    add_command("sql", _run_sql, "lake").add_argument("statement")
    add_command("typed-tables", _load_typed_tables, "config", "data")
    add_command("reconcile", _reconcile, "data", "lake")
    add_command("infer-types", _infer_types, "config")
    add_command("preview", _preview, "csv")

    run = add_command("run", _run_job, "data")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--lake", help="lake root for the tables that the job stores")
    run.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the job's further arguments as a JSON object",
    )

    stream = add_command("stream", _run_stream, "data", "lake")
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument("--every", help="interval such as '1 minute'")
    stream.add_argument(
        "--batch-bytes",
        help="work through a backlog in batches of about this many bytes",
    )
    stream.add_argument(
        "--copies-within",
        help="interval such as '7 days', after which rows are no longer repeated",
    )
    return parser
