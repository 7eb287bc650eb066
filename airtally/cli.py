"""Command-line interface with one subcommand per production job, plus ``report`` for running reports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from airtally.operators.lookups import (
    CATALOG,
    LOOKUPS,
    RATE_PLANS,
    SUBSCRIPTIONS,
    Lookup,
    drop_conflicting_keys,
)
from airtally.operators.mediation import mediate
from airtally.operators.metrics import PREVIEW_ROWS, count_by_type, preview
from airtally.operators.rating import Tariff, filter_eligible_subscribers
from airtally.plans.billing.bills import bill_table, rate_month, write_bills
from airtally.plans.billing.closing import Closing, run_billing_close
from airtally.plans.mediation.feed import mediate_files
from airtally.plans.mediation.messages import publish, quarantine, start_publishing
from airtally.plans.rating.job import LookupFiles, mediate_then_rate, rate_store
from airtally.plans.rating.ledger import RatedLedger
from airtally.plans.rating.tariff_changes import (
    ChangingTariff,
    LookupVersions,
    load_lookup_version,
)
from airtally.plans.store.compaction import TARGET_FILE_BYTES, compact_with_report
from airtally.plans.store.corrections import (
    mediate_date_range,
    merge_corrections,
    rebuild_days,
)
from airtally.plans.store.erasure import get_closed_account_numbers, erase_numbers
from airtally.plans.store.migration import read_typed_store, read_untyped_store
from airtally.plans.subscribers.accounts import (
    read_versions,
    update_accounts,
    update_versions,
)
from airtally.plans.subscribers.loading import (
    accepted,
    load_extracts,
    load_lines,
    filter_rejected_lines,
)
from airtally.reports import get_all_reports, get_reports_by_area
from airtally.session import build_session
from airtally.sources.channels import Channel, open_channel
from airtally.sources.csv_files import read_lines, read_lookup, read_subscriptions
from airtally.sources.folder import find_missing_files
from airtally.sources.store import (
    open_cleaned_store,
    open_existing_store,
    read_cleaned,
    read_raw,
    stream_raw,
    write_cleaned,
)
from airtally.streaming import callbacks, charging, dedup, sessions, windows
from airtally.streaming.lateness import MISSING_ARRIVAL_TIME_MESSAGE
from airtally.streaming.mediation import print_sample, start_mediation
from airtally.streaming.ordering import LateArrivalError
from airtally.streaming.runner import StreamRun, run_until_interrupted

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

_CHANGELOG_TABLES = {
    "balances": charging.balance_table,
    "traffic": windows.traffic_table,
    "bursts": windows.burst_table,
}
_DATED_CSV_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("YYYY-MM-DD", "CSV"),
}
_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "raw": {"help": "Parquet files of raw records"},
    "channel": {"help": "kafka://host:port/topic, or a folder of message files"},
    "store": {"help": "folder of the cleaned store"},
    "table": {"help": "folder of the table to write"},
    "subscriptions": {"help": "subscriptions CSV"},
    "catalog": {"help": "product catalog CSV"},
    "rate_plans": {"help": "rate plans CSV"},
    "extract": {"help": "CSV files of one subscriber extract"},
    "delivery": {"help": "name of this delivery, so that it is posted only once"},
    "old_store": {"help": "folder of the store to take over"},
    "closing": {"help": "name of this closing, so that it is made only once"},
    "bills": {"help": "folder of the bills that have been issued"},
    "kind": {
        "choices": tuple(_CHANGELOG_TABLES),
        "help": "which live job writes the table",
    },
    "name": {"help": "a name from 'airtally reports'"},
    "data_dir": {"help": "dataset folder"},
    "--accounts": {"required": True, "help": "folder of the subscriber table"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder that keeps the job's progress",
    },
    "--cutoff": {
        **_DATE_OPTIONS,
        "help": "drop records dated before this UTC day (default: today)",
    },
    "--delivery-id": {"help": "name of this delivery, so that it is stored only once"},
    "--disposal": {
        "required": True,
        "help": "folder outside the store that receives its old files",
    },
    "--file-date": {
        **_DATE_OPTIONS,
        "required": True,
        "help": "day on which the extract takes effect",
    },
    "--first-day": {**_DATE_OPTIONS, "required": True, "help": "first event day"},
    "--format": {
        "choices": ("parquet", "text"),
        "default": "parquet",
        "help": "of message files",
    },
    "--interval": {
        "default": "1 minute",
        "help": "time between batches (default: %(default)s)",
    },
    "--judged": {"required": True, "help": "new folder for all lines, by verdict"},
    "--last-day": {
        **_DATE_OPTIONS,
        "required": True,
        "help": "last event day, included",
    },
    "--month": {
        **_DATE_OPTIONS,
        "help": "any day of the one month to bill (default: all months)",
    },
    "--multiline": {
        "action": "append",
        "default": [],
        "choices": [lookup.name for lookup in LOOKUPS],
        "help": "a lookup with line breaks in quoted fields, whose files then cannot be split; repeatable",
    },
    "--next-catalog": {
        **_DATED_CSV_OPTIONS,
        "help": "a catalog that takes effect on that day; repeatable",
    },
    "--next-plans": {
        **_DATED_CSV_OPTIONS,
        "help": "rate plans that take effect on that day; repeatable",
    },
    "--once": {"action": "store_true", "help": "work off what has arrived, then end"},
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "--rejects": {"help": "new folder for the lookup keys that were ignored"},
    "--show": {
        "action": "store_true",
        "help": "print up to 20 records of each type from every batch",
    },
    "--starting-offsets": {
        "help": "where a new checkpoint begins in a topic: earliest, latest or Spark's JSON form "
        "(default: earliest for a run that ends, else latest)"
    },
    "--target-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of new files",
    },
    "--typed": {
        "action": "store_true",
        "help": "the old store has today's columns, in another layout",
    },
    "--unidentified": {
        "required": True,
        "help": "table for changes without a record id",
    },
    "--versions": {"required": True, "help": "folder of the subscriber version table"},
}
_LOOKUP_ARGS = ("subscriptions", "catalog", "rate_plans", "--multiline")
_STREAMING_ARGS = ("--checkpoint", "--interval", "--once")
_FILE_STREAM_ARGS = ("raw", "table", *_STREAMING_ARGS, "--cutoff")
_READ_ARGS = ("--format", "--starting-offsets", "--cutoff")
_MESSAGE_STREAM_ARGS = ("channel", "table", *_STREAMING_ARGS, *_READ_ARGS)
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arguments
        return command

    return register


def _get_lookup_files(args: Args) -> LookupFiles:
    return LookupFiles(
        args.subscriptions, args.catalog, args.rate_plans, args.multiline
    )


def _get_stream_config(args: Args) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.once else args.interval)


def _get_source_channel(args: Args) -> Channel:
    """Open the source channel. One-off runs default to ``earliest``, since ``latest`` would read nothing."""
    default_offsets = "earliest" if getattr(args, "once", True) else "latest"
    return open_channel(
        args.channel, args.format, args.starting_offsets or default_offsets
    )


def _read_message_stream(spark: SparkSession, args: Args) -> DataFrame:
    return _get_source_channel(args).read_stream(spark)


def _load_billing_lookups(spark: SparkSession, args: Args) -> tuple[DataFrame, Tariff]:
    subscriptions, catalog, plans = _get_lookup_files(args).read(spark)
    return filter_eligible_subscribers(
        drop_conflicting_keys(subscriptions, SUBSCRIPTIONS)
    ), Tariff.from_tables(catalog, plans)


def _load_price_list(spark: SparkSession, args: Args) -> charging.PriceList:
    return charging.PriceList.fix(
        read_cleaned(spark, args.store), *_load_billing_lookups(spark, args)
    )


def _run_stream(
    start: Callable, stream_df: DataFrame, args: Args, *prices: charging.PriceList
) -> None:
    run_until_interrupted(
        start(
            stream_df, args.table, _get_stream_config(args), *prices, cutoff=args.cutoff
        )
    )


def _show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
        df = df.sparkSession.read.schema(df.schema).parquet(output)
    preview(df).show(PREVIEW_ROWS, truncate=False)


@_command("mediate", "raw", "store", "--cutoff", "--delivery-id")
def _mediate(spark: SparkSession, args: Args) -> None:
    """Clean a file feed and append it to the store."""
    _show(
        count_by_type(
            mediate_files(spark, args.raw, args.store, args.cutoff, args.delivery_id)
        )
    )


@_command("mediate-stream", "channel", "store", *_STREAMING_ARGS, *_READ_ARGS, "--show")
def _mediate_stream(spark: SparkSession, args: Args) -> None:
    """Clean a message stream and write it to the store until interrupted."""
    messages = _read_message_stream(spark, args)
    show = print_sample if args.show else None
    run_until_interrupted(
        start_mediation(
            messages, args.store, _get_stream_config(args), args.cutoff, show=show
        )
    )


@_command("rate", "store", *_LOOKUP_ARGS, "--output", "--rejects")
def _rate(spark: SparkSession, args: Args) -> None:
    """Rate the records in the store and preview the charges."""
    _show(
        rate_store(spark, args.store, _get_lookup_files(args), args.rejects),
        args.output,
    )


@_command(
    "mediate-and-rate",
    *(
        "channel",
        "store",
        *_LOOKUP_ARGS,
        "--checkpoint",
        *_READ_ARGS,
        "--output",
        "--rejects",
    ),
)
def _mediate_and_rate(spark: SparkSession, args: Args) -> None:
    """Clean and store the available messages, then rate the entire store."""
    source = _get_source_channel(args)
    lookup_files = _get_lookup_files(args)
    charges = mediate_then_rate(
        spark,
        source,
        args.store,
        args.checkpoint,
        lookup_files,
        args.cutoff,
        args.rejects,
    )
    _show(charges, args.output)


@_command("bill", "store", *_LOOKUP_ARGS, "table", "--month")
def _bill(spark: SparkSession, args: Args) -> None:
    """Rate the records in the store and write monthly bills."""
    rated_df = rate_month(
        open_existing_store(spark, args.store),
        *_load_billing_lookups(spark, args),
        args.month,
    )
    _show(write_bills(rated_df, args.table, args.month))


@_command(
    "close",
    *(
        "closing",
        "raw",
        "store",
        "catalog",
        "rate_plans",
        "bills",
        "table",
        "--versions",
        "--multiline",
    ),
    *("--first-day", "--last-day", "--next-catalog", "--next-plans"),
)
def _close(spark: SparkSession, args: Args) -> None:
    """Ingest corrections to a billed period and any subsequent usage, then issue invoices and adjustment notes."""

    def load_versions(dated_files: list[list[str]], lookup: Lookup) -> LookupVersions:
        line_dfs = (
            read_lines(spark, path, date.fromisoformat(day))
            for day, path in dated_files
        )
        return {
            day: rows
            for df in line_dfs
            for day, rows in load_lookup_version(df, lookup).items()
        }

    if missing_paths := find_missing_files(spark, [args.bills, args.versions]):
        raise FileNotFoundError(f"There is no table at {missing_paths[0]}")
    store = open_existing_store(spark, args.store)
    paths = ((args.catalog, CATALOG), (args.rate_plans, RATE_PLANS))
    tables = (
        read_lookup(spark, path, lookup, lookup.name in args.multiline)
        for path, lookup in paths
    )
    tariff = ChangingTariff(
        Tariff.from_tables(*tables),
        load_versions(args.next_catalog, CATALOG),
        load_versions(args.next_plans, RATE_PLANS),
    )
    billing_close = Closing(
        args.closing, args.first_day, args.last_day + timedelta(days=1)
    )
    billing_inputs = (
        read_versions(spark, args.versions),
        tariff,
        bill_table(spark, args.bills).read(),
    )
    documents = run_billing_close(
        billing_close, store, read_raw(spark, args.raw), {}, *billing_inputs, args.table
    )
    _show(documents.groupBy("document").sum("balance").toDF("document", "balance"))


@_command("post", "delivery", "raw", "table", *_LOOKUP_ARGS, "--cutoff")
def _post(spark: SparkSession, args: Args) -> None:
    """Clean, rate and post a delivery to a ledger, adjusting earlier charges for imputed volumes."""
    ledger = RatedLedger(spark, args.table)
    ledger.post(
        args.delivery,
        mediate(read_raw(spark, args.raw), args.cutoff),
        *_load_billing_lookups(spark, args),
    )
    _show(ledger.movements(args.delivery))


@_command("publish", "raw", "channel", "--format")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish a table of records as JSON messages."""
    publish(read_raw(spark, args.raw), open_channel(args.channel, args.format))


@_command("publish-stream", "raw", "channel", *_STREAMING_ARGS, "--format")
def _publish_stream(spark: SparkSession, args: Args) -> None:
    """Publish records from incoming files as JSON messages until interrupted."""
    target = open_channel(args.channel, args.format)
    run_until_interrupted(
        start_publishing(stream_raw(spark, args.raw), target, _get_stream_config(args))
    )


@_command("quarantine", "channel", "table", *_READ_ARGS)
def _quarantine(spark: SparkSession, args: Args) -> None:
    """Quarantine each message that mediation rejects exactly once, with its rejection reason."""
    _show(
        quarantine(spark, _get_source_channel(args), args.table, args.cutoff)
        .groupBy("reason")
        .count()
    )


@_command("merge-late", "raw", "store", "--first-day", "--last-day", "--unidentified")
def _merge_late(spark: SparkSession, args: Args) -> None:
    """Upsert late and corrected records for an event date range into the store."""
    changes = mediate_date_range(
        read_raw(spark, args.raw), args.first_day, args.last_day
    )
    actions = merge_corrections(
        open_existing_store(spark, args.store), changes, args.unidentified
    )
    _show(actions.groupBy("merge_action").count())


@_command("rebuild-days", "raw", "store", "--first-day", "--last-day")
def _rebuild_days(spark: SparkSession, args: Args) -> None:
    """Backfill an event date range by rerunning mediation and overwriting those days in the store."""
    store = open_cleaned_store(spark, args.store)
    counts = rebuild_days(
        store, read_raw(spark, args.raw), args.first_day, args.last_day
    )
    _show(counts.where("rebuilt"))


@_command("compact", "store", "--target-mb")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact the store by applying corrections to its data files and merging small files."""
    _show(
        compact_with_report(
            open_existing_store(spark, args.store), args.target_mb << 20
        )
    )


@_command("erase-closed", "store", "subscriptions", "--disposal", "--multiline")
def _erase_closed(spark: SparkSession, args: Args) -> None:
    """Erase the usage records and phone numbers of closed accounts from the store."""
    store = open_existing_store(spark, args.store)
    subscriptions = read_subscriptions(
        spark, args.subscriptions, SUBSCRIPTIONS.name in args.multiline
    )
    erase_numbers(
        store,
        get_closed_account_numbers(drop_conflicting_keys(subscriptions, SUBSCRIPTIONS)),
        args.disposal,
    )
    print(
        f"The store is clean. Its old files, which hold the erased values, are now in {args.disposal}."
    )


@_command("fold", "kind", "table")
def _fold(spark: SparkSession, args: Args) -> None:
    """Compact a streaming job's changelog to one row per key so it can be read as plain Parquet."""
    table = _CHANGELOG_TABLES[args.kind](spark, args.table)
    table.fold()
    _show(table.read())


@_command("import-store", "old_store", "store", "--typed", "--delivery-id")
def _import_store(spark: SparkSession, args: Args) -> None:
    """Append records from a legacy store that uses a different layout or stores measures as strings."""
    read_store = read_typed_store if args.typed else read_untyped_store
    write_cleaned(read_store(spark, args.old_store), args.store, args.delivery_id)
    _show(count_by_type(read_cleaned(spark, args.store)))


@_command("load-tariff", "catalog", "rate_plans", "--file-date", "--judged")
def _load_tariff(spark: SparkSession, args: Args) -> None:
    """Validate proposed tariff files line by line and show the rejected lines."""
    for path, lookup in ((args.catalog, CATALOG), (args.rate_plans, RATE_PLANS)):
        validated_df = load_lines(
            read_lines(spark, path, args.file_date),
            lookup,
            f"{args.judged}/{lookup.name}",
        )
        _show(
            filter_rejected_lines(validated_df).select(
                "file_name", "line_no", "verdict", "line_text"
            )
        )


@_command(
    "load-extract", "extract", "--file-date", "--judged", "--accounts", "--versions"
)
def _load_extract(spark: SparkSession, args: Args) -> None:
    """Validate a subscriber extract and apply the accepted lines to the subscriber tables."""
    validated_df = load_extracts(
        read_lines(spark, args.extract, args.file_date), args.judged
    )
    update_accounts(accepted(validated_df), args.accounts)
    update_versions(accepted(validated_df), args.versions)
    _show(validated_df.groupBy("verdict").count())


@_command("live-dedup", *_MESSAGE_STREAM_ARGS)
def _live_dedup(spark: SparkSession, args: Args) -> None:
    """Clean messages, deduplicate them by record ID and write them to a store."""
    _run_stream(dedup.start_dedup, _read_message_stream(spark, args), args)


@_command("live-callbacks", *_MESSAGE_STREAM_ARGS)
def _live_callbacks(spark: SparkSession, args: Args) -> None:
    """Match calls with their return calls."""
    _run_stream(callbacks.start_returned_calls, _read_message_stream(spark, args), args)


@_command("live-charges", *_MESSAGE_STREAM_ARGS, "store", *_LOOKUP_ARGS)
def _live_charges(spark: SparkSession, args: Args) -> None:
    """Rate messages as they arrive, imputing missing volumes from the store."""
    _run_stream(
        charging.start_rating,
        _read_message_stream(spark, args),
        args,
        _load_price_list(spark, args),
    )


@_command("live-balances", *_MESSAGE_STREAM_ARGS, "store", *_LOOKUP_ARGS)
def _live_balances(spark: SparkSession, args: Args) -> None:
    """Open monthly balances from the store and keep them up to date from messages."""
    prices = _load_price_list(spark, args)
    charging.initialize_balances(read_cleaned(spark, args.store), args.table, prices)
    _run_stream(
        charging.start_balances, _read_message_stream(spark, args), args, prices
    )


@_command("live-alerts", *_MESSAGE_STREAM_ARGS, "store", *_LOOKUP_ARGS)
def _live_alerts(spark: SparkSession, args: Args) -> None:
    """Emit an alert whenever a customer's monthly charges reach a spending threshold."""
    _run_stream(
        charging.start_spend_alerts,
        _read_message_stream(spark, args),
        args,
        _load_price_list(spark, args),
    )


@_command("live-traffic", *_FILE_STREAM_ARGS)
def _live_traffic(spark: SparkSession, args: Args) -> None:
    """Maintain hourly traffic totals per cell."""
    _run_stream(windows.start_cell_traffic, stream_raw(spark, args.raw), args)


@_command("live-bursts", *_FILE_STREAM_ARGS)
def _live_bursts(spark: SparkSession, args: Args) -> None:
    """Flag numbers that place many calls within ten minutes."""
    _run_stream(windows.start_call_bursts, stream_raw(spark, args.raw), args)


@_command("live-sessions", *_FILE_STREAM_ARGS)
def _live_sessions(spark: SparkSession, args: Args) -> None:
    """Group each subscriber's records into activity sessions."""
    _run_stream(sessions.start_activity_sessions, stream_raw(spark, args.raw), args)
    sessions.snapshot_open_sessions(spark, args.table, _get_stream_config(args))


@_command("report", "name", "data_dir", "--output")
def _report(spark: SparkSession, args: Args) -> None:
    """Run a report on a dataset folder."""
    _show(get_all_reports()[args.name](spark, args.data_dir), args.output)


def _list_reports() -> None:
    for area, reports in get_reports_by_area().items():
        print(area)
        for report in reports:
            print(f"  {report.__name__}: {report.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airtally", description="Clean and price mobile usage records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("reports", help="List the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "reports":
        _list_reports()
        return
    if args.command == "report" and args.name not in get_all_reports():
        parser.error(f"there is no report {args.name}; see 'airtally reports'")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(build_session(f"airtally {args.command}"), args)
    except (
        AnalysisException,
        FileNotFoundError,
        LateArrivalError,
        ValueError,
    ) as error:
        parser.exit(1, f"airtally {args.command}: {error}\n")
    except StreamingQueryException as error:
        if MISSING_ARRIVAL_TIME_MESSAGE not in str(error):
            raise
        parser.exit(1, f"airtally {args.command}: {MISSING_ARRIVAL_TIME_MESSAGE}\n")
