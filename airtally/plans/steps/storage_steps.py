"""Round-trip a dataset's tables through each storage format. The data must come back unchanged."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.metrics import count_by_type
from airtally.scratch import new_scratch_path
from airtally.sources.channels import MessageFolder
from airtally.sources.csv_files import has_line_breaks, read_subscriptions, write_lookup
from airtally.sources.dataset import open_message_archive, read_table
from airtally.sources.store import read_cleaned, write_cleaned
from airtally.streaming.runner import StreamRun, await_termination


def messages_via_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived messages into a ``MessageFolder`` and read them back."""
    sink = MessageFolder(new_scratch_path(spark, "captured-messages"))
    writer = sink.stream_writer(open_message_archive(data_dir).read_stream(spark))
    await_termination(
        StreamRun(new_scratch_path(spark, "checkpoint")).start(spark, writer)
    )
    return sink.read(spark)


def history_via_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a store and read it back, recovering record types from partition paths."""
    path = new_scratch_path(spark, "cleaned")
    write_cleaned(read_table(spark, data_dir, "cdr_history"), path)
    return read_cleaned(spark, path)


def records_per_store_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a store and count the records in each record type partition."""
    return count_by_type(history_via_store(spark, data_dir))


def subscriptions_via_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscriptions to CSV and read them back."""
    path = new_scratch_path(spark, "subscriptions")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    write_lookup(subscriptions, path)
    return read_subscriptions(spark, path, has_line_breaks(subscriptions))
