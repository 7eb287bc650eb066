"""Preview the records in the cleaned store."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.metrics import preview_by_type
from airtally.sources.dataset import read_table


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the first 20 stored records of each type, by record id."""
    return preview_by_type(read_table(spark, data_dir, "cdr_history"))
