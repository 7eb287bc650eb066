"""Record counts and previews for job monitoring."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from airtally.operators.groups import prefilter_smallest_n, top_n_per_group
from airtally.operators.mediation import is_accepted

PREVIEW_ROWS = 20


def count_accepted(raw: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return a single-row count of the ``records`` that have a type and are dated ``cutoff`` or later."""
    return raw.where(is_accepted(cutoff)).agg(count("*").alias("records"))


def count_by_type(records: DataFrame) -> DataFrame:
    """Count ``records`` by record type."""
    return records.groupBy("record_type").agg(count("*").alias("records"))


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows, sorted by all columns so the result is independent of file layout."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(limit)


def preview_by_type(records: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows per type with a ``row_no``, sorted by record ID, then all columns."""
    order_by = [asc_nulls_last(name) for name in ("record_id", *records.columns)]
    candidates = prefilter_smallest_n(records, ["record_type"], col("record_id"), limit)
    top_rows = top_n_per_group(candidates, ["record_type"], order_by, limit, "row_no")
    return top_rows.select("row_no", *records.columns)
