"""The raw file feed and the store of cleaned records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from airtally.functions.utc import utc_date
from airtally.operators.skew import join_lookup
from airtally.schemas import CLEANED_SCHEMA, DATE, INT, RAW_SCHEMA, build_schema
from airtally.sources.table import ParquetTable

STORED_SCHEMA = build_schema(CLEANED_SCHEMA, revision=INT, event_date=DATE)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded but uncleaned records from Parquet files."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def stream_raw(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw records as Parquet files arrive in a directory."""
    return spark.readStream.schema(RAW_SCHEMA).parquet(path)


class CleanedStore(ParquetTable):
    """A table of cleaned records, partitioned by record type and then by UTC event date.

    Corrections match on record ID alone, so even a few would touch every file. Instead, they are appended
    to a small corrections table inside the store and merged on ``read``. Other Parquet readers see them
    only after compaction merges them into the base files. Each row records the corrections table's
    ``revision`` at write time, so a correction replaces only rows written before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_SCHEMA, ["record_type", "event_date"])
        self.corrections = ParquetTable(
            spark, f"{self.folder.path}/_late/records", STORED_SCHEMA, ["record_type"]
        )

    def read(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read records with corrections applied, pruning partitions to an inclusive ``date_range`` if set."""
        df = super().read()
        if self._has_corrections():
            df = self._corrected(df)
        return (
            df.where(col("event_date").between(*date_range)) if date_range else df
        ).select(CLEANED_SCHEMA.names)

    def correct(self, records: DataFrame, change_id: str | None = None) -> None:
        """Upsert ``records``, replacing all stored records with the same IDs. Input IDs must be unique."""
        self.recover()
        versioned_records = records.withColumn(
            "revision", lit(self.corrections.change_count() + 1)
        )
        self.corrections.append(self._conform(versioned_records), change_id)

    def fold_corrections(self) -> None:
        """Rewrite the files that contain superseded records, then clear the corrections table.

        Between the two steps a correction supersedes its merged copy, so a crash does not affect readers.
        """
        self.corrections.recover()
        if self._has_corrections():
            self.rewrite(
                lambda df: self._judged(df).where("superseded"), self._corrected
            )
            self.corrections.rewrite(lambda df: df, lambda df: df.limit(0))

    def _has_corrections(self) -> bool:
        return self.corrections.folder.exists() and bool(
            self.corrections.read().inputFiles()
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        revisions = self.corrections.read().select("record_id", "revision")
        latest_revisions = revisions.groupBy("record_id").agg(
            F.max("revision").alias("corrected_in")
        )
        is_superseded = zeroifnull("revision") < zeroifnull("corrected_in")
        return join_lookup(df, latest_revisions, ["record_id"], "left").withColumn(
            "superseded", is_superseded
        )

    def _corrected(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*STORED_SCHEMA.names), "revision").alias("last")
        latest_corrections = (
            self.corrections.read()
            .groupBy("record_id")
            .agg(latest_row)
            .select("last.*")
        )
        unchanged_records = (
            self._judged(df).where(~col("superseded")).select(STORED_SCHEMA.names)
        )
        return unchanged_records.union(
            latest_corrections.withColumn("revision", lit(0))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if "revision" not in df.columns:
            df = df.withColumn("revision", lit(self.corrections.change_count()))
        return super()._conform(df.withColumn("event_date", utc_date()))


def open_cleaned_store(spark: SparkSession, path: str) -> CleanedStore:
    """Open the store at ``path``. It is created on first write."""
    return CleanedStore(spark, path)


def open_existing_store(spark: SparkSession, path: str) -> CleanedStore:
    """Open the store at ``path``. Raise if it is missing, so a mistyped path is not read as empty."""
    store = open_cleaned_store(spark, path)
    if not store.folder.exists():
        raise FileNotFoundError(f"There is no cleaned store at {path}")
    return store


def write_cleaned(
    records: DataFrame, path: str, delivery_id: str | None = None
) -> None:
    """Append cleaned records to the store. Idempotent per ``delivery_id``, if one is given."""
    open_cleaned_store(records.sparkSession, path).append(records, delivery_id)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from an existing store."""
    return open_existing_store(spark, path).read()
