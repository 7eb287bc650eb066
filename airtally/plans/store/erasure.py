"""Erase phone numbers from the cleaned store without affecting other customers' charges."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

from airtally.config import UNKNOWN
from airtally.functions.records import counterparty, originator
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import read_known_subscribers
from airtally.scratch import materialize, new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.folder import Folder
from airtally.sources.store import CleanedStore, open_cleaned_store

CLOSED = "closed"
PARTY_FIELDS = ("caller_id", "callee_id", "sender_id", "receiver_id", "user_id")


def get_closed_account_numbers(subscribers: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each closed account."""
    is_closed = (F.col("status") == CLOSED) & (F.col("customer_id") != UNKNOWN)
    return subscribers.where(is_closed).select("customer_id")


def redact_numbers(records: DataFrame, phone_numbers: DataFrame) -> DataFrame:
    """Drop records originated by ``phone_numbers`` and mask their other occurrences with ``UNKNOWN``.

    ``phone_numbers`` must be distinct. Nearly all records have only an originator and a counterparty,
    and need two lookup joins. Only records with an extra number in a field of another record type
    are joined on every party field.
    """

    def join_erased_numbers(
        df: DataFrame, source: DataFrame, party: Column, how: str
    ) -> DataFrame:
        keyed, profile = (frame.withColumn("_party", party) for frame in (df, source))
        erased_numbers = phone_numbers.toDF("_party").withColumn(
            "_erased", F.col("_party")
        )
        return join_lookup(keyed, erased_numbers, ["_party"], how, profile=profile)

    def redact_parties(source: DataFrame, parties: list[Column]) -> DataFrame:
        df = join_erased_numbers(source, source, originator(), "anti")
        matched_number = F.col("_erased")
        masked_columns = {
            name: when(F.col(name) == matched_number, UNKNOWN).otherwise(F.col(name))
            for name in PARTY_FIELDS
        }
        for party in parties:
            df = (
                join_erased_numbers(df, source, party, "left")
                .withColumns(masked_columns)
                .select(records.columns)
            )
        return df

    party_columns = [F.col(name) for name in PARTY_FIELDS]
    extra_party_checks = (
        col.isNotNull()
        & ~col.eqNullSafe(originator())
        & ~col.eqNullSafe(counterparty())
        for col in party_columns
    )
    has_extra_party = reduce(or_, extra_party_checks)
    standard_records = redact_parties(records.where(~has_extra_party), [counterparty()])
    return standard_records.union(
        redact_parties(records.where(has_extra_party), party_columns)
    )


def erase_numbers(
    store: CleanedStore, phone_numbers: DataFrame, disposal_path: str
) -> None:
    """Rewrite the files in ``store`` that contain any of ``phone_numbers``, a single-column DataFrame.

    All obsolete files, including those replaced or orphaned by earlier jobs, are then moved to
    ``disposal_path``, a directory outside the store on the same file system. Nothing is deleted: the
    erasure is final only once an operator deletes that directory. If interrupted, rerun the job to
    complete it.
    """
    disposal_folder = Folder(store.spark, disposal_path)
    if store.folder.holds(disposal_folder):
        raise ValueError(f"The disposal folder must lie outside {store.folder.path}")
    phone_numbers = materialize(
        phone_numbers.toDF("number").dropna().distinct(), "erased-numbers"
    )

    def find_matches(df: DataFrame) -> DataFrame:
        parties = df.select(
            "_file", explode(array(*PARTY_FIELDS)).alias("number")
        ).dropna()
        return join_lookup(parties, phone_numbers, ["number"], "semi")

    store.fold_corrections()
    store.rewrite(find_matches, lambda df: redact_numbers(df, phone_numbers))
    for table in (store, store.corrections):
        table.hand_over_old_files(disposal_folder)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a scratch store, erase closed accounts, and return the result."""
    store = open_cleaned_store(spark, new_scratch_path(spark, "cleaned"))
    store.append(read_table(spark, data_dir, "cdr_history"))
    erase_numbers(
        store,
        get_closed_account_numbers(read_known_subscribers(spark, data_dir)),
        new_scratch_path(spark, "disposal"),
    )
    return store.read()
