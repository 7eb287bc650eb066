"""Best-fit packing of documents into training sequences, chunking only those longer than one sequence."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline_outer,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from airtally.llm.best_fit import Placement, best_fit_decreasing
from airtally.llm.expressions import bind, clean_text
from airtally.llm.tokenizing import (
    ID_BYTES,
    library_encoder,
    packed_ids,
    read_tokenizer_json,
)
from airtally.llm.workers import map_slices, cache_per_worker
from airtally.operators.skew import get_shuffle_partitions
from airtally.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and binary ``token_ids``. Only a document's first chunk may be shorter than ``capacity``.
    Null or empty text yields one chunk containing only ``eod_id``. Duplicate rows and rows with null
    ids are chunked like any other.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_tokenizer_json(tokenizer_file), library_encoder
    )
    eod_bytes = packed_ids([eod_id])

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids + eod_bytes for ids in map(get_encoder(), texts.to_pylist())],
            pa.binary(),
        )

    encoded = docs.select(
        "doc_id", map_slices(clean_text(), tokenize, "binary").alias("ids")
    )
    n_tokens = (length("ids") / ID_BYTES).cast("int")
    stops = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def split_into_chunks(ids: Column) -> Column:
        def build_chunk(stop: Column, index: Column) -> Column:
            start = greatest(stop - capacity, lit(0))
            return struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (stop - start).cast("long").alias("length"),
                substring(ids, ID_BYTES * start + 1, ID_BYTES * (stop - start)).alias(
                    "token_ids"
                ),
            )

        return transform(stops, build_chunk)

    # Every document has a chunk. inline_outer avoids an inferred non-empty filter that would tokenize twice.
    return encoded.select("doc_id", inline_outer(bind(col("ids"), split_into_chunks)))


def _rank_within_length(salted: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the salt bucket's offset plus the row's position within it."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = bucket_counts.select("length", "salt", bucket_offset.alias("earlier"))
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", "serial"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    # The window requires this shuffle anyway, so a broadcast join would not help.
    return salted.join(offsets.hint("shuffle_hash"), ["length", "salt"]).withColumn(
        "rank", rank
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using global best-fit decreasing bin packing.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Equal-length chunks are
    salted and ordered by a hash of the id to mitigate skew. Sequence ids are not consecutive. Only the
    length histogram is collected to the driver, and full-length chunks are not shuffled.
    """
    spark = chunks.sparkSession
    row = struct("*").dropFields("sequence_id", "offset").alias("row")
    indexed = chunks.select(
        row, "length", monotonically_increasing_id().alias("serial")
    )
    id_hash = xxhash64("row.doc_id", when(isnull("row.doc_id"), col("serial")))
    salted = materialize(
        indexed.withColumn("salt", pmod(id_hash, get_shuffle_partitions(spark))),
        "pieces",
    )
    bucket_counts = materialize(
        salted.groupBy("length", "salt").count(), "piece-counts"
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(bucket_counts.groupBy(valid_length).sum("count").collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    length_counts.pop(capacity, None)
    placements, n_bins = best_fit_decreasing(length_counts, capacity)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = spark.createDataFrame(
        pa.Table.from_pylist([p._asdict() for p in placements], schema)
    )

    is_full = col("length") == capacity
    relative_rank = col("rank") - col("first_rank")
    packed = (
        _rank_within_length(salted.where(~is_full), bucket_counts)
        .join(broadcast(plan), "length")
        .where((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_bin") + call_function("div", relative_rank, col("per_bin"))
            ).alias("sequence_id"),
            (col("filled") + relative_rank % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )
    return packed.union(
        salted.where(is_full).select("row.*", col("serial") + n_bins, lit(0))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    columns = {
        "token_ids": token_ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return sequences.withColumns(columns).drop("pieces")
