"""Helpers for building small test corpora. All text in this module is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)

SYLLABLES = {
    "en": ("th", "er", "ing", "ou", "sh", "ly", "ed", "wh", "an", "re"),
    "fr": ("eau", "é", "oi", "que", "ment", "è", "ier", "ou", "an", "re"),
    "de": ("sch", "ung", "ein", "ü", "keit", "pf", "tz", "er", "an", "ge"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key count fingerprint version first spans matches tokens length piece offset rank serial ids kept "
    "n_words score guess host path rule verdict position part prefix size carried settled sketched end"
).split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text made of pseudo-words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "  Padded  AND   spaced\n\n\nlines \r\n\ttabs  ",
    "ÉCOLE İstanbul ΟΔΟΣ straße ǅ e\u0301 \u212a",
    "no\xa0break\u2003em \x85next\x1cfile \u3000 wide\u200bzero",
    "日本語のテキスト 😀😀 👩\u200d👩\u200d👧 𝒳",
    "nul\x00byte and \ufeff mark",
    "it's we'LL 12345 ½ ... !!! <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "same line\nsame line\n \nsame line\n\nother",
    "la la la la la",
    "12 34 -- ??",
    "x" * 30_000,
    generate_text(1, 40_000),
)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build rows for the documents table, with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering the edge-case texts, nulls, a duplicate row, a duplicate ID and min/max IDs."""
    duplicate_row = (500, generate_text(2), "en", "site0", 1)
    return [
        *make_document_rows(EDGE_CASE_TEXTS),
        (None, None, None, None, None),
        (None, generate_text(3, lang="fr"), "fr", None, None),
        duplicate_row,
        duplicate_row,
        (500, generate_text(4), None, "site1", 2),
        (-(2**63), generate_text(5, lang="de"), "de", "site1", 3),
        (2**63 - 1, generate_text(5, lang="de"), "de", "site2", 3),
    ]


def to_arrow_table(
    rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "with space"]}
    )


def write_dataset(
    data_dir,
    rows: list[tuple],
    name: str = "documents",
    schema: pa.Schema = DOCUMENT_SCHEMA,
) -> str:
    """Write a single-table Parquet dataset with the conflicting columns appended and return its directory."""
    table = to_arrow_table(rows, schema)
    for column in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            column, pa.array(["clash"] * len(rows), pa.string())
        )
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(sample_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    ]


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
