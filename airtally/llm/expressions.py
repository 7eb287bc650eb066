"""Column expression helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(column: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a higher-order function, Spark re-evaluates an expression for every reference and element.
    """
    return transform(array(value), lambda x: func(x))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``, empty if ``stop <= start``."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(array())


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for null."""
    return (crc32(doc_id.cast("string")) % folds).eqNullSafe(fold)
