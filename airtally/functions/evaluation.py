"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters and projections reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    A generator blocks this predicate pushdown, even if it yields only a single row.
    """
    return explode(array(expr))
