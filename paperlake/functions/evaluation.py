"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression for use as a top-level column that downstream filters won't recompute.

    The optimizer inlines a regular column's expression into every predicate it pushes down. It
    can't push those predicates past a generator, and this one emits exactly one row per input row.
    """
    return explode(array(expr))
