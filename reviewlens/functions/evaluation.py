"""Helpers to prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row, however many downstream expressions reference it.

    The optimizer inlines a plain column's expression into every filter that references it, which
    would parse the same JSON body several times. A generator acts as an optimization barrier.
    """
    return explode(array(value))
