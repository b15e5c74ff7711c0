"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of recomputing it.

    Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))
