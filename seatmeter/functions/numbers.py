"""Sum and ratio expressions. Credits are summed as decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit

from seatmeter.schema import AMOUNT_TOTAL_TYPE

# Total AI code lines per row. Null if either counter is null, so sums skip that row entirely.
AI_CODELINES_SQL = "chat_aicodelines + inline_aicodelines"


def ai_codelines() -> Column:
    """Return the sum of an activity row's chat and inline code lines."""
    return expr(AI_CODELINES_SQL)


def non_negative(counter: Column | str) -> Column:
    """Replace null and negative counter values with 0."""
    return greatest(counter, lit(0))


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def amount_sum(amounts: Column | str) -> Column:
    """Sum credits, keeping the result type fixed across multiple aggregation stages."""
    return F.sum(amounts).cast(AMOUNT_TOTAL_TYPE)


def amount_sum_or_zero(amounts: Column | str) -> Column:
    """Like :func:`amount_sum`, but return 0 for empty or all-null input."""
    return sum_or_zero(amounts).cast(AMOUNT_TOTAL_TYPE)


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a floating-point division that yields null when the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return expr(ratio_sql(numerator, denominator))


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return ratio(part, total) * 100
