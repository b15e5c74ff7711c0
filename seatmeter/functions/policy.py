"""Business rules for usage segments, cap warnings and overage pricing.

The rules are SQL strings because catalog views have to store them. DataFrame code reuses the same SQL.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from seatmeter.functions.numbers import ratio_sql

BASE_TIER = "PRO"
UPPER_TIER = "PRO_PLUS"


@dataclass(frozen=True)
class Plan:
    """A subscription plan's monthly price per seat in US dollars and its included credits."""

    price: Decimal
    credits: int


@dataclass(frozen=True)
class Policy:
    """Usage thresholds and prices. Thresholds are exclusive: a value must be strictly greater to exceed one.

    Attributes:
        heavy_lines: Number of AI code lines above which usage is ``Heavy``.
        medium_lines: Number of AI code lines above which usage is ``Medium``.
        warning_share: Fraction of the cap above which a row gets a ``Warning``.
        overage_price: US dollars per overage credit.
        base_plan, upper_plan: Price and included credits for the two tiers.
    """

    heavy_lines: int = 500
    medium_lines: int = 50
    warning_share: Decimal = Decimal("0.8")
    overage_price: Decimal = Decimal("0.04")
    base_plan: Plan = Plan(Decimal(4), 120)
    upper_plan: Plan = Plan(Decimal(8), 300)

    def segment_sql(self, line_count: str) -> str:
        """Return SQL that maps a code line count to a usage segment. A null count is ``Light``."""
        medium_or_light = f"if({line_count} > {self.medium_lines}, 'Medium', 'Light')"
        return f"if({line_count} > {self.heavy_lines}, 'Heavy', {medium_or_light})"

    def usage_status_sql(self) -> str:
        """Return SQL that classifies a credit row's usage relative to its cap.

        The ratio uses floating-point division to match the utilization shown beside it, so 0.56 / 0.70 exceeds 0.8.
        """
        near_cap = (
            f"{ratio_sql('credits_used', 'overage_cap')} > {self.warning_share:f}D"
        )
        return f"if(credits_used > overage_cap, 'Over Limit', if({near_cap}, 'Warning', 'Normal'))"

    def overage_cost_sql(self, overage: str) -> str:
        """Return SQL for the exact cost of overage credits in US dollars, as a decimal."""
        return f"({overage}) * {self.overage_price:f}"

    def segment(self, line_count: str) -> Column:
        """Return the usage segment for a column of code line counts."""
        return expr(self.segment_sql(line_count))

    def usage_status(self) -> Column:
        """Classify a credit row as ``Over Limit``, ``Warning`` or ``Normal``."""
        return expr(self.usage_status_sql())

    def overage_cost(self, overage: str) -> Column:
        """Return the unrounded cost of overage credits in US dollars, as a double."""
        return expr(self.overage_cost_sql(overage)).cast("double")


STANDARD_POLICY = Policy()
