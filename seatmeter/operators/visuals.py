"""Dashboard visuals as aggregations: KPIs, line charts, bar charts and tables.

Every measure can be computed from subtotals. This lets a visual pre-aggregate by user ID before joining
usernames, and lets multiple visuals share a single scan of their report.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    grouping,
    when,
)
from pyspark.sql.types import StructType

from seatmeter.functions.dates import report_day
from seatmeter.functions.numbers import ratio
from seatmeter.operators.datasets import Dataset
from seatmeter.storage.scratch import materialize


class VisualType(StrEnum):
    """How a visual is rendered."""

    KPI = auto()
    LINE = auto()
    BAR = auto()
    TABLE = auto()


class Aggregation(StrEnum):
    """The aggregate function that a measure applies to its column. All of them ignore nulls."""

    SUM = auto()
    MEAN = auto()
    MAX = auto()
    DISTINCT = auto()


MAX_GROUPS = 3
_GROUP_COUNTS = {
    VisualType.KPI: {0},
    VisualType.LINE: {1},
    VisualType.BAR: {1},
    VisualType.TABLE: set(range(1, MAX_GROUPS + 1)),
}
_SUBTOTAL_FUNCTIONS = {
    Aggregation.SUM: ("sum",),
    Aggregation.MEAN: ("sum", "count"),
    Aggregation.MAX: ("max",),
    Aggregation.DISTINCT: (),
}


@dataclass(frozen=True)
class Measure:
    """An aggregation of a dataset's ``column``, aliased as ``name``."""

    name: str
    column: str
    statistic: Aggregation = Aggregation.SUM

    def from_subtotals(self, schema: StructType) -> Column:
        """Return the aggregate that computes this measure from subtotals with the given schema."""
        sum_column = f"sum_{self.column}"
        match self.statistic:
            case Aggregation.SUM:
                agg_expr = F.sum(sum_column).cast(schema[sum_column].dataType)
            case Aggregation.MEAN:
                agg_expr = ratio(f"sum({sum_column})", f"sum(count_{self.column})")
            case Aggregation.MAX:
                agg_expr = F.max(f"max_{self.column}")
            case Aggregation.DISTINCT:
                agg_expr = count_distinct(self.column)
        return agg_expr.alias(self.name)


@dataclass(frozen=True, kw_only=True)
class Visual:
    """A set of measures over a dataset, grouped by ``groups``.

    If ``top`` is set, the result is limited to that many groups, ranked by the first measure in descending order.
    """

    name: str
    title: str
    shape: VisualType
    dataset: Dataset
    groups: tuple[str, ...] = ()
    measures: tuple[Measure, ...]
    top: int | None = None

    def __post_init__(self) -> None:
        if len(self.groups) not in _GROUP_COUNTS[self.shape]:
            raise ValueError(
                f"{self.name}: a {self.shape} visual cannot have {len(self.groups)} groups"
            )
        if not self.measures or len({measure.name for measure in self.measures}) != len(
            self.measures
        ):
            raise ValueError(
                f"{self.name}: a visual needs measures, each with a name of its own"
            )

    @property
    def selection(self) -> tuple:
        """The settings that determine which groups the visual shows."""
        return (
            self.dataset,
            self.groups,
            self.top,
            None if self.top is None else self.measures[0],
        )

    @property
    def grain(self) -> frozenset[str]:
        """The columns that subtotals must be grouped by for this visual."""
        distinct_columns = (
            measure.column
            for measure in self.measures
            if measure.statistic is Aggregation.DISTINCT
        )
        return frozenset((*self.groups, *distinct_columns))

    @property
    def report_grain(self) -> frozenset[str]:
        """The grain before the mapping join, with ``userid`` in place of ``username``."""
        return (
            self.grain - {"username"} | {"userid"}
            if "username" in self.grain
            else self.grain
        )


def combined(visuals: Sequence[Visual]) -> Visual:
    """One visual with the measures of several that show the same groups, such as a sheet's KPIs."""
    first, *others = visuals
    if any(other.selection != first.selection for other in others):
        raise ValueError("Only visuals that show the same groups can be combined")
    return replace(
        first,
        measures=tuple(
            dict.fromkeys(measure for visual in visuals for measure in visual.measures)
        ),
    )


def compute_visual(
    visual: Visual, report: DataFrame, mapping: DataFrame | None = None
) -> DataFrame:
    """Compute one visual directly from its report. ``mapping`` is required only if the visual uses usernames.

    Usernames are joined after pre-aggregating by user ID, so high-volume IDs do not skew the join.
    """
    return _finish(
        visual,
        _compute_subtotals(report, visual.report_grain, visual.measures),
        mapping,
    )


def compute_visuals(
    visuals: Sequence[Visual], report: DataFrame, mapping: DataFrame | None = None
) -> dict[Visual, DataFrame]:
    """Compute several visuals of one dataset in a single scan of its report.

    Subtotals are materialized at the finest grains that the visuals require. Each visual reads the first grain that
    covers its own, and only visuals that use usernames join the mapping to those subtotals.
    """
    grains = {visual.report_grain for visual in visuals}
    grouping_sets = [
        sorted(grain) for grain in grains if not any(grain < other for other in grains)
    ]
    grouping_sets.sort(key=lambda grain: (len(grain), grain))
    group_columns = sorted({column for grain in grouping_sets for column in grain})
    grain_label = concat_ws(
        ",", *(when(grouping(column) == 0, column) for column in group_columns)
    )
    subtotals = materialize(
        report.groupingSets(grouping_sets, *group_columns).agg(
            grain_label.alias("grain"),
            *_subtotal_columns(
                measure for visual in visuals for measure in visual.measures
            ),
        ),
        "subtotals",
    )

    def get_subtotals(visual: Visual) -> DataFrame:
        grain = next(
            grain for grain in grouping_sets if visual.report_grain.issubset(grain)
        )
        return subtotals.filter(col("grain") == ",".join(grain))

    return {
        visual: _finish(visual, get_subtotals(visual), mapping) for visual in visuals
    }


def _subtotal_columns(measures: Iterable[Measure]) -> list[Column]:
    agg_specs = {
        (func, measure.column)
        for measure in measures
        for func in _SUBTOTAL_FUNCTIONS[measure.statistic]
    }
    return [
        expr(f"{func}({column}) AS {func}_{column}")
        for func, column in sorted(agg_specs)
    ]


def _compute_subtotals(
    rows: DataFrame, grain: Iterable[str], measures: Iterable[Measure]
) -> DataFrame:
    return rows.groupBy(*sorted(grain)).agg(
        count("*").alias("row_count"), *_subtotal_columns(measures)
    )


def _finish(
    visual: Visual, subtotals: DataFrame, mapping: DataFrame | None
) -> DataFrame:
    if "username" in visual.grain:
        if mapping is None:
            raise ValueError(f"{visual.name} shows user names, so it needs a mapping")
        subtotals = subtotals.join(
            mapping.select("userid", "username"), "userid", "left"
        )
    measures = (measure.from_subtotals(subtotals.schema) for measure in visual.measures)
    result_df = subtotals.groupBy(*visual.groups).agg(*measures)
    group_order = [asc_nulls_last(group) for group in visual.groups]
    if visual.top is not None:
        return result_df.orderBy(
            desc_nulls_last(visual.measures[0].name), *group_order
        ).limit(visual.top)
    if visual.groups == ("date",):
        return result_df.orderBy(
            report_day(visual.dataset.family).asc_nulls_last(), *group_order
        )
    return result_df
