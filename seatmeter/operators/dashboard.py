"""Usage dashboard definition: sixteen visuals on three sheets, with results in a single long-format table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seatmeter.functions.quoting import literal
from seatmeter.operators.datasets import ACTIVITY_DATASET, CREDIT_DATASET, Dataset
from seatmeter.operators.rows import union_by_name
from seatmeter.operators.visuals import (
    MAX_GROUPS,
    Measure,
    VisualType,
    Aggregation,
    Visual,
    combined,
    compute_visuals,
)
from seatmeter.schema import AMOUNT_TOTAL_TYPE


@dataclass(frozen=True)
class Dashboard:
    """Visuals, arranged on named sheets. Those that show the same groups are aggregated together."""

    name: str
    sheets: Mapping[str, tuple[Visual, ...]]

    def __post_init__(self) -> None:
        if len({visual.name for visual in self.visuals}) != len(self.visuals):
            raise ValueError(f"{self.name}: every visual needs a name of its own")

    @property
    def visuals(self) -> list[Visual]:
        """The visuals across all sheets."""
        return [visual for visuals in self.sheets.values() for visual in visuals]

    @property
    def datasets(self) -> list[Dataset]:
        """The distinct datasets used by the visuals."""
        return list(dict.fromkeys(visual.dataset for visual in self.visuals))

    def cells(
        self, dataset: Dataset, report: DataFrame, mapping: DataFrame
    ) -> DataFrame:
        """Compute the visuals for ``dataset`` from its report and mapping, with one row per visual, group and measure.

        ``value`` is a double for charting. Sums, counts and maxima also have a decimal ``exact_value``.
        """
        visuals_by_selection = defaultdict(list)
        for visual in self.visuals:
            if visual.dataset == dataset:
                visuals_by_selection[visual.selection].append(visual)
        results = compute_visuals(
            [combined(visuals) for visuals in visuals_by_selection.values()],
            report,
            mapping,
        )
        return union_by_name(
            self._as_cells(visuals, results[combined(visuals)])
            for visuals in visuals_by_selection.values()
        )

    def _as_cells(self, visuals: Sequence[Visual], result: DataFrame) -> DataFrame:
        def build_cell_sql(visual: Visual, measure: Measure) -> str:
            sheet = next(
                sheet
                for sheet, sheet_visuals in self.sheets.items()
                if visual in sheet_visuals
            )
            labels = (
                sheet,
                visual.name,
                visual.title,
                visual.shape,
                measure.column,
                measure.statistic,
            )
            exact_expr = (
                "NULL" if measure.statistic is Aggregation.MEAN else measure.name
            )
            return f"{', '.join(map(literal, labels))}, double({measure.name}), CAST({exact_expr} AS {AMOUNT_TOTAL_TYPE})"

        cell_exprs = [
            build_cell_sql(visual, measure)
            for visual in visuals
            for measure in visual.measures
        ]
        group_cols = [*visuals[0].groups, *["NULL"] * MAX_GROUPS][:MAX_GROUPS]
        return result.selectExpr(
            *(
                f"string({column}) AS group{index}"
                for index, column in enumerate(group_cols, start=1)
            ),
            f"""stack({len(cell_exprs)}, {", ".join(cell_exprs)})
                AS (sheet, visual, title, shape, measure, statistic, value, exact_value)""",
        )


def _build_kpi(name: str, title: str, dataset: Dataset, measure: Measure) -> Visual:
    return Visual(
        name=name,
        title=title,
        shape=VisualType.KPI,
        dataset=dataset,
        measures=(measure,),
    )


OVERVIEW_KPIS = (
    _build_kpi(
        "kpi_users",
        "Active users",
        CREDIT_DATASET,
        Measure("active_users", "userid", Aggregation.DISTINCT),
    ),
    _build_kpi(
        "kpi_credits",
        "Credits used",
        CREDIT_DATASET,
        Measure("total_credits", "credits_used"),
    ),
    _build_kpi(
        "kpi_overage",
        "Overage credits",
        CREDIT_DATASET,
        Measure("overage_credits", "overage_credits_used"),
    ),
    _build_kpi(
        "kpi_messages",
        "Messages",
        CREDIT_DATASET,
        Measure("total_messages", "total_messages"),
    ),
)
DAILY_CREDIT_TREND = Visual(
    name="line_credits",
    title="Credits per day",
    shape=VisualType.LINE,
    dataset=CREDIT_DATASET,
    groups=("date",),
    measures=(
        Measure("cr_used", "credits_used"),
        Measure("cr_over", "overage_credits_used"),
    ),
)
TOP_CREDIT_USERS = Visual(
    name="top_credits",
    title="Users with the most credits",
    shape=VisualType.BAR,
    dataset=CREDIT_DATASET,
    groups=("username",),
    measures=(Measure("cr_sum", "credits_used"),),
    top=10,
)
TIER_USER_COUNTS = Visual(
    name="tier_users",
    title="Users per tier",
    shape=VisualType.BAR,
    dataset=CREDIT_DATASET,
    groups=("subscription_tier",),
    measures=(Measure("tier_users", "userid", Aggregation.DISTINCT),),
)

BEHAVIOR_KPIS = (
    _build_kpi(
        "kpi_codelines",
        "Chat code lines",
        ACTIVITY_DATASET,
        Measure("chat_codelines", "chat_aicodelines"),
    ),
    _build_kpi(
        "kpi_inline",
        "Inline code lines",
        ACTIVITY_DATASET,
        Measure("inline_codelines", "inline_aicodelines"),
    ),
    _build_kpi(
        "kpi_chat",
        "Chat messages",
        ACTIVITY_DATASET,
        Measure("chat_messages", "chat_messagessent"),
    ),
)
DAILY_CODE_TREND = Visual(
    name="line_code",
    title="AI code lines per day",
    shape=VisualType.LINE,
    dataset=ACTIVITY_DATASET,
    groups=("date",),
    measures=(
        Measure("chat_cl", "chat_aicodelines"),
        Measure("inline_cl", "inline_aicodelines"),
    ),
)
INLINE_ACCEPTANCE_TREND = Visual(
    name="line_accept",
    title="Inline suggestions accepted and made per day",
    shape=VisualType.LINE,
    dataset=ACTIVITY_DATASET,
    groups=("date",),
    measures=(
        Measure("accepted", "inline_acceptancecount"),
        Measure("suggested", "inline_suggestionscount"),
    ),
)
TOP_CODE_USERS = Visual(
    name="top_code",
    title="Users with the most chat code lines",
    shape=VisualType.BAR,
    dataset=ACTIVITY_DATASET,
    groups=("username",),
    measures=(
        Measure("u_chat", "chat_aicodelines"),
        Measure("u_inline", "inline_aicodelines"),
    ),
    top=10,
)

DAILY_OVERAGE_TREND = Visual(
    name="line_overage",
    title="Overage credits per day",
    shape=VisualType.LINE,
    dataset=CREDIT_DATASET,
    groups=("date",),
    measures=(Measure("ov_sum", "overage_credits_used"),),
)
TIER_AVERAGE_CREDITS = Visual(
    name="tier_cost",
    title="Average credits and cap per tier",
    shape=VisualType.BAR,
    dataset=CREDIT_DATASET,
    groups=("subscription_tier",),
    measures=(
        Measure("avg_cr", "credits_used", Aggregation.MEAN),
        Measure("avg_cap", "overage_cap", Aggregation.MEAN),
    ),
)
USER_CREDIT_DETAIL = Visual(
    name="table_cost",
    title="Credits per user, tier and client",
    shape=VisualType.TABLE,
    dataset=CREDIT_DATASET,
    groups=("username", "subscription_tier", "client_type"),
    measures=(
        Measure("t_credits", "credits_used"),
        Measure("t_overage", "overage_credits_used"),
        Measure("t_cap", "overage_cap", Aggregation.MAX),
        Measure("t_msgs", "total_messages"),
    ),
)

USAGE_DASHBOARD = Dashboard(
    "usage_dashboard",
    {
        "overview": (
            *OVERVIEW_KPIS,
            DAILY_CREDIT_TREND,
            TOP_CREDIT_USERS,
            TIER_USER_COUNTS,
        ),
        "behavior": (
            *BEHAVIOR_KPIS,
            DAILY_CODE_TREND,
            INLINE_ACCEPTANCE_TREND,
            TOP_CODE_USERS,
        ),
        "cost": (DAILY_OVERAGE_TREND, TIER_AVERAGE_CREDITS, USER_CREDIT_DETAIL),
    },
)
