"""The two dashboard datasets: activity and credit reports enriched with usernames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seatmeter.functions.numbers import amount_sum, sum_or_zero
from seatmeter.operators.rows import union_by_name
from seatmeter.schema import ACTIVITY, CREDITS, ReportFamily


@dataclass(frozen=True)
class Dataset:
    """A report projection with ``date``, ``userid`` and ``username``, followed by ``columns``."""

    name: str
    family: ReportFamily
    columns: tuple[str, ...]

    @property
    def select(self) -> str:
        """The SQL template over ``{report}`` and ``{mapping}``. Rows with unmapped IDs are preserved.

        The mapping grows with the organisation, so it is not broadcast. A shuffle hash join builds on each mapping
        partition, where IDs are unique, and streams the report rows without sorting. A skewed ID therefore needs no
        extra memory, and adaptive query execution can still split its partition.
        """
        return f"""
            SELECT /*+ SHUFFLE_HASH(m) */
                   r.date, r.userid, m.username, {", ".join(f"r.{column}" for column in self.columns)}
            FROM {{report}} AS r LEFT JOIN {{mapping}} AS m ON r.userid = m.userid
        """

    def over(self, report: DataFrame, mapping: DataFrame) -> DataFrame:
        """Run the dataset query on the given DataFrames, which need not be registered in a catalog."""
        return report.sparkSession.sql(self.select, report=report, mapping=mapping)

    def size(self, report: DataFrame, mapping: DataFrame) -> DataFrame:
        """Return the dataset's ``name`` and ``row_count``, pre-aggregating by user ID before the join."""
        joined_counts = report.groupBy("userid").count().join(mapping, "userid", "left")
        return joined_counts.agg(
            lit(self.name).alias("name"), sum_or_zero("count").alias("row_count")
        )


# Counters available to the behavior sheet, in display order.
ACTIVITY_DATASET = Dataset(
    "activity_dataset",
    ACTIVITY,
    (
        "chat_aicodelines",
        "chat_messagesinteracted",
        "chat_messagessent",
        "inline_aicodelines",
        "inline_acceptancecount",
        "inline_suggestionscount",
        "codefix_generationeventcount",
        "codefix_acceptanceeventcount",
        "codereview_findingscount",
        "codereview_succeededeventcount",
        "dev_generationeventcount",
        "dev_acceptanceeventcount",
        "dev_generatedlines",
        "testgeneration_eventcount",
        "testgeneration_acceptedtests",
        "inlinechat_totaleventcount",
        "inlinechat_acceptanceeventcount",
        "docgeneration_eventcount",
        "docgeneration_acceptedfilescreations",
        "transformation_eventcount",
        "transformation_linesgenerated",
    ),
)

# Columns available to the overview and cost sheets, in display order.
CREDIT_DATASET = Dataset(
    "credit_dataset",
    CREDITS,
    (
        "client_type",
        "subscription_tier",
        "total_messages",
        "chat_conversations",
        "credits_used",
        "overage_cap",
        "overage_credits_used",
        "overage_enabled",
        "profileid",
    ),
)

DATASETS = (ACTIVITY_DATASET, CREDIT_DATASET)


def aggregate_by_username(
    activity: DataFrame, credits: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Total rows, code lines and credits by ``username`` across both datasets. Null usernames form one group.

    Rows are pre-aggregated by user ID, so only one row per ID is joined to the mapping.
    """
    activity_metrics = activity.selectExpr(
        "userid",
        "1 AS activity_rows",
        "chat_aicodelines AS chat_lines",
        "inline_aicodelines AS inline_lines",
    )
    credit_metrics = credits.selectExpr(
        "userid",
        "1 AS credit_rows",
        "credits_used AS credits",
        "overage_credits_used AS overage_credits",
    )
    agg_exprs = [
        *(
            sum_or_zero(column).alias(column)
            for column in ("activity_rows", "credit_rows")
        ),
        *(F.sum(column).alias(column) for column in ("chat_lines", "inline_lines")),
        *(
            amount_sum(column).alias(column)
            for column in ("credits", "overage_credits")
        ),
    ]
    totals_by_id = (
        union_by_name([activity_metrics, credit_metrics])
        .groupBy("userid")
        .agg(*agg_exprs)
    )
    return (
        totals_by_id.join(mapping, "userid", "left").groupBy("username").agg(*agg_exprs)
    )
