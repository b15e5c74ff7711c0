"""Credit spend analyses: statements, subtotals, unit costs, top spenders and cap breaches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from seatmeter.functions.dates import month_number, report_day, year_month
from seatmeter.functions.ids import clean_id
from seatmeter.functions.numbers import (
    AI_CODELINES_SQL,
    amount_sum,
    amount_sum_or_zero,
    percent,
    ratio,
    sum_or_zero,
)
from seatmeter.functions.policy import (
    BASE_TIER,
    STANDARD_POLICY,
    UPPER_TIER,
    Plan,
    Policy,
)
from seatmeter.operators.ranking import top_n_per_group, standings
from seatmeter.operators.rows import filter_valid_user_rows, union_by_name
from seatmeter.operators.tiers import latest_tier
from seatmeter.schema import (
    ACTIVITY,
    AMOUNT_TOTAL_TYPE,
    COUNT_TYPE,
    CREDITS,
    REPORT_KEY,
)
from seatmeter.storage.scratch import materialize


def monthly_statements(
    credits: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute monthly charges per account and profile, deduplicating each row to its latest delivery.

    Rows without a valid date are billed too, under a null month.
    """
    overage_cost = expr(
        policy.overage_cost_sql("nvl(sum(latest.overage_credits_used), 0)")
    )
    statements = materialize(
        credits.groupBy(*REPORT_KEY)
        .agg(_latest_delivery())
        .groupBy(
            month_number(report_day(CREDITS)).alias("month"), "account_id", "profileid"
        )
        .agg(
            count_distinct("userid").alias("users"),
            amount_sum_or_zero("latest.credits_used").alias("credits"),
            F.round(overage_cost, 2).cast(AMOUNT_TOTAL_TYPE).alias("overage_cost_usd"),
        ),
        "statements",
    )
    # Use a join because a window would shuffle all profiles of a large account to one task.
    accounts = statements.groupBy(
        col("month").alias("account_month"), col("account_id").alias("account")
    ).agg(F.sum("credits").alias("account_credits"))
    return statements.join(
        accounts, expr("month <=> account_month AND account_id = account")
    ).select(
        year_month(),
        *statements.columns[1:],
        percent("credits", "account_credits").alias("account_share_pct"),
    )


def seat_rightsizing(
    credits: DataFrame, last_month: date, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute each seat's mean monthly cost on both plans and the savings from reclaiming, upgrading or downgrading.

    A seat is a user within a profile. It is billed from the month of its first row through the month of
    ``last_month``, and idle months still cost the plan price. Only the latest delivery of each row is billed.
    """
    end_month = month_number(lit(last_month))
    tier = col("subscription_tier")

    def compute_overage_cost(plan: Plan) -> Column:
        return (
            amount_sum(greatest(col("credits") - plan.credits, lit(0)))
            * policy.overage_price
        )

    num_months = (end_month - F.min("month") + 1).cast("int")
    seats = (
        filter_valid_user_rows(credits.filter("profileid IS NOT NULL"), CREDITS)
        .filter(month_number("report_day") <= end_month)
        .groupBy(*REPORT_KEY, "report_day")
        .agg(
            _latest_delivery(),
            F.max(when(tier.isin(BASE_TIER, UPPER_TIER), tier)).alias(
                "subscription_tier"
            ),
        )
        .groupBy(
            "profileid",
            clean_id().alias("user_id"),
            month_number("report_day").alias("month"),
        )
        .agg(
            amount_sum_or_zero("latest.credits_used").alias("credits"),
            latest_tier().alias("subscription_tier"),
        )
        .groupBy("profileid", "user_id")
        .agg(
            max_by(tier, when(tier.isNotNull(), col("month"))).alias("current_tier"),
            num_months.alias("months"),
            (F.max("month") < end_month).alias("is_idle"),
            (
                num_months * policy.base_plan.price
                + compute_overage_cost(policy.base_plan)
            ).alias("base_cost"),
            (
                num_months * policy.upper_plan.price
                + compute_overage_cost(policy.upper_plan)
            ).alias("upper_cost"),
        )
        .filter("user_id != '' AND current_tier IS NOT NULL")
    )
    is_base_tier = col("current_tier") == BASE_TIER
    is_idle = col("is_idle")
    savings = when(is_base_tier, 1).otherwise(-1) * (
        col("base_cost") - col("upper_cost")
    ).cast("double")
    action = (
        when(is_idle, "reclaim")
        .when(savings <= 0, "keep")
        .when(is_base_tier, "upgrade")
        .otherwise("downgrade")
    )
    price = when(is_base_tier, policy.base_plan.price).otherwise(
        policy.upper_plan.price
    )
    monthly_savings = (
        when(is_idle, price.cast("double"))
        .when(savings > 0, savings / col("months"))
        .otherwise(0.0)
    )
    return seats.select(
        "profileid",
        "user_id",
        "current_tier",
        "months",
        ratio("base_cost", "months").alias("pro_cost_usd"),
        ratio("upper_cost", "months").alias("plus_cost_usd"),
        action.alias("action"),
        monthly_savings.alias("monthly_saving_usd"),
    )


def credit_cube(credits: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Compute subtotals for every combination of month, tier and client.

    ``rolled_up`` is a grouping ID bitmask (month = 4, tier = 2, client = 1) that distinguishes subtotals from nulls.
    """
    dimensions = {"month": 4, "subscription_tier": 2, "client_type": 1}
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("credits_used", "total_messages", "overage_credits_used")
    ]
    # ``cube`` would shuffle eight copies of its input to count distinct users. Repartition the small monthly totals
    # by user first, so they are exploded and aggregated within each partition.
    user_subtotals = (
        credits.withColumn("month", month_number(report_day(CREDITS)))
        .groupBy("userid", *dimensions)
        .agg(*sum_exprs)
        .repartition("userid")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimensions.values()))))
        )
        .withColumns(
            {
                name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in dimensions.items()
            }
        )
        .groupBy("userid", "rolled_up", *dimensions)
        .agg(*sum_exprs)
    )
    return user_subtotals.groupBy(
        "rolled_up", year_month(), "subscription_tier", "client_type"
    ).agg(
        count("userid").alias("users"),
        amount_sum("credits_used").alias("credits"),
        F.sum("total_messages").alias("messages"),
        policy.overage_cost("sum(overage_credits_used)").alias("overage_cost_usd"),
    )


def top_spenders_with_rest(
    credits: DataFrame, mapping: DataFrame, places: int = 10
) -> DataFrame:
    """Return each account's top usernames by credits, plus one row aggregating its remaining usernames."""
    user_totals = materialize(
        credits.groupBy("account_id", "userid")
        .agg(F.sum("credits_used").alias("credits"))
        .join(mapping, "userid", "left")
        .groupBy("account_id", "username")
        .agg(
            lit(1).cast(COUNT_TYPE).alias("name_count"),
            amount_sum_or_zero("credits").alias("credits"),
        ),
        "account_names",
    )
    top_n = top_n_per_group(
        user_totals, "account_id", [desc("credits"), asc_nulls_last("username")], places
    )
    # Subtract the top N from the account total to avoid ranking the remaining usernames.
    remainder = (
        union_by_name(
            [
                user_totals,
                top_n.selectExpr(
                    "account_id", "-name_count AS name_count", "-credits AS credits"
                ),
            ]
        )
        .groupBy("account_id")
        .agg(
            F.sum("name_count").alias("name_count"),
            amount_sum("credits").alias("credits"),
        )
        .filter("name_count > 0")
        .withColumn("place", lit(places + 1))
    )
    return union_by_name([top_n, remainder]).select(
        "account_id", "place", "username", "name_count", "credits"
    )


def credits_per_code_line(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute credits per line of AI code by account and month, using only user-days present in both reports."""
    key_columns = ["account_id", "userid", "report_day"]
    usage_df = filter_valid_user_rows(activity, ACTIVITY).selectExpr(
        *key_columns, "true AS used", f"{AI_CODELINES_SQL} AS lines"
    )
    billing_df = filter_valid_user_rows(credits, CREDITS).selectExpr(
        *key_columns, "true AS billed", "credits_used"
    )
    unit_cost = when(col("ai_codelines") > 0, ratio("credits", "ai_codelines"))
    return (
        union_by_name([usage_df, billing_df])
        .groupBy(*key_columns)
        .agg(
            (bool_or("used") & bool_or("billed")).alias("in_both"),
            F.sum("credits_used").alias("credits"),
            F.sum("lines").alias("lines"),
        )
        .filter("in_both")
        .groupBy("account_id", month_number("report_day").alias("month"))
        .agg(
            count("*").alias("user_days"),
            amount_sum_or_zero("credits").alias("credits"),
            sum_or_zero("lines").alias("ai_codelines"),
        )
        .select(
            "account_id",
            year_month(),
            "user_days",
            "credits",
            "ai_codelines",
            unit_cost.alias("credits_per_line"),
        )
    )


def overage_cap_breaches(
    credits: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the seats whose monthly overage exceeded their cap, with the breach date and the cost of the excess."""
    seat_month_keys = ["userid", "profileid", "month"]
    month_window = Window.partitionBy(*seat_month_keys)
    return (
        filter_valid_user_rows(credits.filter("profileid IS NOT NULL"), CREDITS)
        .groupBy("userid", "profileid", "report_day")
        .agg(
            sum_or_zero("overage_credits_used").alias("overage"),
            F.max("overage_cap").alias("cap"),
        )
        .withColumn("month", month_number("report_day"))
        .select(
            *seat_month_keys,
            "report_day",
            F.sum("overage")
            .over(month_window.orderBy("report_day"))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("overage_so_far"),
            F.sum("overage")
            .over(month_window)
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("month_overage"),
            F.max("cap").over(month_window).alias("month_cap"),
        )
        .filter("overage_so_far > month_cap")
        .groupBy(*seat_month_keys, "month_cap", "month_overage")
        .agg(
            F.min("report_day").alias("breach_day"),
            min_by("overage_so_far", "report_day").alias("at_breach"),
        )
        .select(
            "userid",
            "profileid",
            year_month(),
            "month_cap",
            "breach_day",
            col("at_breach").alias("overage_at_breach"),
            "month_overage",
            policy.overage_cost("month_overage - month_cap").alias("excess_cost_usd"),
        )
    )


def credit_concentration(credits: DataFrame, bands: int = 100) -> DataFrame:
    """Compute the cumulative share of credits across equal-sized bands of paying users, by descending spend."""
    user_totals = (
        credits.filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(F.sum("credits_used").alias("spent"))
    )

    def band_sql(position: str) -> str:
        return f"({position}) * {bands:d} DIV total + 1"

    def band_end_sql(band: str) -> str:
        return f"(({band}) * total + {bands - 1:d}) DIV {bands:d}"

    # Tied users occupy a range of zero-based positions, which may span several bands.
    band_totals = (
        standings(user_totals.filter("spent > 0"), "spent")
        .withColumn(
            "band",
            expr(
                f"explode(sequence({band_sql('above')}, {band_sql('above + ties - 1')}))"
            ),
        )
        .withColumn(
            "users",
            expr(
                f"least(above + ties, {band_end_sql('band')}) - greatest(above, {band_end_sql('band - 1')})"
            ),
        )
        .filter("users > 0")
        .groupBy(col("band").cast("int").alias("band"))
        .agg(
            F.sum("users").alias("users"),
            amount_sum(col("spent") * col("users")).alias("credits"),
            F.min("spent").alias("lowest_total"),
        )
    )
    # These unpartitioned windows only process one row per band.
    return band_totals.withColumn(
        "cumulative_pct",
        percent("sum(credits) OVER (ORDER BY band)", "sum(credits) OVER ()"),
    )


def credit_spikes(
    credits: DataFrame,
    mapping: DataFrame,
    factor: int = 5,
    lookback_days: int = 28,
    min_baseline_days: int = 5,
) -> DataFrame:
    """Find days when a user's spend exceeded ``factor`` times their mean over active days in the lookback window."""
    lookback_window = (
        Window.partitionBy("userid")
        .orderBy(unix_date("report_day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_credits = col("baseline_credits")
    baseline_days = col("baseline_days")
    return (
        filter_valid_user_rows(credits, CREDITS)
        .groupBy("userid", "report_day")
        .agg(amount_sum_or_zero("credits_used").alias("credits"))
        .select(
            "*",
            count("*").over(lookback_window).alias("baseline_days"),
            F.sum("credits").over(lookback_window).alias("baseline_credits"),
        )
        .filter((baseline_days >= min_baseline_days) & (baseline_credits > 0))
        .filter(col("credits") * baseline_days > baseline_credits * factor)
        .join(mapping, "userid", "left")
        .withColumn("baseline_mean", ratio("baseline_credits", "baseline_days"))
        .select(
            "userid",
            "report_day",
            "username",
            "credits",
            "baseline_days",
            "baseline_mean",
        )
    )


def _latest_delivery() -> Column:
    """Return an aggregate that selects the billable amounts from a credit row's latest delivery, as ``latest``."""
    return F.max(struct("delivered_at", "credits_used", "overage_credits_used")).alias(
        "latest"
    )
