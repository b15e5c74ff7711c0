"""Profiling of delivered files: column types, partitions and log roots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from seatmeter.functions.csv_fields import NUMBER_PATTERNS, typed_field_sql
from seatmeter.functions.numbers import ai_codelines, sum_or_zero
from seatmeter.functions.paths import FOLDER_LEVELS, folder_day, folder_name
from seatmeter.operators.rows import (
    filter_valid_dates,
    apply_to_both_families,
    union_by_name,
)
from seatmeter.schema import AMOUNT_TYPE, COUNT_TYPE, ReportFamily
from seatmeter.sources.deliveries import Deliveries

CURRENT_ROOT = "current_logs"
LEGACY_ROOT = "legacy_logs"
DAY_PARTITION = ("family", "account_id", "cloud_region", "report_day")


def column_types(deliveries: Deliveries, fitting_percent: int = 95) -> DataFrame:
    """Infer each header column's narrowest type that fits at least ``fitting_percent`` percent of non-empty values."""
    value_counts = (
        deliveries.record_fields()
        .select("header", posexplode("fields").alias("position", "value"))
        .filter("value != ''")
        .groupBy(get("header", "position").alias("column_name"))
        .agg(
            count("*").alias("filled_values"),
            count(expr(typed_field_sql("value", COUNT_TYPE))).alias("integers"),
            count_if(col("value").rlike(NUMBER_PATTERNS[AMOUNT_TYPE])).alias(
                "decimals"
            ),
        )
    )
    headers = deliveries.files().select(
        explode("header").alias("column_name"), lit(1).alias("files")
    )
    non_empty_count = col("filled_values")
    candidate_types = (
        when(
            (non_empty_count > 0)
            & (col(count_col) * 100 >= non_empty_count * fitting_percent),
            struct(
                lit(type_name).alias("name"),
                (non_empty_count - col(count_col)).alias("misfits"),
            ),
        )
        for type_name, count_col in (("bigint", "integers"), ("decimal", "decimals"))
    )
    return (
        union_by_name([headers, value_counts])
        .filter("column_name != ''")
        .groupBy("column_name")
        .agg(
            *(
                sum_or_zero(column).alias(column)
                for column in ("files", "filled_values", "integers", "decimals")
            )
        )
        .withColumn("number_type", coalesce(*candidate_types))
        .select(
            lit(deliveries.family.name).alias("family"),
            "column_name",
            coalesce("number_type.name", lit("string")).alias("column_type"),
            "files",
            "filled_values",
            coalesce("number_type.misfits", lit(0)).alias("misfit_values"),
        )
    )


def compute_folder_statistics(
    listing: DataFrame, deliveries: Sequence[Deliveries]
) -> DataFrame:
    """Count files, bytes and records per leaf folder, with one column per folder level."""
    record_counts = (
        source.record_fields().groupBy("file_path").agg(count("*").alias("records"))
        for source in deliveries
    )
    return (
        union_by_name([listing, *record_counts])
        .groupBy(*(folder_name(level).alias(level) for level in FOLDER_LEVELS))
        .agg(
            count("bytes").alias("files"),
            sum_or_zero("bytes").alias("total_bytes"),
            sum_or_zero("records").alias("records"),
        )
    )


def get_loaded_partitions(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each loaded (family, account, region, day) partition with its row count as ``known_rows``."""

    def count_partition_rows(report: DataFrame, family: ReportFamily) -> DataFrame:
        counts = report.groupBy("account_id", "cloud_region", "date").agg(
            count("*").alias("known_rows")
        )
        return filter_valid_dates(counts, family).select(
            *DAY_PARTITION[1:], "known_rows"
        )

    return apply_to_both_families(activity, credits, count_partition_rows)


def diff_partitions(known_partitions: DataFrame, found_files: DataFrame) -> DataFrame:
    """Compare known partitions with those parsed from ``file_path``, marking each ``added``, ``updated`` or ``kept``."""
    partition_cols = (folder_name(level).alias(level) for level in DAY_PARTITION[:-1])
    file_partitions = found_files.select(
        *partition_cols, folder_day().alias("report_day"), "file_path"
    )
    status = (
        when(count("known_rows") == 0, "added")
        .when(count("file_path") > 0, "updated")
        .otherwise("kept")
    )
    return (
        union_by_name(
            [known_partitions.select(*DAY_PARTITION, "known_rows"), file_partitions]
        )
        .groupBy(*DAY_PARTITION)
        .agg(
            status.alias("status"),
            sum_or_zero("known_rows").alias("known_rows"),
            count("file_path").alias("found_files"),
        )
    )


def count_by_log_root(loaded_activity: DataFrame) -> DataFrame:
    """Compare record counts and user overlap between the current and legacy log roots per raw ``date`` string."""
    in_both_roots = (col("current_rows") > 0) & (col("legacy_rows") > 0)
    return (
        loaded_activity.groupBy("date", "userid")
        .agg(
            count_if(col("log_root") == CURRENT_ROOT).alias("current_rows"),
            count_if(col("log_root") == LEGACY_ROOT).alias("legacy_rows"),
            F.sum(ai_codelines()).alias("lines"),
            F.sum("docgeneration_eventcount").alias("doc_events"),
        )
        .groupBy("date")
        .agg(
            F.sum("current_rows").alias("current_rows"),
            F.sum("legacy_rows").alias("legacy_rows"),
            count("userid").alias("active_users"),
            count(when(in_both_roots, col("userid"))).alias("users_in_both"),
            F.sum("lines").alias("total_ai_codelines"),
            F.sum("doc_events").alias("doc_events"),
        )
    )


def aggregate_by_file(
    loaded_activity: DataFrame, loaded_credits: DataFrame
) -> DataFrame:
    """Count the records, distinct users and messages loaded from each source file."""

    def compute_file_totals(report: DataFrame, family: ReportFamily) -> DataFrame:
        return (
            report.filter("file_path IS NOT NULL")
            .groupBy("file_path")
            .agg(
                count("*").alias("records"),
                count_distinct("userid").alias("users"),
                F.sum(family.messages).alias("messages"),
            )
        )

    return apply_to_both_families(loaded_activity, loaded_credits, compute_file_totals)
