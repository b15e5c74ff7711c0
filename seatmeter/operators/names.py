"""Build and audit the mapping from reported user IDs to usernames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    when,
)

from seatmeter.errors import JobFailed
from seatmeter.functions.ids import clean_id, directory_name
from seatmeter.functions.numbers import amount_sum_or_zero, sum_or_zero
from seatmeter.operators.rows import union_by_name


def reported_ids(*reports: DataFrame) -> DataFrame:
    """Return each distinct ``userid`` in the reports with its normalized ``user_id`` and ``report_rows`` count.

    Placeholder IDs that are empty after normalization are excluded.
    """
    id_counts = (
        union_by_name(report.select("userid") for report in reports)
        .groupBy("userid")
        .agg(count("*").alias("report_rows"))
    )
    return id_counts.select(
        "userid", clean_id().alias("user_id"), "report_rows"
    ).filter("user_id != ''")


def with_directory_names(users: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``username`` for each ``user_id`` and an ``is_named`` flag for names found in the directory.

    The username falls back to the user ID when the directory has no name.
    """
    directory_names = directory.select("user_id", directory_name().alias("listed_name"))
    return users.join(directory_names, "user_id", "left").select(
        *users.columns,
        coalesce("listed_name", "user_id").alias("username"),
        col("listed_name").isNotNull().alias("is_named"),
    )


def build_user_mapping(ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Map :func:`reported_ids` to usernames, preserving the raw ``userid`` as the join key for the reports."""
    return with_directory_names(ids, directory).select("userid", "username")


def mapping_changes(old_mapping: DataFrame, new_mapping: DataFrame) -> DataFrame:
    """Diff two mappings and return the IDs that were ``added``, ``removed`` or ``renamed``."""
    old_names = old_mapping.select("userid", col("username").alias("old_username"))
    new_names = new_mapping.select("userid", col("username").alias("new_username"))
    change_type = (
        when(isnull("old_username"), "added")
        .when(isnull("new_username"), "removed")
        .otherwise("renamed")
    )
    return (
        old_names.join(new_names, "userid", "full")
        .filter("old_username IS DISTINCT FROM new_username")
        .select(
            "userid", change_type.alias("change_type"), "old_username", "new_username"
        )
    )


def classify_merge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each row of the merged mapping ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    old_name = col("old_username")
    outcome = when(old_name.isNull(), "inserted").when(
        old_name != col("username"), "updated"
    )
    return after.join(
        before.select("userid", col("username").alias("old_username")), "userid", "left"
    ).select("userid", "username", outcome.otherwise("unchanged").alias("outcome"))


def unresolved_users(
    ids: DataFrame, mapping: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find :func:`reported_ids` that are unmapped or mapped to their own ID, and flag those a sync would resolve."""
    problem = when(isnull("username"), "unmapped").when(
        col("username") == col("user_id"), "shows_id"
    )
    unresolved = (
        ids.join(mapping, "userid", "left")
        .select("userid", "user_id", problem.alias("problem"), "report_rows")
        .filter("problem IS NOT NULL")
    )
    return with_directory_names(unresolved, directory).select(
        "userid", "problem", "report_rows", col("is_named").alias("fixable")
    )


def id_spellings(ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Find :func:`reported_ids` that are quoted, padded or cased differently from the directory.

    The views count each variant as a separate user. ``listed_id`` is the matching directory ID, if any.
    A sync strips quotes and padding, but cannot resolve an ID that differs in case.
    """
    case_insensitive_ids = directory.groupBy(lower("user_id").alias("folded_id")).agg(
        F.max("user_id").alias("similar_id")
    )
    listed_id = coalesce("same_id", "similar_id")
    unquoted_id = btrim("userid", lit('"'))
    return (
        ids.join(
            directory.select("user_id", col("user_id").alias("same_id")),
            "user_id",
            "left",
        )
        .join(case_insensitive_ids, lower("user_id") == col("folded_id"), "left")
        .select(
            "userid",
            "user_id",
            listed_id.alias("listed_id"),
            (unquoted_id != col("userid")).alias("quoted"),
            (unquoted_id != col("user_id")).alias("padded"),
            (coalesce(listed_id, "user_id") != col("user_id")).alias("other_case"),
            "report_rows",
        )
        .filter("quoted OR padded OR other_case")
    )


def shared_usernames(mapping: DataFrame, credits: DataFrame) -> DataFrame:
    """Find usernames shared by multiple IDs, with their distinct user count and total credits."""
    require_unique_ids(mapping)
    credits_by_id = credits.groupBy("userid").agg(
        count("*").alias("credit_rows"), F.sum("credits_used").alias("credits")
    )
    return (
        mapping.join(credits_by_id, "userid", "left")
        .groupBy("username")
        .agg(
            count("*").alias("ids"),
            count_distinct(clean_id()).alias("people"),
            sum_or_zero("credit_rows").alias("credit_rows"),
            amount_sum_or_zero("credits").alias("credits"),
        )
        .filter("ids > 1")
    )


def require_unique_ids(mapping: DataFrame) -> None:
    """Raise ``JobFailed`` if the mapping has a duplicate ID, which would fan out that user's rows in every join."""
    duplicate = mapping.groupBy("userid").count().filter(col("count") > 1).first()
    if duplicate:
        raise JobFailed(
            f"The mapping holds the id {duplicate.userid!r} {duplicate['count']} times"
        )
