"""Recommend features to each user based on what similar users have adopted.

A user's peers for a feature are the users with exactly the same subset of the other eight features. Nine features
give only 512 combinations, so users are compared by combination rather than pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from seatmeter.functions.ids import clean_id
from seatmeter.operators.ranking import top_n_per_group
from seatmeter.schema import FEATURE_USES
from seatmeter.storage.scratch import materialize

_FEATURE_BITS = {
    feature: 1 << position for position, feature in enumerate(FEATURE_USES)
}


def feature_recommendations(
    activity: DataFrame, places: int = 3, prior_weight: int = 20
) -> DataFrame:
    """Return each user's top ``places`` unused features, ranked by peer adoption rate.

    ``score`` is the share of ``peers`` who are ``adopters``. To reduce noise from small peer groups, it is smoothed
    towards the adoption rate among users with any feature in common, using ``prior_weight`` as the pseudocount.
    """
    feature_mask = sum(
        when(col(FEATURE_USES[feature]) > 0, bit).otherwise(0)
        for feature, bit in _FEATURE_BITS.items()
    )
    users = materialize(
        activity.groupBy(clean_id().alias("user_id")).agg(
            bit_or(feature_mask).alias("adopted")
        ),
        "adopted_features",
    ).filter("user_id != ''")
    recommendations = top_n_per_group(
        _score_features(users, prior_weight),
        "adopted",
        [desc("score"), asc("feature")],
        places,
    )
    return users.join(broadcast(recommendations), "adopted").select(
        "user_id", "place", "feature", "score", "peers", "adopters"
    )


def _score_features(users: DataFrame, prior_weight: int) -> DataFrame:
    """Score each feature for every ``adopted`` bitmask that does not include it."""
    feature_bits = create_map(
        *(lit(item) for pair in _FEATURE_BITS.items() for item in pair)
    )
    feature_window = Window.partitionBy("feature")

    def sum_over_shared_features(count_column: str) -> Column:
        usage_flags = [
            col("others").bitwiseAND(bit) != 0 for bit in _FEATURE_BITS.values()
        ]
        return sum(
            when(
                is_used, F.sum(when(is_used, col(count_column))).over(feature_window)
            ).otherwise(0)
            for is_used in usage_flags
        )

    prior_rate = coalesce(
        try_divide(
            sum_over_shared_features("adopters"), sum_over_shared_features("peers")
        ),
        F.sum("adopters").over(feature_window) / F.sum("peers").over(feature_window),
    )
    return (
        users.groupBy("adopted")
        .agg(count("*").alias("people"))
        .select("*", explode(feature_bits).alias("feature", "bit"))
        .groupBy("feature", expr("adopted & ~bit AS others"))
        .agg(
            F.sum("people").alias("peers"),
            expr("sum(if(adopted & bit != 0, people, 0)) AS adopters"),
        )
        .withColumn(
            "score",
            (col("adopters") + prior_rate * prior_weight)
            / (col("peers") + prior_weight),
        )
        .filter("score > 0")
        .withColumnRenamed("others", "adopted")
    )
