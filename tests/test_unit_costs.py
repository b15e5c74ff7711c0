"""Cost model observations are averaged in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from seatmeter.models import unit_costs
from tests.samples import activity_rows, credit_rows


def test_partition_size_does_not_exceed_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(unit_costs, "ROWS_PER_TASK", 100, raising=False)
    seats = [
        {"userid": f"u{i}", "profileid": "p1", "client_type": "IDE"}
        for i in range(2000)
    ]
    activity_df = activity_rows(
        spark, *({**seat, "date": "04-30-2026"} for seat in seats)
    )
    credits_df = credit_rows(
        spark,
        *({**seat, "date": "2026-04-30", "subscription_tier": "PRO"} for seat in seats),
    )
    partition_sizes_df = (
        unit_costs.observations(activity_df, credits_df)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
