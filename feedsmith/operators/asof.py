"""As-of join: each event with the version that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, order: tuple[str, ...] = ()) -> DataFrame:
    """``events`` with a struct ``version``: the last row of ``versions`` with the same ``key`` at or before the event.

    Of versions with equal times, the last by the columns in ``order`` counts. Without
    a version the struct is null, as for events without a key or a time.

    Rows meet in windows of one key and day, so a key with a large share of the rows
    is spread over its days. What was valid when a day began comes from a table with
    one row per key and day.
    """
    version = F.struct(*versions.columns)
    none = F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType)
    timed = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    rows = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.struct(*events.columns).alias("_event"), none.alias("_version")).unionByName(
        timed.select(F.col(key).alias("_key"), F.col(version_time).alias("_at"), version.alias("_version")), allowMissingColumns=True
    ).withColumn("_day", F.to_date("_at"))

    rank = F.struct("_at", *(F.col("_version")[c] for c in order))
    last = F.max_by("_version", F.when(F.col("_version").isNotNull(), rank))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.where("_key is not null").groupBy("_key", "_day").agg(last.alias("_last"))
    begun = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_begun"))

    # At equal times, versions (whose event is null) come before events.
    so_far = (
        Window.partitionBy("_key", "_day").orderBy("_at", F.col("_event").isNotNull(), *(F.col("_version")[c] for c in order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    today = rows.withColumn("_today", F.last("_version", ignorenulls=True).over(so_far)).where("_event is not null")
    return today.join(begun, ["_key", "_day"], "left").select("_event.*", F.coalesce("_today", "_begun").alias("version"))
