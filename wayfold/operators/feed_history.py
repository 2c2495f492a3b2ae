"""Complete trips from everything that a live feed ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.tracks import in_seconds, repair_records
from wayfold.streaming.fixes import usable


def feed_history(fixes: DataFrame) -> DataFrame:
    """``trajectory_id, vehicle_id, trajectory`` of every trip in the feed, late fixes included.

    A vehicle's clock is off by the median of sample time less arrival, in whole hours; if it runs fast,
    all its times are put back.  (Delays are compared in whole seconds, of which a vehicle has few
    different ones.)  The fixes of a trip, or those of a vehicle without one, are then repaired like an
    uploaded record.
    """
    times = fixes.where(usable()).select("vehicle_id", "trajectory_id", "location", "received_at", in_seconds(F.col("timestamp")).alias("timestamp"))
    # Rounded down, also where the arrival has a fraction of a second.
    early = F.floor((F.col("timestamp") * 1_000_000 - F.unix_micros("received_at")) / 1_000_000)
    clocks = (
        times.groupBy("vehicle_id", early.alias("early"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vehicle_id")
        .agg(F.floor(F.percentile("early", 0.5, F.col("n")) / 3600 + 0.5).alias("hours"))
        .where("hours > 0")
    )
    fast = F.coalesce("hours", F.lit(0)).cast("long") * 3600
    sample = F.struct("location", (F.col("timestamp") - fast).alias("timestamp"))
    trips = times.join(clocks, "vehicle_id", "left").groupBy("trajectory_id", "vehicle_id").agg(F.collect_list(sample).alias("trajectory"))
    return repair_records(trips)
