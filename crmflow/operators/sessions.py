"""Split time-ordered events of each key into sessions separated by long gaps.

Events are first sessionized within (key, UTC day), so one very active key is
spread over as many tasks as it has active days. A small window over each
key's day summaries (at most one row per day) then decides whether a day's
first event continues the previous day's last session, and numbers sessions
across days. Equal times always share a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions.timestamps import ntz_diff_seconds


def sessionize(events: DataFrame, key: str, time: str, event: str, gap_seconds: int) -> DataFrame:
    """Assign ``session_no`` (1, 2, ... per key in time order) to every event.

    A new session starts at a key's first event and whenever the gap from the
    previous event exceeds ``gap_seconds``. ``time`` is a ``timestamp_ntz``.
    """
    e = events.withColumn("_day", F.to_date(time))
    in_day = Window.partitionBy(key, "_day").orderBy(time, event)
    gap = ntz_diff_seconds(F.col(time), F.lag(time).over(in_day))
    e = e.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    e = e.withColumn("_local", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = e.groupBy(key, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                                      F.sum("_new").alias("_n"))
    by_day = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    cont = F.when(prev_last.isNotNull() & (ntz_diff_seconds(F.col("_first"), prev_last) <= gap_seconds), 1) \
        .otherwise(0)
    days = days.withColumn("_cont", cont).withColumn("_starts", F.col("_n") - F.col("_cont"))
    days = days.withColumn("_offset", F.coalesce(
        F.sum("_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = e.join(days.select(key, "_day", "_cont", "_offset"), [key, "_day"])
    return (out.withColumn("session_no", (F.col("_offset") + F.col("_local") - F.col("_cont")).cast("int"))
            .drop("_day", "_new", "_local", "_cont", "_offset"))
