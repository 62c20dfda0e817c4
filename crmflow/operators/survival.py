"""Survival estimates: how likely something still lasts after so many days (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def survival(stays: DataFrame, group: str) -> DataFrame:
    """For each group and each length at which a stay ended: n_at_risk, n_left and share_staying.

    ``stays`` has the group, ``days`` and ``ended``. A stay that hasn't ended counts as
    at risk for as long as it was observed, and then drops out without leaving. Stays are
    counted by length first, so the windows walk over distinct lengths only. Rows
    without a length are ignored.
    """
    lengths = stays.where("days is not null").groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_left"))
    longer = Window.partitionBy(group).orderBy(F.desc("days"))
    shorter = Window.partitionBy(group).orderBy("days")
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_left > 0")
    # Only at the last length can all that are left leave; the logarithm has no value there.
    logs = F.sum(F.log(1 - F.col("n_left") / F.col("n_at_risk"))).over(shorter)
    return at_risk.select(group, "days", "n_at_risk", "n_left",
                          F.when(F.col("n_left") == F.col("n_at_risk"), 0.0).otherwise(F.exp(logs)).alias("share_staying"))
