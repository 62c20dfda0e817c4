"""As-of join: for each event, the newest version of its object at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.session import stored


def asof_join(events: DataFrame, versions: DataFrame, key: str, at: str, version_at: str, unit: str = "DAY") -> DataFrame:
    """``events`` with the columns of the latest row of ``versions`` at or before ``at``.

    Both have column ``key``; a key has at most one version at one time. An event
    without key, time or an early enough version keeps its row, with NULLs. Events
    and versions are walked together for each key and calendar unit, starting from
    the last version before that unit. A key with very many events is thereby
    spread over its units, and no event meets more than one version.
    """
    state = F.struct(version_at, *[c for c in versions.columns if c not in (key, version_at)])
    walked = versions.where(F.col(key).isNotNull() & F.col(version_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(version_at).alias("_at"), F.lit(0).alias("_side"), state.alias("_state"),
        F.lit(None).cast(events.schema).alias("_event"))
    none = F.lit(None).cast(walked.schema["_state"].dataType)
    shown = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), none.alias("_state"),
                          F.struct(*[F.col(f"`{c}`") for c in events.columns]).alias("_event"))
    dated = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    both = stored(walked.unionByName(shown.where(dated)).withColumn("_unit", F.date_trunc(unit, "_at")), "events-and-versions")
    earlier = Window.partitionBy("_key").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    units = (both.groupBy("_key", "_unit").agg(F.max_by("_state", F.when(F.col("_side") == 0, F.col("_at"))).alias("_last"))
             .select("_key", "_unit", F.last("_last", True).over(earlier).alias("_before")))
    so_far = Window.partitionBy("_key", "_unit").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("_state", F.last("_state", True).over(so_far)).where("_side = 1").join(units, ["_key", "_unit"])
             .select("_event", F.coalesce("_state", "_before").alias("_state")))
    return found.unionByName(shown.where(~dated).select("_event", "_state")).select("_event.*", "_state.*")
