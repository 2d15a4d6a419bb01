"""Sessions: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.joins import CROWD, crowded_keys

#: Seconds of a crowded user's events that are put in order by one task.
STRETCH = 30 * 86_400


def session_starts(events: DataFrame, user: str, time: str, pause: int, stretch: int | None = STRETCH) -> DataFrame:
    """``events`` with ``started_at``: the time of the first event in each event's session.

    An event more than ``pause`` after the user's last one starts a session.  A user's events
    are put in order in stretches of time, so one who has most of all events is spread over
    many tasks.  One small row for each stretch, with its last event and last start, links a
    stretch to those before it.  Without a ``stretch``, all events of a user are put in order
    by one task, which leaves them dealt by user.  Rows without a user or time are left out.
    """
    if stretch is None:
        whole = Window.partitionBy(user).orderBy(time)
        last = F.lag(time).over(whole)
        first = F.when(last.isNull() | (F.col(time) - last > pause), F.col(time))
        started = F.last("_first", ignorenulls=True).over(whole.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        known = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
        return known.withColumn("_first", first).withColumn("started_at", started).drop("_first")
    rows = events.where(F.col(time).isNotNull()).withColumn("_stretch", F.floor(F.col(time) / stretch))
    ordered = Window.partitionBy(user, "_stretch").orderBy(time)
    gap = F.col(time) - F.lag(time).over(ordered)
    # where a stretch begins is not known to start a session until the stretch before is
    begun = F.last(F.when(F.col("_gap") > pause, F.col(time)), ignorenulls=True)
    marked = rows.withColumn("_gap", gap).withColumn("_begun", begun.over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)))

    earlier = Window.partitionBy(user).orderBy("_stretch")
    stretches = rows.groupBy(user, "_stretch").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    fresh = F.col("_first") - F.coalesce(F.lag("_last").over(earlier), F.col("_first") - pause - 1) > pause
    last_begun = marked.groupBy(user, "_stretch").agg(F.max("_begun").alias("_inner"))
    known = stretches.withColumn("_new", F.when(fresh, F.col("_first"))).join(last_begun, [user, "_stretch"])
    before = F.last(F.coalesce("_inner", "_new"), ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    open_since = known.select(user, "_stretch", F.coalesce(F.col("_new"), before).alias("_open"))
    return marked.join(open_since, [user, "_stretch"]).withColumn("started_at", F.coalesce("_begun", "_open")).drop("_stretch", "_gap", "_begun", "_open")


def sessions(
    events: DataFrame, user: str, time: str, item: str, pause: int, items: str, stretch: int = STRETCH, times: str | None = None, crowd: int = CROWD
) -> DataFrame:
    """``user, started_at, ended_at, n`` and the number of distinct ``item`` values, as ``items``, of every session.

    A row stands for as many events as the column ``times`` says, by default for one.  Events
    are dealt by user once and counted there; only users with more than ``crowd`` rows are cut
    into stretches.
    """
    counted = events.select(user, time, item, (F.col(times) if times else F.lit(1)).alias("times"))

    crowded = crowded_keys(counted, user, crowd)
    few = counted if crowded is None else counted.join(crowded, user, "left_anti")
    whole = _sums_in_place(session_starts(few, user, time, pause, None), user, time, item, items)
    if crowded is None:
        return whole
    many = session_starts(counted.join(crowded, user, "left_semi"), user, time, pause, stretch)
    each = many.groupBy(user, "started_at", item).agg(F.max(time).alias("last"), F.sum("times").alias("n"))
    return whole.unionByName(each.groupBy(user, "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("n"), F.count(item).alias(items)))


def _sums_in_place(started: DataFrame, user: str, time: str, item: str, items: str) -> DataFrame:
    """The sums of sessions whose events are dealt by user, from one more sort inside each task.

    Nearly every session may be a single event, and then aggregates would hold all events of a
    task in memory several times.
    """
    session = Window.partitionBy(user, "started_at")
    by_item = session.orderBy(item)
    # items are ranked from 1, a missing one first
    ranked = started.withColumns({"_row": F.row_number().over(by_item), "_rank": F.dense_rank().over(by_item)})
    distinct = F.max("_rank").over(session) - F.max(F.col(item).isNull().cast("int")).over(session)
    sums = {"ended_at": F.max(time).over(session), "n": F.sum("times").over(session), items: distinct.cast("long")}
    return ranked.withColumns(sums).where("_row = 1").select(user, "started_at", *sums)
