"""Every version of each trade with the time it was valid, so that past reports can be rebuilt.

The history is a stored table that later runs extend. All bookings ever seen
are kept beside it: a booking that changed nothing when it came can matter once
an earlier one arrives late. Both tables change in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskbook.schemas import TRADE_COLUMNS
from deskbook.streaming.state import Batch, Tables

VALUES = [c for c in TRADE_COLUMNS if c != "trade_id"]


def trade_versions(bookings: DataFrame) -> DataFrame:
    """The versions of each trade, from one row per trade_id and ``booked_at``.

    A booking starts a version if it is the trade's first or differs from the
    booking before it; ``changed_columns`` names the columns that differ.
    """
    in_order = Window.partitionBy("trade_id").orderBy("booked_at")
    before = F.lag(F.struct(*VALUES)).over(in_order)
    changed = F.array_compact(F.array(*(
        F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(VALUES))))
    versions = (bookings.withColumn("before", before).withColumn("changed_columns", changed)
                .where(F.col("before").isNull() | (F.size("changed_columns") > 0)))
    return versions.select(*TRADE_COLUMNS, F.col("booked_at").alias("valid_from"),
                           F.lead("booked_at").over(in_order).alias("valid_to"), "changed_columns")


def extend_history(ledger: DataFrame, tables: Tables) -> DataFrame:
    """Add the bookings of ``ledger`` that are new to the stored history, and return all of it.

    Rows with equal trade_id and ``booked_at`` are copies and count once. Only
    trades with new bookings are worked out again; the others are carried over.
    A ledger without anything new leaves the tables as they are.
    """
    before = tables.latest()
    batch = Batch(tables, before.batch + 1)
    new = ledger.select(*TRADE_COLUMNS, "booked_at").dropDuplicates(["trade_id", "booked_at"])
    if not before.folders:
        _, _, bookings = batch.append("bookings", new)
        batch.replace("history", trade_versions(bookings))
    else:
        new = new.join(tables.read("bookings", before).select("trade_id", "booked_at"), ["trade_id", "booked_at"], "left_anti")
        added, _, bookings = batch.append("bookings", new.select(*TRADE_COLUMNS, "booked_at"))
        if added.isEmpty():
            return tables.read("history", before)
        touched = added.select("trade_id").distinct()
        kept = tables.read("history", before).join(touched, "trade_id", "left_anti")
        batch.replace("history", kept.unionByName(trade_versions(bookings.join(touched, "trade_id", "left_semi"))))
    batch.commit()
    return tables.read("history")


def as_of(history: DataFrame, moment) -> DataFrame:
    """The blotter as it stood at ``moment``: the one valid version of every trade booked by then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))).select(
        TRADE_COLUMNS)
