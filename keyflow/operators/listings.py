"""The current state and the history of each listing, from the messages about it.

A listing is a topic and a message key.  A message without a value withdraws it,
and one with a neighbourhood and a price states them; other messages say nothing.
Messages of a listing are ordered by time, then partition, then offset, however late
and in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.records import with_event_fields

LISTING = ["topic", "msg_key"]
ORDER = ["msg_ts", "msg_partition", "msg_offset"]
STATE = ["neigh_key", "price", "withdrawn"]


def listing_messages(feed: DataFrame) -> DataFrame:
    """The messages that set or withdraw a listing: its key, the order columns and the state."""
    rows = with_event_fields(feed).withColumn("withdrawn", F.col("msg_value").isNull())
    stated = F.col("neigh_key").isNotNull() & F.col("price").isNotNull()
    return rows.where(F.col("msg_key").isNotNull() & (F.col("withdrawn") | stated)).select(*LISTING, *ORDER, *STATE)


def _newest(messages: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in [*ORDER, *STATE] if c not in keys]
    newest = messages.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("newest"))
    return newest.select(*keys, "newest.*").select(*LISTING, *ORDER, *STATE)


def newest_states(messages: DataFrame) -> DataFrame:
    """The newest message of each listing, withdrawals included, so that late ones do not revive it."""
    return _newest(messages, LISTING)


def states_by_time(messages: DataFrame) -> DataFrame:
    """One message for each listing and time: of equal times the one with the largest partition and offset."""
    return _newest(messages, [*LISTING, "msg_ts"])


def current_listings(newest: DataFrame) -> DataFrame:
    """The listings that are not withdrawn, from :func:`newest_states`."""
    return newest.where(~F.col("withdrawn")).select(*LISTING, "neigh_key", "price", "msg_ts")


def listing_periods(states: DataFrame) -> DataFrame:
    """Periods in which a listing's neighbourhood and price stayed the same, from :func:`states_by_time`.

    ``valid_to`` is the start of the listing's next period or its withdrawal, null
    for the state that still holds.
    """
    by_time = Window.partitionBy(*LISTING).orderBy("msg_ts")
    state = F.struct(*STATE)
    starts = states.withColumn("before", F.lag(state).over(by_time)).where(~F.col("before").eqNullSafe(state))
    closed = starts.withColumn("valid_to", F.lead("msg_ts").over(by_time)).where(~F.col("withdrawn"))
    return closed.select(*LISTING, "neigh_key", "price", F.col("msg_ts").alias("valid_from"), "valid_to")
