"""Trailing-window counts of the names in the record stream.

Each name occurrence at time t adds one at t and takes it back at
t + window, so a name's count at time T covers the window (T - window, T].
At equal times every expiry comes before every arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.names import stream_names
from topicpulse.functions.text import field, split_fields
from topicpulse.operators.histogram import tick_of
from topicpulse.operators.ordered import running_sums
from topicpulse.schema import NAMES_FIELD
from topicpulse.session import staged


def message_names(value: Column) -> Column:
    """Names of a record message, lower-cased as the stream counts them.

    Messages with fewer than 24 fields or an empty names field give none.
    """
    fields = split_fields(value)
    names = field(fields, NAMES_FIELD)
    usable = (F.size(fields) >= NAMES_FIELD + 1) & (names != "")
    return F.when(usable, stream_names(names)).otherwise(F.array().cast("array<string>"))


def name_occurrences(records: DataFrame) -> DataFrame:
    """``(key, name, ts)``: one row per name occurrence in each message.

    ``records`` is a decoded record stream ``(key, value, ts, ...)``; batch
    and streaming frames both work, as this step is stateless.
    """
    return records.select("key", F.explode(message_names(F.col("value"))).alias("name"), "ts")


def _window_interval(window_seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(window_seconds)} SECONDS")


def count_events(occurrences: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """``(name, ts, delta)``: +1 at each occurrence and -1 one window later."""
    return occurrences.select(
        "name",
        F.explode(
            F.array(
                F.struct(F.col("ts").alias("ts"), F.lit(1).alias("delta")),
                F.struct((F.col("ts") + _window_interval(window_seconds)).alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("name", "e.ts", "e.delta")


def trailing_count_log(
    occurrences: DataFrame, window_seconds: int = 3600, bucket_seconds: int = 3600
) -> DataFrame:
    """``(name, ts, delta, count)``: the trailing-window changelog.

    ``count`` is the name's running sum of ``delta`` in (ts, delta) order,
    so it never goes negative and ends at 0. The running sum is split into
    ``bucket_seconds`` time buckets per name, so a very frequent name is
    spread over many tasks instead of one.
    """
    events = count_events(occurrences, window_seconds)
    bucket = F.floor(F.unix_micros("ts") / (bucket_seconds * 1_000_000))
    return running_sums(
        events, ["name"], [F.col("ts").asc(), F.col("delta").asc()], "delta", bucket, "count"
    ).select("name", "ts", F.col("delta").cast("int").alias("delta"), "count")


def _hours(ts: str, window_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (int(window_seconds) * 1_000_000))


def log_corrections(log: DataFrame, occurrences: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """``(action, name, ts, delta, count)``: how further ``occurrences`` change a changelog.

    ``log`` lacks the occurrences ``(name, ts)``. One at t changes only rows of
    its name from t to t + window, so just these stretches are counted anew, in
    windows of their own: a busy name is spread over many tasks. Rows that no
    longer hold come with ``remove``, those that take their place with ``add``.
    """
    def both(column: Column, step: int) -> Column:
        return F.explode(F.array(column, column + step)).alias("stretch")

    at = _hours("ts", window_seconds)
    touched = staged(log.sparkSession, occurrences.select("name", both(at, 1)).distinct(), "touched-stretches")
    counted = touched.select("name", both(F.col("stretch"), -1)).distinct()
    stretched = log.withColumn("stretch", at)
    known = stretched.where("delta = 1").join(counted, ["name", "stretch"], "left_semi").select("name", "ts")
    fresh = trailing_count_log(known.unionByName(occurrences.select("name", "ts")), window_seconds)
    fresh = fresh.withColumn("stretch", at).join(touched, ["name", "stretch"], "left_semi")
    old = stretched.join(touched, ["name", "stretch"], "left_semi")
    signed = fresh.withColumn("sign", F.lit(1)).unionByName(old.select(*fresh.columns).withColumn("sign", F.lit(-1)))
    return net_corrections(signed)


def net_corrections(signed: DataFrame) -> DataFrame:
    """``(action, name, ts, delta, count)`` of changelog rows with a ``sign``; opposite ones cancel out."""
    net = signed.groupBy("name", "ts", "delta", "count").agg(F.sum("sign").alias("sign")).where("sign != 0")
    return net.select(F.when(F.col("sign") > 0, "add").otherwise("remove").alias("action"), "name", "ts", "delta", "count")


def corrected_log(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """The changelog after its corrections. No two rows of a changelog are equal."""
    row = ["name", "ts", "delta", "count"]
    kept = log.join(corrections.where("action = 'remove'"), row, "left_anti")
    return kept.select(*row).unionByName(corrections.where("action = 'add'").select(*row))


def trailing_tick_counts(
    occurrences: DataFrame, window_seconds: int = 3600, tick_seconds: int = 1, bucket_seconds: int = 3600
) -> DataFrame:
    """``(tick, name, count)``: each name's trailing count at the end of every
    tick in which it has an arrival or an expiry.

    The count after a tick's last event is the running sum of the name's
    net change per tick, whatever the order inside the tick, so the +1/-1
    events are first summed per ``(name, tick)`` (a partial aggregate that
    combines a busy name's events before the shuffle) and the running sum
    runs over those sums instead of over every event. Equal to the last
    changelog count of each name and tick.
    """
    events = count_events(occurrences, window_seconds)
    net = events.groupBy(tick_of(F.col("ts"), tick_seconds).alias("tick"), "name").agg(F.sum("delta").alias("net"))
    bucket = F.floor(F.unix_seconds("tick") / bucket_seconds)
    return running_sums(net, ["name"], [F.col("tick").asc()], "net", bucket, "count").select("tick", "name", "count")


def log_updates(log: DataFrame) -> DataFrame:
    """The changelog as updates ``(name, count, ts, order)``.

    Within one instant expiries come first and count down, arrivals follow
    and count up, so ``(ts, delta, delta * count)`` orders a name's rows.
    """
    return log.select(
        "name", "count", "ts", F.struct("ts", "delta", (F.col("delta") * F.col("count")).alias("step")).alias("order")
    )


def hourly_top_names(occurrences: DataFrame, n: int = 10, window_seconds: int = 3600) -> DataFrame:
    """``(hour, name, count, position)``: at each full hour H the top n names
    by occurrences in (H - window, H], count descending then name.

    An occurrence at t counts for the hours H with t <= H < t + window; with
    the default one-hour window that is the single hour t rounded up.
    """
    hour_micros = 3_600_000_000
    micros = F.unix_micros("ts")
    first_hour = F.ceil(micros / F.lit(hour_micros))
    spans = window_seconds // 3600
    if window_seconds % 3600:
        raise ValueError("window must be a whole number of hours")
    hours = occurrences.select(
        "name",
        F.explode(F.sequence(first_hour, first_hour + (spans - 1))).alias("h"),
    ).where(F.col("h") * hour_micros - micros < window_seconds * 1_000_000)
    counts = hours.groupBy("h", "name").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("h").orderBy(F.col("count").desc(), F.col("name").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "name", "count", "position")
    )
