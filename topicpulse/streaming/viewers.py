"""What a viewer who joins midway receives: the histogram once, then every change.

The changelog is followed as a stream. Updates before the time of joining make
up the snapshot, later ones the changes of their second, so nothing falls
between the two or into both. A second is sent once updates
``late_seconds`` newer have come; one that comes later still counts in the first
second not yet sent, unless its name has had a newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators.histogram import tick_of, update_json_batches
from topicpulse.session import staged
from topicpulse.sources.topics import count_updates, stream_topic
from topicpulse.streaming.levels import read_latest, write_batch

_MESSAGES = "kind string, tick timestamp, name string, count bigint"
_SECOND = 1_000_000


def _send(spark: SparkSession, out_dir: str, batch_id: int, joined: int, since: int, upto: int) -> None:
    """Send a batch's waiting updates of the seconds before ``upto``; those before ``since`` are sent.

    Reads only what earlier batches wrote and this one's waiting updates, so it can be repeated.
    """
    upto = max(since, upto) if upto > joined else since
    due = spark.read.parquet(f"{out_dir}/waiting/batch_id={batch_id}").where(F.unix_micros("tick") < upto)
    known = read_latest(spark, f"{out_dir}/known", batch_id).select("name", F.col("order").alias("known"))
    newer = F.col("known").isNull() | (F.col("order") > F.col("known"))
    due = staged(spark, due.join(known, "name", "left").where(newer).drop("known"), "viewer-updates")
    early = F.unix_micros("tick") < joined
    kind, tick = F.when(early, "snapshot").otherwise("change"), F.when(early, F.timestamp_micros(F.lit(joined))).otherwise(F.col("tick"))
    due.select(kind.alias("kind"), tick.alias("tick"), "name", "count").write.mode("overwrite").parquet(f"{out_dir}/messages/batch_id={batch_id}")
    sent = spark.read.schema(_MESSAGES).parquet(f"{out_dir}/messages/batch_id={batch_id}")
    # The snapshot goes out before the changes of the second in which the viewer joined.
    arrays = [update_json_batches(sent.where(F.col("kind") == k)).select(F.lit(k).alias("kind"), "tick", "value") for k in ("snapshot", "change")]
    arrays[0].unionByName(arrays[1]).write.mode("overwrite").parquet(f"{out_dir}/json/batch_id={batch_id}")
    write_batch(spark, f"{out_dir}/known", batch_id, due)
    spark.range(1).select(F.lit(upto).alias("upto")).write.mode("overwrite").parquet(f"{out_dir}/sent/batch_id={batch_id}")


def run_viewer_session(
    spark: SparkSession,
    source: str,
    out_dir: str,
    joined: dt.datetime,
    late_seconds: int = 60,
    final: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Send what ``source`` holds now to a viewer who joined at ``joined`` (UTC), then stop.

    ``out_dir`` receives ``messages/`` ``(kind, tick, name, count)`` and
    ``json/`` ``(kind, tick, value)``, where the snapshot and every second's
    changes are one array each. Calling again with the same ``out_dir`` goes on
    where the last run stopped; ``final`` also sends the last seconds.
    """
    start = int(joined.replace(tzinfo=dt.UTC).timestamp()) * _SECOND
    before = -(1 << 62)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, since = batch.sparkSession, before
        updates = count_updates(batch).select("name", "count", "order", tick_of(F.col("ts")).alias("tick"))
        if batch_id:
            since = session.read.parquet(f"{out_dir}/sent/batch_id={batch_id - 1}").first()["upto"]
            held = session.read.parquet(f"{out_dir}/waiting/batch_id={batch_id - 1}").where(F.unix_micros("tick") >= since)
            if since > start:
                updates = updates.withColumn("tick", F.greatest("tick", F.timestamp_micros(F.lit(since))))
            updates = updates.unionByName(held)
        # Of a name's updates before the viewer joined, only the last is ever sent.
        second = F.greatest(F.col("tick"), F.timestamp_micros(F.lit(start - _SECOND)))
        latest = updates.groupBy("name", second.alias("tick")).agg(F.max_by(F.struct("count", "order"), "order").alias("u"))
        latest.select("name", "tick", "u.count", "u.order").write.mode("overwrite").parquet(f"{out_dir}/waiting/batch_id={batch_id}")
        newest = _newest(session, out_dir, batch_id)
        upto = before if newest is None else newest - late_seconds * _SECOND
        _send(session, out_dir, batch_id, start, since, upto)

    query = (
        stream_topic(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/viewer")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if final:
        last = spark.read.parquet(f"{out_dir}/sent").agg(F.max("batch_id")).first()[0]
        since = before if last == 0 else spark.read.parquet(f"{out_dir}/sent/batch_id={last - 1}").first()["upto"]
        _send(spark, out_dir, last, start, since, max(start, _newest(spark, out_dir, last) or start) + _SECOND)


def _newest(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """The latest second among the waiting updates, in microseconds."""
    return spark.read.parquet(f"{out_dir}/waiting/batch_id={batch_id}").agg(F.unix_micros(F.max("tick"))).first()[0]
