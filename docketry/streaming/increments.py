"""Exactly-once writes of streaming micro-batches to a store.

Court records can arrive months late and must still be counted, so no job here uses a watermark.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from docketry.sources.files import Location
from docketry.sources.store import Snapshot, Transaction


def publish_micro_batches(
    stream: DataFrame,
    location: str,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with ``process_batch`` and commits it together with its batch ID.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise it processes the
    available data and stops. If it stops between the store's commit and Spark's, the replayed batch is not applied
    again. The streaming checkpoint is stored under ``location``, which is owned by the first stream that writes to
    it: a different ``stream_name`` raises ``ValueError``.
    """
    checkpoint_root = f"{location}/_streams"
    existing_streams = Location(stream.sparkSession, checkpoint_root).names()
    if other_streams := [name for name in existing_streams if name != stream_name]:
        raise ValueError(
            f"{location} is already fed by the stream of {other_streams[0]}."
        )
    if not existing_streams and Snapshot(stream.sparkSession, location).increments:
        raise ValueError(
            f"{checkpoint_root} is gone, so it is not known which files are included. Start a new location."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        transaction = Transaction(batch_df.sparkSession, location)
        if batch_id < transaction.increments:
            # A replayed batch must still be consumed, or a streaming aggregation would not rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(batch_df, transaction)
        transaction.increments = batch_id + 1
        transaction.commit()

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{checkpoint_root}/{stream_name}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. This aggregation combines them before the
    shuffle: Spark assigns one timestamp per micro-batch, so a row is new if all its duplicates share a timestamp.
    """
    timestamped = stream.withColumn("_increment", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_increment") == F.max("_increment")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
