"""Near-real-time order snapshots: landed feeds read as streams and merged per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.plans import ingest
from tidemart.sources.schemas import BROKER_FEED, ORDER_FEED
from tidemart.streaming.store import KeyedLog


def _schema_of(spark: SparkSession, flatten: Callable[[DataFrame], DataFrame], raw: T.StructType) -> T.StructType:
    return flatten(spark.createDataFrame([], raw)).schema


def seller_log(spark: SparkSession, root: str) -> KeyedLog:
    """Change log of flattened seller order versions, keyed by o_id."""
    return KeyedLog(spark, root, _schema_of(spark, ingest.flatten_seller_orders, ORDER_FEED), ["o_id"],
                    ingest.merge_orders)


def broker_log(spark: SparkSession, root: str) -> KeyedLog:
    """Change log of flattened broker order versions, keyed by o_id."""
    return KeyedLog(spark, root, _schema_of(spark, ingest.flatten_broker_orders, BROKER_FEED), ["o_id"],
                    ingest.merge_orders)


def feed_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int = 1000,
                fmt: str = "json") -> DataFrame:
    """A landed feed folder read as a file stream with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).format(fmt).load(landing))


def run_available(stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None):
    """Run ``per_batch`` on every micro-batch of what is available now, then stop.

    The checkpoint records finished batches; a restarted run resumes after
    the last committed one and replays at most the batch that was in flight.
    """
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def stream_upsert(stream: DataFrame, log: KeyedLog, flatten: Callable[[DataFrame], DataFrame],
                  checkpoint: str, compact_every: int = 20) -> None:
    """Merge a stream of landed order versions into ``log``, one delta per micro-batch.

    Every ``compact_every`` batches the deltas are folded into a new base,
    so reading the current snapshot never has to merge more than that many
    deltas on top of the base.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_id, flatten(batch))
        log.compact_if_due(compact_every)
    run_available(stream, per_batch, checkpoint).awaitTermination()


def seller_stream_columns(df: DataFrame) -> DataFrame:
    return df.select(*ingest.SELLER_COLUMNS)


def broker_stream_columns(df: DataFrame) -> DataFrame:
    return df.select(*ingest.BROKER_COLUMNS)


def tag_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumn("feed", F.lit(feed))
