"""Streaming jobs over the message feed, where overlapping pulls duplicate and reorder messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake import model
from leadlake.functions import times
from leadlake.jobs import load
from leadlake.operators.replies import is_waiting, get_message_events
from leadlake.session import new_scratch_path, stage, temporary_stages
from leadlake.sources.landed import create_file_stream_reader, stream_landed
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import StoredTable
from leadlake.streaming.ingest import await_all
from leadlake.summaries.keys import KeyIndex
from leadlake.tasks import reply_times
from leadlake.warehouse import WarehouseStore

# Hash buckets per task for the hourly aggregation. Python holds one bucket in memory at a time.
BUNDLES_PER_TASK = 16

_NO_TIMEOUT_STATE_OPTIONS = {
    "outputStructType": reply_times.OUTPUT_SCHEMA,
    "outputMode": "append",
    "timeoutConf": "NoTimeout",
}


def append_messages(
    feed: DataFrame, store: WarehouseStore, every: str | None = None
) -> StreamingQuery:
    """Append each message in the feed exactly once. The table's key index is the only state."""
    key_index = KeyIndex(store.table(model.MESSAGES))

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            load.append_new_keys(key_index, batch, ["feed_no"])
        key_index.source.retire()
        key_index.stored.retire()

    return (
        feed.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{store.path}/_checkpoints/message_feed")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


class HourlyVolume:
    """Deduplicated message counts by hour sent, direction and message type.

    Spark's state store tracks the message IDs, so a micro-batch's cost scales with its own size.
    Each row of ``counts`` records the last batch applied to it, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.counts = StoredTable(
            spark,
            f"{folder}/counts",
            "hour_start_utc timestamp, direction string, message_type string, msg_count bigint, "
            "batch_id bigint",
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        hour = times.hour_start("date_added_utc").alias("hour_start_utc")
        # In a stream, current_timestamp() is the micro-batch time and is stable across replays.
        new_messages = (
            feed.withColumn("batch_time", F.current_timestamp())
            .groupBy("message_id")
            .agg(
                F.min_by(F.struct(hour, "direction", "message_type"), "feed_no").alias(
                    "slot"
                ),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .where(F.col("is_new"))
            .select("slot.*")
        )
        return (
            new_messages.writeStream.outputMode("update")
            .foreachBatch(self._add)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(processingTime=every, availableNow=None if every else True)
            .start()
        )

    def read(self) -> DataFrame:
        return self.counts.read(missing_ok=True).drop("batch_id")

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        group_keys = messages.columns
        valid_rows = messages.dropna(subset=["hour_start_utc", "direction"])
        with temporary_stages(messages.sparkSession):
            # Consume the whole micro-batch even on replay, since that updates the state store.
            new_counts = stage(
                valid_rows.groupBy(*group_keys).agg(F.count("*").alias("msg_count"))
            ).rows
            stored_counts = self.counts.read(missing_ok=True)
            if stored_counts.where(F.col("batch_id") >= batch_id).isEmpty():
                self.counts.replace(
                    stored_counts.unionByName(
                        new_counts.withColumn("batch_id", F.lit(batch_id))
                    )
                    .groupBy(*group_keys)
                    .agg(
                        F.sum("msg_count").alias("msg_count"),
                        F.max("batch_id").alias("batch_id"),
                    )
                )
        self.counts.retire()


class ReplyState:
    """Tracks each conversation's first response and waiting status, regardless of arrival order.

    A late inbound message can make any previously seen outbound message the first response, so
    those timestamps are kept in Spark's state store. A micro-batch only touches the state of its
    own conversations. To handle skew from automated senders, timestamps are pruned in three
    stages: per task, per hour and finally per conversation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.state = PartitionedTable(
            spark,
            f"{folder}/state",
            "conversation_id string, first_inbound_utc timestamp, "
            "first_outbound_after_utc timestamp, response_seconds bigint, "
            "last_inbound_utc timestamp, last_outbound_utc timestamp, is_waiting boolean",
            key="conversation_id",
            time="last_inbound_utc",
        )

    def start(self, feed: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the hourly and per-conversation queries, chained through Parquet files.

        Spark allows only one ``applyInPandasWithState`` per query.
        """
        trigger = {"processingTime": every, "availableNow": None if every else True}
        hours_path = f"{self.folder}/hours"
        hours = self._changed_hours(feed)
        hourly_query = hours.writeStream.trigger(**trigger).start(
            hours_path,
            "parquet",
            checkpointLocation=f"{self.folder}/_checkpoints/hours",
        )
        if not every:
            hourly_query.awaitTermination()
        hourly_stream = (
            create_file_stream_reader(feed.sparkSession, None)
            .schema(hours.schema)
            .parquet(hours_path)
        )
        conversation_query = (
            self._changed_conversations(hourly_stream)
            .writeStream.foreachBatch(self._store)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/_checkpoints/conversations")
        )
        return [hourly_query, conversation_query]

    @staticmethod
    def _changed_hours(feed: DataFrame) -> DataFrame:
        """Return the pruned timestamps for each conversation and hour in a micro-batch.

        Each hourly state update costs a Python call, and an hour with just one outbound timestamp
        has nothing to prune. These timestamps bypass the hourly state and are stored in the
        conversation state instead.
        """
        key = "conversation_id"
        is_inbound = F.col("is_inbound")
        micros = F.col("micros")
        events = get_message_events(feed.where(F.isnotnull(key))).select(
            key,
            F.col("inbound").alias("is_inbound"),
            F.unix_micros("sent_utc").alias("micros"),
        )
        pruned_events = events.mapInPandas(
            reply_times.drop_settled, events.schema
        ).select(
            key,
            (micros - F.pmod(micros, reply_times.HOUR_MICROS)).alias("hour"),
            F.when(is_inbound, micros).alias("inbound"),
            F.when(~is_inbound, micros).alias("outbound"),
        )
        # Avoid built-in streaming aggregations, which would keep state for every hour.
        n_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64(key, "hour"), n_partitions * BUNDLES_PER_TASK)
        hours = pruned_events.groupBy(bucket).applyInArrow(
            reply_times.gather_hours,
            f"{key} string, hour bigint, {reply_times.HOUR_STATE_SCHEMA}",
        )
        is_single_outbound = (F.size("inbound") == 0) & (F.size("outbound") == 1)
        single_outbound_hours = hours.where(is_single_outbound).select(
            key, "inbound", F.array().alias("outbound"), F.col("outbound").alias("lone")
        )
        return (
            hours.where(~is_single_outbound)
            .groupBy(key, "hour")
            .applyInPandasWithState(
                reply_times.remember_hour,
                stateStructType=reply_times.HOUR_STATE_SCHEMA,
                **_NO_TIMEOUT_STATE_OPTIONS,
            )
            .unionByName(single_outbound_hours)
        )

    @staticmethod
    def _changed_conversations(hours: DataFrame) -> DataFrame:
        """Return the updated row for each affected conversation that has an inbound message."""
        key = "conversation_id"
        conversations = hours.groupBy(key).applyInPandasWithState(
            reply_times.remember_conversation,
            stateStructType=reply_times.CONVERSATION_STATE_SCHEMA,
            **_NO_TIMEOUT_STATE_OPTIONS,
        )
        first_inbound = F.array_min("inbound")
        timestamps = {
            "first_inbound_utc": first_inbound,
            "first_outbound_after_utc": F.array_min(
                F.filter("outbound", lambda ts: ts > first_inbound)
            ),
            "last_inbound_utc": F.array_max("inbound"),
            "last_outbound_utc": F.array_max("outbound"),
        }
        response_seconds = times.seconds_between(
            "first_inbound_utc", "first_outbound_after_utc"
        )
        return (
            conversations.where(first_inbound.isNotNull())
            .select(
                key,
                *(
                    F.timestamp_micros(ts).alias(name)
                    for name, ts in timestamps.items()
                ),
            )
            .withColumns(
                {"response_seconds": response_seconds, "is_waiting": is_waiting()}
            )
        )

    def _store(self, updates: DataFrame, _batch_id: int) -> None:
        with temporary_stages(updates.sparkSession):
            self.state.upsert(stage(updates).rows, self.state.key)
        self.state.retire()


def run_stream_append_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's deduplicated messages and return the table with an ``is_new`` flag."""
    feed = stream_landed(spark, f"{data_dir}/message_feed.parquet", model.FEED_SCHEMA)
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    table = store.table(model.MESSAGES)
    existing = table.read()
    append_messages(feed, store).awaitTermination()
    added = table.read_batches(table.current().batches)
    return existing.withColumn("is_new", F.lit(False)).union(
        added.withColumn("is_new", F.lit(True))
    )


def run_stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed and return the deduplicated hourly message counts."""
    feed = stream_landed(spark, f"{data_dir}/message_feed.parquet", model.FEED_SCHEMA)
    volume = HourlyVolume(spark, new_scratch_path(spark, "hourly-volume"))
    volume.start(feed).awaitTermination()
    return volume.read()


def run_stream_reply_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed and return each conversation's first response and waiting status."""
    feed = stream_landed(spark, f"{data_dir}/message_feed.parquet", model.FEED_SCHEMA)
    replies = ReplyState(spark, new_scratch_path(spark, "reply-state"))
    await_all(*replies.start(feed))
    return replies.state.read(missing_ok=True)
