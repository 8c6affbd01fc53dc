"""Exact distinct counts of conversations and contacts, using bitmaps that merge across days.

Each ID is assigned an ordinal in first-seen order, which clusters the IDs of an hour together.
An hourly bitmap is stored as one row per non-empty 64-bit word. Words are merged with ``bit_or``
and counted with ``bit_count`` in ordinary hash aggregates. An isolated ID takes one word rather
than the 4 KB of Spark's fixed-size bitmaps.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import times
from leadlake.functions.rates import total
from leadlake.operators.joins import join_skewed
from leadlake.operators.ranking import add_row_numbers
from leadlake.params import parse_date
from leadlake.session import StagedDataset, stage
from leadlake.sources.lookup import LookupTable
from leadlake.sources.partitioned import PartitionedTable
from leadlake.summaries.base import Summary
from leadlake.warehouse import WarehouseStore

GROUP_COLUMNS = ("hour_start_utc", "direction", "message_type")
BITMAP_WORD_SCHEMA = (
    "hour_start_utc timestamp, direction string, message_type string, of_contacts boolean, "
    "word_no bigint, bits bigint, messages bigint"
)


class ReachBitmaps(Summary):
    """Message counts with conversation and contact bitmaps, per hour, direction and type."""

    def __init__(self, store: WarehouseStore):
        spark = store.spark
        path = f"{store.path}/summaries/reach"
        words = PartitionedTable(
            spark, f"{path}/words", BITMAP_WORD_SCHEMA, "word_no", "hour_start_utc"
        )
        super().__init__(store.table(model.MESSAGES), words)
        self.numbers = LookupTable(spark, f"{path}/numbers", "id string, number bigint")

    def reach(self) -> DataFrame:
        """Return message counts and exact reach per direction by day, week, month and all time.

        Weeks start on Sunday.
        """
        day = times.utc_day("hour_start_utc")
        period_starts = {
            "day": day,
            "week": times.week_start(day),
            "month": F.trunc(day, "month"),
            "all": F.lit(None).cast("date"),
        }
        periods = (
            F.struct(F.lit(name).alias("period"), start.alias("period_start"))
            for name, start in period_starts.items()
        )
        words = self.stored.read().select("*", F.inline(F.array(*periods)))
        return _merge_bitmaps(words, "period", "period_start", "direction")

    def heatmap(
        self, first_day: date | str | None = None, last_day: date | str | None = None
    ) -> DataFrame:
        """Return the ``message_heatmap`` view for an inclusive date range (default: all dates)."""
        since, until = (
            day and datetime.combine(parse_date(day), time_of_day, UTC)
            for day, time_of_day in [(first_day, time.min), (last_day, time.max)]
        )
        time_buckets = {
            "day_of_week": times.utc_weekday("hour_start_utc"),
            "hour_of_day": times.utc_hour("hour_start_utc"),
        }
        words = self.stored.window(since, until).withColumns(time_buckets)
        return _merge_bitmaps(words, "direction", *time_buckets, "message_type")

    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        self.stored.replace(stage(self._words(source.read())).rows, covers=covers)

    def _fold(self, added: DataFrame, source: PartitionedTable, covers: int) -> None:
        # Late-arriving messages just append bitmap words to their hour, which are merged on read.
        self.stored.append(self._words(added), covers=covers)

    def _words(self, messages: DataFrame) -> DataFrame:
        ids = F.array(
            F.concat(F.lit("v"), "conversation_id"), F.concat(F.lit("c"), "contact_id")
        )
        id_counts = stage(
            messages.dropna(subset=["date_added_utc", "direction"])
            .withColumn("hour_start_utc", times.hour_start("date_added_utc"))
            .select(*GROUP_COLUMNS, F.posexplode(ids).alias("kind", "id"))
            .groupBy(*GROUP_COLUMNS, (F.col("kind") == 1).alias("of_contacts"), "id")
            .agg(F.count("*").alias("messages"))
        ).rows
        bit_position = (F.col("number") % 64).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        return (
            join_skewed(
                id_counts, self._numbered(id_counts), "id", GROUP_COLUMNS, "left"
            )
            .groupBy(
                *GROUP_COLUMNS,
                "of_contacts",
                F.shiftright("number", 6).alias("word_no"),
            )
            .agg(F.bit_or(bit_mask).alias("bits"), F.sum("messages").alias("messages"))
        )

    def _numbered(self, id_counts: DataFrame) -> StagedDataset:
        """Map each ID to its permanent ordinal, persisting new assignments before they are used."""
        first_seen = F.min("hour_start_utc").alias("first_seen")
        ids = stage(
            id_counts.dropna(subset="id").groupBy("of_contacts", "id").agg(first_seen)
        )
        existing = stage(self.numbers.find(ids.rows))
        if existing.count == ids.count:
            return existing
        n_assigned = self.numbers.current().notes.get("taken", 0)
        new_ids = ids.rows.join(existing.for_join(existing.rows), "id", "left_anti")
        ranked = add_row_numbers(new_ids, ["of_contacts", "first_seen", "id"], "number")
        new_ordinals = ranked.withColumn("number", F.col("number") + n_assigned)
        written = self.numbers.append(
            new_ordinals, taken=n_assigned + ids.count - existing.count
        )
        return StagedDataset(existing.rows.union(written.rows), ids.count)


def _merge_bitmaps(words: DataFrame, *group_cols: str) -> DataFrame:
    """Union each group's bitmaps and count its messages, distinct conversations and contacts."""
    is_contact = F.col("of_contacts")
    cardinality = F.bit_count("bits")
    return (
        words.groupBy(*group_cols, "of_contacts", "word_no")
        .agg(F.bit_or("bits").alias("bits"), F.sum("messages").alias("messages"))
        .groupBy(*group_cols)
        .agg(
            total(F.when(~is_contact, F.col("messages"))).alias("msg_count"),
            total(F.when(~is_contact, cardinality)).alias("distinct_convs"),
            total(F.when(is_contact, cardinality)).alias("distinct_contacts"),
        )
    )
