"""Stream deduplication by sequence number, using one bit of state per number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.streaming.job import Job

# Spark's bitmap aggregates hold 2^15 bits.
_BLOCK_BITS = 15


class BitmapDeduplicator:
    """Deduplicate on the integer ``column``, with one bitmap per block of values. Rows sharing a value must be identical."""

    def __init__(self, job: Job, name: str, column: str):
        self._column = column
        self._blocks = job.state(
            name, "_block BIGINT, _seen BINARY, _had_repeats BOOLEAN", ["_block"]
        )

    def admit(self, df: DataFrame, batch: str) -> DataFrame:
        """Record the batch's sequence numbers and return one row for each number not seen before.

        Duplicates are detected from the bitmaps alone, so a batch without duplicates is never shuffled.
        """
        with_block_df = df.withColumn("_block", F.shiftright(self._column, _BLOCK_BITS))
        bit_position = F.pmod(self._column, F.lit(1 << _BLOCK_BITS))
        block_keys_df = with_block_df.select("_block").distinct()
        stored_bitmaps_df = self._blocks.read(
            before=batch, matching=block_keys_df
        ).drop("_had_repeats")
        batch_bitmaps_df = with_block_df.groupBy("_block").agg(
            F.bitmap_construct_agg(bit_position).alias("_seen"),
            F.count("*").alias("_rows"),
        )
        merged_bitmap = F.bitmap_or_agg("_seen")
        updated_bitmaps_df = (
            batch_bitmaps_df.unionByName(
                stored_bitmaps_df.withColumn("_rows", F.bitmap_count("_seen"))
            )
            .groupBy("_block")
            .agg(
                merged_bitmap.alias("_seen"),
                (F.bitmap_count(merged_bitmap) < F.sum("_rows")).alias("_had_repeats"),
            )
        )
        self._blocks.write(updated_bitmaps_df, batch)
        if (
            self._blocks.written_by(batch, block_keys_df)
            .where("_had_repeats")
            .isEmpty()
        ):
            return df
        bitmap_byte = F.conv(
            F.hex(
                F.substring("_seen", F.shiftright(bit_position, 3).cast("int") + 1, 1)
            ),
            16,
            10,
        ).cast("int")
        is_seen = F.getbit(bitmap_byte, (bit_position % 8).cast("int")).eqNullSafe(1)
        unseen_df = with_block_df.join(stored_bitmaps_df, "_block", "left").where(
            ~is_seen
        )
        return unseen_df.dropDuplicates(["_block", self._column]).select(*df.columns)
