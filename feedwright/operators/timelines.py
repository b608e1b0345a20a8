"""Skew-tolerant lag, lead and running counts over each key's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwright.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"

# Blocks are hash-partitioned across tasks, so balancing the load requires several blocks per task.
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by ``time``, with ``tie`` as the tiebreaker.

    Call ``cut`` first to split each key's rows into blocks; the other methods expect its output. One window
    runs within each block, and a second links a key's blocks through their boundary rows. For any key, a
    task therefore needs only one block, or two rows from each block.
    """

    keys: tuple[str, ...]
    time: str
    tie: str

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition rows and add a block ID. Blocks are similar in size even if many rows share a timestamp."""
        num_blocks = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(num_blocks, *self.keys, self.time, self.tie)
        return partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id())

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``value`` from the previous row with the same key, or null for the first row."""
        return self._with_neighbour(df, output_col, value, 1)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``value`` from the next row with the same key, or null for the last row."""
        return self._with_neighbour(df, output_col, value, -1)

    def with_running_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        block_window = self._within_block()
        boundary_window = self._across_blocks()
        local_counts = df.withColumns(
            {
                "_local": F.count_if(condition).over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_edge": F.lead(F.lit(True)).over(block_window).isNull(),
            }
        )
        prior_blocks_total = F.when(
            F.col("_edge"),
            F.sum("_local").over(
                boundary_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        offset = F.max("_before").over(Window.partitionBy(*self.keys, BLOCK_COLUMN))
        running_counts = local_counts.withColumn(
            "_before", prior_blocks_total
        ).withColumn(output_col, F.col("_local") + F.zeroifnull(offset))
        return running_counts.select(*df.columns, output_col)

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: Column, offset: int
    ) -> DataFrame:
        block_window = self._within_block()
        # Wrap the value in a struct to distinguish a null value from a missing row.
        wrapped = df.withColumn("_own", F.struct(value.alias("value")))
        local_neighbour = F.lag("_own", offset).over(block_window)
        opposite_neighbour = F.lag("_own", -offset).over(block_window)
        flagged = wrapped.withColumns(
            {
                "_near": local_neighbour,
                "_edge": local_neighbour.isNull() | opposite_neighbour.isNull(),
            }
        )
        neighbour = F.coalesce(
            "_near", F.lag("_own", offset).over(self._across_blocks())
        )
        return flagged.select(*df.columns, neighbour["value"].alias(output_col))

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.time, self.tie)

    def _across_blocks(self) -> WindowSpec:
        """Return a window with each key's boundary rows in one partition and all other rows partitioned by block."""
        interior_block = F.when(~F.col("_edge"), F.col(BLOCK_COLUMN))
        return Window.partitionBy(*self.keys, "_edge", interior_block).orderBy(
            self.time, self.tie
        )
