"""Filter Parquet rows by position (file and row index) to avoid shuffling full rows.

A job selects rows using a few columns, then reads the remaining columns without a shuffle::

    latest_df = first_per_key(with_row_positions(table.read()), ["id"], F.desc("time"))
    latest = RowPositionBitmap(latest_df)
    latest.within(table.read(latest.files)).show()
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    floor,
    getbit,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from marklake.functions.conditions import is_true
from marklake.operators.keyed import broadcast_if_small
from marklake.sources.scratch import checkpoint

_ROWS_PER_WORD = 64
_ROWS_PER_BLOCK = 4096


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's file path (``_file``) and row index (``_index``) to a Parquet scan."""
    metadata = col("_metadata")
    return scan_df.withColumns(
        {"_file": metadata.file_path, "_index": metadata.row_index}
    )


class RowPositionBitmap:
    """Bitmap of positions from ``with_row_positions``, with their ``files`` and row ``count``.

    Each position is one bit in a block of consecutive rows. The blocks are broadcast when there
    are few enough (up to about 400 million rows); otherwise a regular shuffle join is used.
    """

    def __init__(self, positions_df: DataFrame):
        block, word, bit = _bitmap_address()
        words_df = positions_df.groupBy(
            "_file", block.alias("_block"), word.alias("word")
        ).agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("bits")
        )
        blocks_df = checkpoint(
            words_df.groupBy("_file", "_block").agg(
                map_from_entries(collect_list(struct("word", "bits"))).alias("_words"),
                F.sum(bit_count("bits")).alias("rows"),
            )
        )
        file_stats = blocks_df.groupBy("_file").agg(F.sum("rows"), count("*")).collect()
        self.files = sorted(path for path, _, _ in file_stats)
        self.count = sum(num_rows for _, num_rows, _ in file_stats)
        self._blocks = broadcast_if_small(
            blocks_df.drop("rows"), sum(num_blocks for _, _, num_blocks in file_stats)
        )

    def within(self, scan_df: DataFrame) -> DataFrame:
        """Return the rows whose positions are in the bitmap."""
        return self._marked(scan_df).filter("_is_chosen").drop("_is_chosen")

    def outside(self, scan_df: DataFrame) -> DataFrame:
        """Return the rows whose positions are not in the bitmap."""
        return self._marked(scan_df).filter(~col("_is_chosen")).drop("_is_chosen")

    def _marked(self, scan_df: DataFrame) -> DataFrame:
        block, word, bit = _bitmap_address()
        is_bit_set = is_true(getbit(try_element_at("_words", word), bit) == 1)
        return (
            with_row_positions(scan_df)
            .withColumn("_block", block)
            .join(self._blocks, ["_file", "_block"], "left")
            .withColumn("_is_chosen", is_bit_set)
            .drop("_file", "_index", "_block", "_words")
        )


def _bitmap_address() -> tuple[Column, Column, Column]:
    """Return a row's block index, word index within the block and bit offset within the word."""
    index = col("_index")
    word = floor(index % _ROWS_PER_BLOCK / _ROWS_PER_WORD).cast("tinyint")
    return floor(index / _ROWS_PER_BLOCK), word, (index % _ROWS_PER_WORD).cast("int")
