"""Forward-fill a label from the first row of a block to its remaining rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each window partition holds at most 2**CHUNK_BITS rows of a file.
CHUNK_BITS = 14


def fill_down(rows: DataFrame, column: str, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Forward-fill nulls in ``column`` within each ``source_file``, ordered by ``row_idx``.

    Adds ``block_row_idx``, the index of the row that supplied the label.

    Partitioning the window by file alone would put a very large file in a single task. Instead,
    files are split into chunks that are filled independently. Rows before a chunk's first label
    are filled from a second window, which has one row per chunk.
    """
    chunk_keys = ["source_file", "chunk"]
    label = F.when(
        F.col(column).isNotNull(), F.struct("row_idx", F.col(column).alias("text"))
    )
    chunked = rows.withColumns(
        {"chunk": F.shiftright("row_idx", chunk_bits), "label": label}
    )

    file_window = Window.partitionBy("source_file").orderBy("chunk")
    preceding_chunks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    inherited_labels = (
        chunked.groupBy(chunk_keys)
        .agg(F.max("label").alias("label"))
        .select(
            *chunk_keys,
            F.last("label", ignorenulls=True).over(preceding_chunks).alias("inherited")
        )
        .filter(F.col("inherited").isNotNull())
    )

    chunk_window = (
        Window.partitionBy(chunk_keys)
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_label = F.coalesce("label", "inherited")
    return (
        chunked.withColumn(
            "label", F.last("label", ignorenulls=True).over(chunk_window)
        )
        .join(inherited_labels, chunk_keys, "left")
        .withColumns(
            {column: filled_label["text"], "block_row_idx": filled_label["row_idx"]}
        )
        .select(*rows.columns, "block_row_idx")
    )
