"""Plan helpers: size-checked broadcast, written intermediates, distributed row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wordloom.session import checkpoint_root, scratch_path

# A side is broadcast only when it provably has at most this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Counting runs one cheap job over the small side.  Beyond ``max_rows`` the
    frame is returned unchanged and the join falls back to a shuffled join
    (which adaptive execution may still turn into a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: later uses read the files, whichever executors are lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_partition_seq(df: DataFrame, part_col: str = "part", seq_col: str = "seq") -> DataFrame:
    """Add each row's partition number and its 1-based position in it.

    Narrow: uses the partition id and the row index encoded in
    ``monotonically_increasing_id`` (partition id in the upper 31 bits).
    """
    mono = F.monotonically_increasing_id()
    return (df.withColumn(part_col, F.spark_partition_id())
              .withColumn(seq_col, (mono - F.shiftleft(F.col(part_col).cast("bigint"), 33)) + F.lit(1)))


def with_global_seq(df: DataFrame, order_cols: list, seq_col: str = "seq") -> DataFrame:
    """Number rows 1..n in total ``order_cols`` order without a single-task window.

    The frame is range-partitioned and sorted, each partition numbers its rows
    locally, and a per-partition offset (one row per partition, so its size is
    bounded by the partition count) is added back.
    """
    checkpoint_root(df.sparkSession)
    # Positions come from a non-deterministic expression, so the numbered
    # frame is written out once (reliable checkpoint) and read by both uses.
    sorted_df = with_partition_seq(df.orderBy(*order_cols), "_part", "_local").checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = (sorted_df.join(F.broadcast(offsets), "_part")
           .withColumn(seq_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
           .drop("_part", "_local", "_offset"))
    return out
