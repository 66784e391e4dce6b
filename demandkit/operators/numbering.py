"""Consecutive numbering (1..N in a total order) without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the ordering (Spark samples the keys,
so one hot key value is spread over several partitions), each row records its
partition and position, the tagged rows are checkpointed to the shared
checkpoint folder so the positions are fixed even if an executor is lost, and
a table of per-partition offsets, one row per partition, is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import checkpoint_dir

_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"


def with_consecutive_ids(df: DataFrame, order: list[Column | str], name: str,
                         start: Column | int = 1) -> DataFrame:
    """Add ``name`` = ``start`` + 0-based position of the row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
        .checkpoint(eager=True)
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col.cast("long") + F.col(_OFFSET) + position).cast("long"))
        .drop(_PART, _POS, _OFFSET)
    )


def dense_index(df: DataFrame, column: str, name: str, start: int = 0) -> DataFrame:
    """Number the distinct non-NULL values of ``column`` in ascending order from ``start``.

    Returns one row per distinct value: ``column``, ``name``.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return with_consecutive_ids(values, [F.col(column)], name, start=start)
