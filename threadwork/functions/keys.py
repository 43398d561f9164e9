"""Dense surrogate keys in sort order, without a single-partition window.

A global ``row_number()`` moves every row to one task. Instead the rows are
range-partitioned and sorted on the key order, each row takes its position in
its partition, and a tiny table of per-partition counts (one row per
partition, so its size is bounded by the partition count, not the data) gives
each partition its offset. The ranged rows are written once to the shared
checkpoint folder first: range bounds come from sampling, so a recomputation
after a lost executor could otherwise draw other bounds and break density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadwork.session import materialize

_PART, _POS, _OFF = "_key_part", "_key_pos", "_key_offset"


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str = "id",
                     start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order``.

    Rows equal in every order key take consecutive ids in an unspecified
    order. The result does not depend on the input's partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PART).cast("long"), 33)))
    ranged = materialize(ranged, "ranged-keys")
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn(_OFF, F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(_PART, _OFF))
    first = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (first + F.col(_OFF) + F.col(_POS)).cast("long"))
            .drop(_PART, _POS, _OFF))


def next_id(table: DataFrame) -> int:
    """One more than the highest ``id`` (1 for an empty table)."""
    top = table.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1
