"""Comma-separated lists stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.functions.text import strip_spaces


def explode_list(df: DataFrame, col: str, token_col: str = "token",
                 position_col: str | None = None, sep: str = ",") -> DataFrame:
    """One row per piece of a separated list, trimmed of spaces.

    Pieces are numbered from 1 with empty pieces counted (in ``position_col``
    when given); pieces empty after trimming are dropped, repeats are kept,
    and a NULL list gives no rows. The other columns of ``df`` are kept.
    """
    keep = [c for c in df.columns if c != col]
    pieces = df.select(*keep, F.posexplode(F.split(col, sep, -1)).alias("_pos", "_piece"))
    out = pieces.withColumn(token_col, strip_spaces("_piece")).where(F.length(token_col) > 0)
    if position_col:
        out = out.withColumn(position_col, (F.col("_pos") + 1).cast("int"))
    return out.drop("_pos", "_piece")
