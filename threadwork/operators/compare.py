"""What changed between two stored versions of the forum, as a feed for downstream copies.

Versions share every file that no change touched. Only the other files are
read and compared, so the work follows the changes and not the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.sources.store import TableStore

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, change, changed_columns`` and the new values of rows that differ.

    Rows pair up by id, and identical repeated rows count once. The values of
    removed rows are NULL. NULL equals only NULL.
    """
    values = [c for c in old.columns if c != "id"]
    before = old.distinct().select("id", F.struct(*values).alias("_old"))
    after = new.select(*old.columns).distinct().select("id", F.struct(*values).alias("_new"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c))
                                   for c in values])
    change = (F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNull(), REMOVED)
              .when(differing != "", CHANGED))
    return (before.join(after, "id", "full").withColumn("change", change).where("change IS NOT NULL")
            .select("id", "change", F.when(F.col("change") == CHANGED, differing).alias("changed_columns"), "_new.*"))


def compare_versions(store: TableStore, old: int, new: int) -> dict[str, DataFrame]:
    """Per forum table the rows that differ, see :func:`compare_rows`."""
    found = {}
    for table in S.FORUM_TABLES:
        files = {v: set(store.files(table, v)) for v in (old, new)}
        none = store.spark.createDataFrame([], S.FORUM_SCHEMAS[table])
        rows = {v: store.spark.read.parquet(*sorted(own)) if (own := files[v] - files[old + new - v]) else none
                for v in (old, new)}
        found[table] = compare_rows(rows[old], rows[new])
    return found


def publish_feed(feed: TableStore, differences: dict[str, DataFrame]) -> DataFrame:
    """Store the differing rows of each table with their new values; return the list of all.

    The list has ``table_name, id, change, changed_columns``.
    """
    version = feed.publish(differences)
    return reduce(DataFrame.unionByName, [
        feed.read(t, version).select(F.lit(t).alias("table_name"), "id", "change", "changed_columns")
        for t in differences])


def follow_feed(copy: DataFrame, differences: DataFrame) -> DataFrame:
    """Bring a copy of a table's old version up to date with its stored differences."""
    left = copy.join(differences.select("id"), "id", "left_anti").select(*copy.columns)
    return left.unionByName(differences.where(F.col("change") != REMOVED).select(*copy.columns))
