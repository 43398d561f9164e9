"""Table layouts for lookup paths, in place of database indexes.

A stored copy is range-partitioned and sorted on its lookup key (and newest
id first where the lookups read newest-first). Parquet row-group statistics
on the sorted key then let a filter on that key skip most files and row
groups. The range bounds include the id, so a key that holds a large share of
the rows (a popular topic, a megathread) is split across several files
instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.sources.store import TableStore

# Layout name -> (table, row filter or None, ordering), as SQL text.
LOOKUP_LAYOUTS: dict[str, tuple[str, str | None, list[str]]] = {
    "posts_by_topic": ("posts", None, ["topic_id ASC", "id DESC"]),
    "posts_by_user": ("posts", None, ["user_id ASC", "id DESC"]),
    "link_posts": ("posts", "url IS NOT NULL", ["url ASC", "id ASC"]),
    "comments_by_post": ("comments", None, ["post_id ASC", "id DESC"]),
    "top_level_comments": ("comments", "parent_comment_id IS NULL", ["post_id ASC", "id DESC"]),
    "comments_by_parent": ("comments", None, ["parent_comment_id ASC", "id DESC"]),
    "comments_by_user": ("comments", None, ["user_id ASC", "id DESC"]),
    "votes_by_post": ("votes", None, ["post_id ASC", "id ASC"]),
    "users_by_login": ("users", None, ["last_logged_in_at ASC", "id ASC"]),
}

# Stored besides the copies above for jobs that keep their own layouts.
ID_LAYOUTS = {"posts_by_id": ("posts", None, ["id ASC"])}


def _order(spec: list[str]) -> list[Column]:
    out = []
    for item in spec:
        name, direction = item.split()
        out.append(F.col(name).desc() if direction == "DESC" else F.col(name).asc())
    return out


def clustered(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``."""
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    return ranged.sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, order: list[Column],
                    num_partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``order``."""
    clustered(df, order, num_partitions).write.mode("errorifexists").parquet(path)


def write_subset(df: DataFrame, path: str, predicate: Column, order: list[Column]) -> None:
    """Write the rows matching ``predicate`` as a clustered copy."""
    write_clustered(df.where(predicate), path, order)


def from_layouts(forum: S.Forum, root: str | None, **chosen: str) -> S.Forum:
    """``forum`` with tables read from layouts under ``root``, as ``posts="posts_by_topic"``.

    Without a root the forum stays as it is. A layout with a row filter only
    serves lookups that ask for such rows.
    """
    if root is None:
        return forum
    read = forum.users.sparkSession.read
    return forum.with_tables(**{table: read.parquet(f"{root.rstrip('/')}/{name}")
                                for table, name in chosen.items()})


def last_change(tables: list[DataFrame]) -> int:
    """When the newest file of the tables was written, in microseconds; reads no column."""
    times = [df.select(F.unix_micros("_metadata.file_modification_time").alias("at")) for df in tables]
    return reduce(DataFrame.unionByName, times).agg(F.max("at")).first()[0] or 0


def current_layouts(spark: SparkSession, forum: S.Forum, root: str) -> str:
    """The folder of the newest lookup layouts under ``root``.

    They are written first if there are none or if a table has changed since.
    All layouts of one time are a version of a store, so a stopped run leaves
    none half written.
    """
    store, tables = TableStore(spark, root), forum.tables()
    changed = last_change(list(tables.values()))
    if (store.latest() is None or store.manifest()["meta"]["tables_changed"] < changed
            or not all(store.has(name) for name in ID_LAYOUTS)):
        store.publish({name: clustered(tables[table].where(predicate or "true"), _order(order))
                       for name, (table, predicate, order) in (LOOKUP_LAYOUTS | ID_LAYOUTS).items()},
                      meta={"tables_changed": changed})
    return store.version_path(store.latest())


def write_lookup_layouts(spark: SparkSession, forum: S.Forum, root: str,
                         layouts: dict | None = None) -> DataFrame:
    """Write every lookup layout under ``root``; return ``(layout, row_count)``."""
    chosen = layouts or LOOKUP_LAYOUTS
    tables = forum.tables()
    rows = []
    for name, (table, predicate, order) in chosen.items():
        path = f"{root.rstrip('/')}/{name}"
        df = tables[table]
        if predicate is not None:
            write_subset(df, path, F.expr(predicate), _order(order))
        else:
            write_clustered(df, path, _order(order))
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "layout string, row_count bigint")
