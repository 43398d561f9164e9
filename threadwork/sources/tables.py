"""Scans of the legacy export and the forum tables under declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads check the
file schema against the declared one instead of converting silently, and
select only declared columns so that later projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadwork import schema as S


class SchemaMismatch(TypeError):
    """A stored column has another type than the declared one, or is missing."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet dataset and check it against ``declared``.

    The footer schema is compared column by column; a missing column or a
    column of another type raises :class:`SchemaMismatch` before any data is
    read. Extra stored columns are ignored.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{path}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_legacy(spark: SparkSession, folder: str) -> S.Legacy:
    """Both legacy tables, ``bad_posts`` and ``bad_comments``."""
    return S.Legacy(
        bad_posts=read_declared(spark, table_path(folder, "bad_posts"), S.BAD_POSTS),
        bad_comments=read_declared(spark, table_path(folder, "bad_comments"), S.BAD_COMMENTS),
    )


def read_forum(spark: SparkSession, folder: str, prefix: str = "forum_") -> S.Forum:
    """The five normalized tables stored as ``<prefix><table>.parquet``."""
    return S.Forum(**{
        name: read_declared(spark, table_path(folder, prefix + name), sch)
        for name, sch in S.FORUM_SCHEMAS.items()
    })


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "post_submissions"), S.POST_SUBMISSIONS)


def read_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "delete_requests"), S.DELETE_REQUESTS)


def legacy_rows(legacy: S.Legacy) -> DataFrame:
    """Both legacy tables as one DataFrame tagged by ``table_name``.

    Columns a table lacks are NULL: posts have no ``post_id``; comments have
    no topic, title, url or voter lists.
    """
    posts = legacy.bad_posts.select(
        F.lit("bad_posts").alias("table_name"), "id", "topic", "username", "title", "url",
        "text_content", "upvotes", "downvotes", F.lit(None).cast("bigint").alias("post_id"))
    comments = legacy.bad_comments.select(
        F.lit("bad_comments").alias("table_name"), "id",
        F.lit(None).cast("string").alias("topic"), "username",
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("url"),
        "text_content", F.lit(None).cast("string").alias("upvotes"),
        F.lit(None).cast("string").alias("downvotes"), "post_id")
    return posts.unionByName(comments)
