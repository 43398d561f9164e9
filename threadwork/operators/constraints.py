"""Declared forum rules, checked as table-wide jobs.

Parquet tables enforce none of the forum's rules, so each rule becomes a
query that returns its violations as ``(table_name, rule, row_id)``.
Row-level rules of one table (required, length, blank, exactly one content
source, vote domain) are evaluated together in a single scan of that table;
key rules (primary, unique, foreign, same-post parent) are an aggregation or
an anti join each. Violations are deduplicated after filtering, so a repeated
row is reported once without shuffling the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import is_blank, too_long

# Required columns per table.
NOT_NULL = {
    "users": ["username"],
    "topics": ["name"],
    "posts": ["topic_id", "title"],
    "comments": ["post_id", "text_content"],
    "votes": ["post_id", "vote"],
}
# Text columns that may not be empty or only spaces.
NOT_BLANK = {
    "users": ["username"],
    "topics": ["name"],
    "posts": ["title", "url", "text_content"],
    "comments": ["text_content"],
}
# Declared unique keys and their rule names.
UNIQUE_KEYS = {
    "users": (["username"], "username_unique"),
    "topics": (["name"], "name_unique"),
    "comments": (["id", "post_id"], "id_post_id_unique"),
    "votes": (["user_id", "post_id"], "user_id_post_id_unique"),
}
# (child table, column, parent table): the parent's ``id`` must exist.
FOREIGN_KEYS = [
    ("topics", "creator_user_id", "users"),
    ("posts", "topic_id", "topics"),
    ("posts", "user_id", "users"),
    ("comments", "post_id", "posts"),
    ("comments", "user_id", "users"),
    ("votes", "post_id", "posts"),
    ("votes", "user_id", "users"),
]
VOTE_VALUES = (-1, 1)

ROW_RULE_KINDS = ("not_null", "max_length", "not_blank", "exactly_one", "vote_domain")
KEY_RULE_KINDS = ("primary_key", "unique", "foreign_key", "parent_same_post")


def _row_rules(table: str, kinds: Iterable[str]) -> list[tuple[str, Callable[[], Column]]]:
    """Row-level rules of a table as ``(rule name, condition builder)``."""
    kinds = set(kinds)
    rules: list[tuple[str, Callable[[], Column]]] = []
    if "not_null" in kinds:
        rules += [(f"{c}_not_null", lambda c=c: F.col(c).isNull())
                  for c in NOT_NULL.get(table, [])]
    if "max_length" in kinds:
        rules += [(f"{c}_too_long", lambda c=c, n=n: too_long(c, n))
                  for (t, c), n in S.MAX_LENGTHS.items() if t == table]
    if "not_blank" in kinds:
        rules += [(f"{c}_blank", lambda c=c: is_blank(c)) for c in NOT_BLANK.get(table, [])]
    if "exactly_one" in kinds and table == "posts":
        rules.append(("exactly_one_content",
                      lambda: F.col("url").isNull() == F.col("text_content").isNull()))
    if "vote_domain" in kinds and table == "votes":
        rules.append(("vote_domain", lambda: ~F.col("vote").isin(*VOTE_VALUES)))
    return rules


def breaks_own_rule(table: str) -> Column:
    """Whether the values of a row, looked at alone, break a rule of its table."""
    return reduce(or_, [F.coalesce(broken(), F.lit(False)) for _, broken in _row_rules(table, ROW_RULE_KINDS)])


def rule_pairs() -> list[tuple[str, str]]:
    """Every ``(table_name, rule)`` the checks can report, in a stable order."""
    pairs = [(t, r) for t in S.FORUM_TABLES for r, _ in _row_rules(t, ROW_RULE_KINDS)]
    pairs += [(t, "primary_key") for t in S.FORUM_TABLES]
    pairs += [(t, rule) for t, (_, rule) in UNIQUE_KEYS.items()]
    pairs += [(child, f"{col}_fk") for child, col, _ in FOREIGN_KEYS]
    pairs.append(("comments", "parent_same_post"))
    return pairs


def row_rule_violations(forum: S.Forum, kinds: Iterable[str] = ROW_RULE_KINDS) -> DataFrame | None:
    """Violations of row-level rules, one scan per table."""
    kinds = tuple(kinds)
    parts = []
    for table, df in forum.tables().items():
        rules = _row_rules(table, kinds)
        if not rules:
            continue
        broken = F.array_compact(F.array(*[F.when(cond(), F.lit(name)) for name, cond in rules]))
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.explode(broken).alias("rule"),
                               F.col("id").alias("row_id")))
    return _union(parts)


def check_not_null(forum: S.Forum) -> DataFrame:
    return row_rule_violations(forum, ["not_null"]).distinct()


def check_max_length(forum: S.Forum) -> DataFrame:
    return row_rule_violations(forum, ["max_length"]).distinct()


def check_not_blank(forum: S.Forum) -> DataFrame:
    return row_rule_violations(forum, ["not_blank"]).distinct()


def check_exactly_one_content(forum: S.Forum) -> DataFrame:
    return row_rule_violations(forum, ["exactly_one"]).distinct()


def check_vote_domain(forum: S.Forum) -> DataFrame:
    return row_rule_violations(forum, ["vote_domain"]).distinct()


def check_primary_keys(forum: S.Forum) -> DataFrame:
    """Ids that are NULL or held by two or more rows; NULL is one row per table."""
    parts = [
        df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
          .where(F.col("id").isNull() | (F.col("_n") > 1))
          .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                  F.col("id").alias("row_id"))
        for table, df in forum.tables().items()
    ]
    return _union(parts)


def check_unique_keys(forum: S.Forum) -> DataFrame:
    """Rows whose non-NULL unique key is held by two or more rows."""
    tables = forum.tables()
    parts = []
    for table, (cols, rule) in UNIQUE_KEYS.items():
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        df = tables[table].where(present)
        shared = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
        parts.append(df.join(shared, cols, "left_semi")
                     .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col("id").alias("row_id")))
    return _union(parts).distinct()


def check_foreign_keys(forum: S.Forum, parents: S.Forum | None = None) -> DataFrame:
    """Rows whose non-NULL reference names no row of the parent table.

    The parent tables are those of ``parents``, or of ``forum`` itself.
    """
    tables, parent_tables = forum.tables(), (parents or forum).tables()
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull()).select("id", col)
        parent_ids = parent_tables[parent].select(F.col("id").alias(col))
        parts.append(refs.join(parent_ids, col, "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(f"{col}_fk").alias("rule"),
                             F.col("id").alias("row_id")))
    return _union(parts).distinct()


def check_parent_same_post(comments: DataFrame) -> DataFrame:
    """Replies whose parent is missing or sits on another post."""
    replies = comments.where(F.col("parent_comment_id").isNotNull()) \
        .select("id", F.col("parent_comment_id").alias("_pid"), F.col("post_id").alias("_post"))
    parents = comments.select(F.col("id").alias("_pid"), F.col("post_id").alias("_post"))
    return (replies.join(parents, ["_pid", "_post"], "left_anti")
            .select(F.lit("comments").alias("table_name"), F.lit("parent_same_post").alias("rule"),
                    F.col("id").alias("row_id"))
            .distinct())


def all_violations(forum: S.Forum) -> DataFrame:
    """Every violation of every rule, deduplicated per ``(table_name, rule, row_id)``."""
    return _union([
        row_rule_violations(forum).distinct(),
        check_primary_keys(forum),
        check_unique_keys(forum),
        check_foreign_keys(forum),
        check_parent_same_post(forum.comments),
    ])


class ConstraintViolation(ValueError):
    """Raised in strict mode when any rule is broken."""


def check_constraints(forum: S.Forum, strict: bool = False) -> DataFrame:
    """``(table_name, rule, violations)`` for every rule, zeros included.

    With ``strict`` the report is computed at once and an exception names the
    broken rules, so a caller can stop before writing anything.
    """
    spark = forum.users.sparkSession
    pairs = spark.createDataFrame(rule_pairs(), "table_name string, rule string")
    counts = all_violations(forum).groupBy("table_name", "rule") \
        .agg(F.count(F.lit(1)).alias("violations"))
    report = (pairs.join(counts, ["table_name", "rule"], "left")
              .select("table_name", "rule",
                      F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
    if strict:
        raise_if_broken(report)
    return report


def raise_if_broken(report: DataFrame) -> None:
    """Raise if a report of ``table_name, rule, violations`` counts any violation."""
    broken = report.where("violations > 0").collect()
    if broken:
        listed = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"forum rules broken: {listed}")


def check_added_rows(added: S.Forum, before: S.Forum) -> None:
    """Raise if rows to be added to ``before`` break a rule.

    Rows that are there already are not judged, but may be referred to.
    """
    after = S.Forum(**{t: df.select("id").unionByName(added.tables()[t].select("id"))
                       for t, df in before.tables().items()})
    broken = _union([row_rule_violations(added), check_primary_keys(added), check_unique_keys(added),
                     check_foreign_keys(added, after), check_parent_same_post(added.comments)])
    raise_if_broken(broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out
