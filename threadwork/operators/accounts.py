"""Merging accounts of one person.

Accounts whose names differ only by letter case or surrounding spaces become
one: the account with the smallest id stays and takes over all content and
votes of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.activity import username_case_collisions
from threadwork.operators.deletes import REMOVED, USER_REFERENCES
from threadwork.operators.lookups import distinct_users
from threadwork.session import materialize
from threadwork.sources.store import TableStore

UPDATED = "updated"


def same_accounts(users: DataFrame) -> DataFrame:
    """``id, kept_user_id, last_login`` of every account that shares its name with others.

    ``last_login`` is the latest of all accounts with the name.
    """
    named = (username_case_collisions(users).where("folded_name <> ''")
             .select("folded_name", F.col("user_id").alias("id"))
             .join(distinct_users(users).select("id", "last_logged_in_at"), "id"))
    kept = named.groupBy("folded_name").agg(F.min("id").alias("kept_user_id"),
                                            F.max("last_logged_in_at").alias("last_login"))
    return named.join(kept, "folded_name").select("id", "kept_user_id", "last_login")


def account_changes(forum: S.Forum, accounts: DataFrame) -> DataFrame:
    """``table_name, id, change, kept_user_id``: what merging the ``accounts`` does to each row.

    Of several votes that an account then has on one post, the one with the
    smallest id stays.
    """
    def log(df: DataFrame, table: str, change: Column) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "id", change.alias("change"), "kept_user_id")

    users = (distinct_users(forum.users).select("id", "last_logged_in_at").join(accounts, "id")
             .withColumn("gone", F.col("id") != F.col("kept_user_id"))
             .where(F.col("gone") | ~F.col("last_logged_in_at").eqNullSafe(F.col("last_login"))))
    out = [log(users, "users", F.when(F.col("gone"), REMOVED).otherwise(UPDATED))]
    owners = accounts.select(F.col("id").alias("owner"), "kept_user_id")
    for table in ("topics", "posts", "comments"):
        owned = forum.tables()[table].select("id", F.col(USER_REFERENCES[table]).alias("owner")).join(owners, "owner")
        out.append(log(owned.where("owner <> kept_user_id"), table, F.lit(UPDATED)))
    votes = forum.votes.select("id", "post_id", F.col("user_id").alias("owner")).join(owners, "owner")
    first = votes.groupBy("kept_user_id", "post_id").agg(F.min("id").alias("first_id"))
    votes = (votes.join(first, ["kept_user_id", "post_id"]).withColumn("gone", F.col("id") != F.col("first_id"))
             .where("gone OR owner <> kept_user_id"))
    out.append(log(votes, "votes", F.when(F.col("gone"), REMOVED).otherwise(UPDATED)))
    return reduce(DataFrame.unionByName, out)


def merge_accounts(store: TableStore) -> DataFrame:
    """Merge the accounts of a store's newest version in a new one; return its table ``merged_accounts``.

    Only files with a changed row are written anew. All tables change together.
    """
    forum = store.read_forum()
    accounts = materialize(same_accounts(forum.users), "same-accounts")
    changes = materialize(account_changes(forum, accounts), "account-changes")
    logins = accounts.where("id = kept_user_id").select("id", "last_login")
    added, kept = {}, {}
    for table in S.FORUM_TABLES:
        own = changes.where(F.col("table_name") == table)
        without, having = store.split_files(table, own.select("id"))
        if not having:
            continue
        rows = store.spark.read.parquet(*having)
        left = rows.join(own.where(F.col("change") == REMOVED).select("id"), "id", "left_anti")
        new, column, value = own.where(F.col("change") == UPDATED), USER_REFERENCES.get(table), "kept_user_id"
        if table == "users":
            new, column, value = new.join(logins, "id"), "last_logged_in_at", "last_login"
        left = left.join(new.select("id", F.col(value).alias("_new"), F.lit(True).alias("_changed")), "id", "left")
        added[table] = left.select(*[F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(c)).alias(c)
                                     if c == column else F.col(c) for c in rows.columns])
        kept[table] = without
    store.change(replaced={"merged_accounts": changes}, added=added, kept=kept)
    return store.read("merged_accounts")
