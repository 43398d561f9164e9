"""Comment threads as nested JSON.

Three-level trees are built bottom-up with joins: level-3 comments are
rendered to JSON text and joined under their parent, those texts become the
``children`` of level-2 objects, and so on up to the post. Every object is
rendered where it is built, and the texts of one parent are joined in two
steps (contiguous id ranges first), so no level nests every struct of a large
thread in one task.

Full-depth trees cannot be a Spark struct type (its nesting would be
unbounded), so they are assembled as text in preorder: every comment opens
its object and the closing brackets are derived from the depth of the
comment before. Each comment's place in that order is a number, so the texts
are joined in ranges of places first, and no task sorts a whole large tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.ancestry import ROOT, comment_ancestry, follow_parents, parent_links
from threadwork.operators.lookups import rows_with, with_usernames
from threadwork.session import materialize

_JSON = {"ignoreNullFields": "false"}
EMPTY_TREE = "[]"


def _node(id_col: str = "id") -> list[Column]:
    return [F.col(id_col).alias("comment_id"), F.col("username"), F.col("text_content")]


def _leaf_text() -> Column:
    """A comment object without ``children``, as JSON text."""
    return F.to_json(F.struct(*_node()), _JSON)


def _opened_text() -> Column:
    """A comment object as JSON text, left open after ``"children":[``."""
    return F.concat(F.regexp_replace(_leaf_text(), r"\}$", ""), F.lit(',"children":['))


def _with_children(children: str) -> Column:
    return F.concat(_opened_text(), F.coalesce(F.col(children), F.lit("")), F.lit("]}"))


# Texts of one group are first joined in contiguous id ranges of this width,
# each range in its own task, and then the few range texts are joined per
# group; a post or comment with a very large share of replies is thus not
# sorted and concatenated in one task.
ASSEMBLY_ID_RANGE = 1 << 16


def _join_texts(df: DataFrame, group: str, text: str, out: str) -> DataFrame:
    """``group, out``: the ``text`` values of each group joined by commas in ``id`` order."""
    ranged = df.groupBy(group, F.floor(F.col("id") / ASSEMBLY_ID_RANGE).alias("_r")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", text))),
                                 lambda x: x[text]), ",").alias("_part"))
    return ranged.groupBy(group).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_r", "_part"))),
                                 lambda x: x["_part"]), ",").alias(out))


def _root_objects(roots: DataFrame, comments: DataFrame, users: DataFrame,
                  few: bool) -> DataFrame:
    """``post_id, id, obj`` (JSON text) for each top-level comment with two levels below."""
    cols = ["id", "parent_comment_id", "user_id", "text_content"]

    def replies(parents: DataFrame) -> DataFrame:
        if few:
            found = rows_with(comments, "parent_comment_id", parents.select("id"))
            return materialize(found.select(*cols), "tree-level")
        keys = parents.select(F.col("id").alias("parent_comment_id"))
        return comments.join(keys, "parent_comment_id", "left_semi").select(*cols)

    roots = roots.select("id", "post_id", "user_id", "text_content")
    if few:  # Each level is read once from the comments and stored.
        roots = materialize(roots, "tree-level")
    level2 = replies(roots)
    level3 = replies(level2)
    roots = with_usernames(roots, users, few=few)
    leaves = with_usernames(level3, users, few=few).select("id", "parent_comment_id",
                                                  _leaf_text().alias("obj"))
    under2 = _join_texts(leaves, "parent_comment_id", "obj", "_kids") \
        .withColumnRenamed("parent_comment_id", "id")
    mids = (with_usernames(level2, users, few=few).join(under2, "id", "left")
            .select("id", "parent_comment_id", _with_children("_kids").alias("obj")))
    under1 = _join_texts(mids, "parent_comment_id", "obj", "_kids") \
        .withColumnRenamed("parent_comment_id", "id")
    return roots.join(under1, "id", "left").select("post_id", "id",
                                                   _with_children("_kids").alias("obj"))


def _assemble(objects: DataFrame) -> DataFrame:
    """``post_id, comment_tree``: top-level objects joined into one array per post by id."""
    return _join_texts(objects, "post_id", "obj", "_all").select(
        "post_id", F.concat(F.lit("["), F.col("_all"), F.lit("]")).alias("comment_tree"))


def comment_tree(forum: S.Forum, post_id: int = 1) -> DataFrame:
    """One row: the three-level JSON tree of one post (``[]`` if it has none)."""
    roots = forum.comments.where((F.col("post_id") == F.lit(post_id))
                                 & F.col("parent_comment_id").isNull())
    trees = _assemble(_root_objects(roots, forum.comments, forum.users, few=True))
    # A global aggregate always returns one row, with or without a tree.
    return trees.agg(F.coalesce(F.max("comment_tree"), F.lit(EMPTY_TREE)).alias("comment_tree"))


def comment_trees(forum: S.Forum) -> DataFrame:
    """Every post with its three-level JSON tree (``[]`` without top-level comments)."""
    roots = forum.comments.where(F.col("parent_comment_id").isNull())
    trees = _assemble(_root_objects(roots, forum.comments, forum.users, few=False))
    return (forum.posts.select(F.col("id").alias("post_id")).join(trees, "post_id", "left")
            .select("post_id", F.coalesce("comment_tree", F.lit(EMPTY_TREE)).alias("comment_tree")))


def subtree_sizes(comments: DataFrame) -> DataFrame:
    """``id, post_id, parent, size`` of comments in a tree; ``size`` counts the comment and all beneath it."""
    rooted = comment_ancestry(comments).where(F.col("status") == ROOT)
    return materialize(parent_links(comments).join(rooted.select("id", "descendants"), "id").select(
        "id", "post_id", "parent", (F.col("descendants") + 1).alias("size")), "subtree-sizes")


def preorder(sizes: DataFrame) -> DataFrame:
    """``id, root_id, depth, place``: each comment's place in its tree, the root at 0.

    ``sizes`` comes from :func:`subtree_sizes`. A comment stands behind its
    parent and the subtrees of its earlier siblings. The sizes of those are
    summed first within id ranges and then over the ranges, so a comment with
    very many replies is split; places are the sums of these offsets on the way
    up to the root.
    """
    sized = sizes.withColumnRenamed("size", "_size").withColumn("_r", F.floor(F.col("id") / ASSEMBLY_ID_RANGE))
    replies = sized.where(F.col("parent").isNotNull())
    before = (Window.unboundedPreceding, -1)
    ranges = replies.groupBy("parent", "_r").agg(F.sum("_size").alias("_n")).select(
        "parent", "_r", F.sum("_n").over(
            Window.partitionBy("parent").orderBy("_r").rowsBetween(*before)).alias("_ranges"))
    near = F.sum("_size").over(
        Window.partitionBy("parent", "_r").orderBy("id").rowsBetween(*before))
    offsets = (replies.withColumn("_near", near).join(ranges, ["parent", "_r"])
               .select("id", "post_id", "parent",
                       (F.coalesce("_near", F.lit(0)) + F.coalesce("_ranges", F.lit(0)) + 1)
                       .alias("weight")))
    roots = sized.where(F.col("parent").isNull()).select(
        "id", "post_id", "parent", F.lit(0).cast("long").alias("weight"))
    return follow_parents(offsets.unionByName(roots)).select(
        "id", F.col("last").alias("root_id"), (F.col("steps") + 1).cast("int").alias("depth"),
        F.col("distance").alias("place"))


def _join_open(df: DataFrame, keys: list[str], place: str) -> DataFrame:
    """``keys, first, final, text``: texts of each group joined in the order of ``place``.

    A text begins with an object at depth ``first`` and leaves the objects
    down to depth ``final`` open; the next text closes those it is not in.
    """
    groups = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(place, "first", "final", "text"))).alias("_n"))
    arr = F.col("_n")

    def joined(x, i):
        prev = F.get(arr, i - 1)  # NULL for the first
        closes = F.when(x["first"] <= prev["final"],
                        F.concat(F.repeat(F.lit("]}"), prev["final"] - x["first"] + 1), F.lit(",")))
        return F.concat(F.coalesce(closes, F.lit("")), x["text"])

    return groups.select(*keys, F.element_at(arr, 1)["first"].alias("first"),
                         F.element_at(arr, -1)["final"].alias("final"),
                         F.array_join(F.transform(arr, joined), "").alias("text"))


def full_comment_trees(forum: S.Forum) -> DataFrame:
    """Every post with its whole comment tree as JSON, at any depth.

    The tree of a post holds its top-level comments and every comment whose
    parent chain reaches one of them (on any post); each object has
    ``comment_id, username, text_content, children``, children by id.
    Comments on loops or under missing parents belong to no tree.
    """
    body = forum.comments.select("id", "user_id", "text_content")
    nodes = with_usernames(preorder(subtree_sizes(forum.comments)).join(body, "id"), forum.users, few=False)
    pieces = nodes.select("root_id", "place", F.floor(F.col("place") / ASSEMBLY_ID_RANGE).alias("_r"),
                          F.col("depth").alias("first"), F.col("depth").alias("final"),
                          _opened_text().alias("text"))
    whole = _join_open(_join_open(pieces, ["root_id", "_r"], "place"), ["root_id"], "_r")
    rooted = (forum.comments.where(F.col("parent_comment_id").isNull())
              .select("post_id", "id").join(whole.withColumnRenamed("root_id", "id"), "id")
              .select("post_id", "id",
                      F.concat("text", F.repeat(F.lit("]}"), F.col("final"))).alias("obj")))
    trees = _assemble(rooted)
    return (forum.posts.select(F.col("id").alias("post_id")).join(trees, "post_id", "left")
            .select("post_id", F.coalesce("comment_tree", F.lit(EMPTY_TREE)).alias("comment_tree")))
