"""Mix sources to target weights by repeating and sampling their documents.

Every source gets a share of the wanted total in proportion to its weight. A
source can give at most ``max_epochs`` times its size: sources above that are
held there and what they cannot give is shared among the others by weight,
until none is above. A source is then repeated whole as often as its target
holds it, and the rest is taken from its documents in a seeded random order;
the document at the edge is taken in part.

Everything is DataFrame expressions. The random order is cut into many slices,
so that a source of any size is summed and filled slice by slice, and only the
slice at the edge is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadwork.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1 << 12
#: Up to so many slices of all sources, about 20 MB, the plan is sent to the documents instead of moving these.
SENT_SLICES = 200_000


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code-point order, null last.

    ``sources`` has one row per source, so the ordered rows are few.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has source, source_size and weight; returns these and target.
    Each round holds the sources whose share is above their limit and shares
    the rest anew. If all sources together cannot give the total, each gives
    its limit. Only two sums per round reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    held = F.lit(False)
    while True:
        given, weight, count = sources.select(
            F.sum(F.when(held, limit)), F.sum(F.when(~held, F.col("weight"))),
            F.count(F.when(held, 1))).first()
        level = max(0.0, total - (given or 0.0)) / weight if weight else 0.0
        share = F.col("weight") * F.lit(level)
        above = held | (share > limit)
        if sources.where(above).count() == count:
            return sources.withColumn("target", F.when(held, limit).otherwise(share))
        held = above


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0,
                total: float | None = None, seed: int = 42) -> DataFrame:
    """Add to every document how much of it the mix takes.

    ``docs`` has doc_id, source and size (a count, such as words); other
    columns pass through, except for the names added here. ``weights`` has one
    row (source, weight) per source; by default weights repeat 1, 2, 3. A source
    without a weight has weight 0: its documents stay and nothing is taken. The
    mix holds ``total``, by default as much as all sizes together.

    Adds source_size, target (of the document's source) and taken: the amount
    taken, repeats counted, at most ``max_epochs`` times the size. The sums of
    taken over a source equal its target but for rounding. Reruns give the
    same result. Null sources are one source. Documents of size 0 take 0.
    Repeated rows count as documents of their own. An empty table stays empty.
    """
    docs = docs.drop("source_size", "target", "taken")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = (docs.withColumn("_order", order)
             .withColumn("_slice", F.shiftrightunsigned("_order", 52).cast("int")))
    slices = materialize(sized.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size")),
                         "source-slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weights = repeating_weights(sizes.select("source")) if weights is None else weights
    sources = materialize(
        sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-weights")
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = capped_targets(sources, total, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
                F.lit(int(max_epochs))).alias("_epochs"))
    before = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    plan = (slices.withColumn("_before", F.coalesce(before, F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_left", F.round(F.col("target") - F.col("_epochs") * F.col("source_size"))
                        .cast("bigint") - F.col("_before"))
            .select("_source", F.col("_slice").alias("_of"), "source_size", "target", "_epochs",
                    "_left", (F.col("_left") >= F.col("slice_size")).alias("_whole")))
    if slices.count() <= SENT_SLICES:
        plan = F.broadcast(plan)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_slice") == F.col("_of")))
    at_edge = (F.col("_left") > 0) & ~F.col("_whole")
    even = joined.where(~at_edge).withColumn("_more", F.when(F.col("_whole"), F.col("size")).otherwise(0))
    so_far = F.sum("size").over(Window.partitionBy("_source", "_slice").orderBy("_order", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = joined.where(at_edge).withColumn(
        "_more", F.greatest(F.lit(0), F.least("size", F.col("_left") - (so_far - F.col("size")))))
    return (even.unionByName(edge)
            .withColumn("taken", (F.col("_epochs") * F.col("size") + F.col("_more")).cast("bigint"))
            .select(*docs.columns, "source_size", "target", "taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Carry out a mix: one row per copy of a document that is taken, none for the others.

    ``mixed`` is a result of :func:`mix_sources` with the column text. Adds
    copy, counted from 1. A copy taken in part keeps its first words, joined
    by spaces; its ``n_chars``, if there, is counted anew.
    """
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    part = rest < F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                                       F.lit(1), rest.cast("int")), " ")
    copies = (mixed.where("taken > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
              .withColumn("_part", part)
              .withColumn("text", F.when(F.col("_part"), first_words).otherwise(F.col("text"))))
    if "n_chars" in mixed.columns:
        copies = copies.withColumn("n_chars", F.when(F.col("_part"), F.length("text").cast("bigint"))
                                   .otherwise(F.col("n_chars")))
    return copies.drop("_part")
