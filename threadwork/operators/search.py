"""Full-text search of posts with a stored word index and BM25 ranking.

The index has one row per word and post, sorted by word and post and split
over range partitions, so a search reads the row groups of its words only and
the many posts of a common word lie in several files. A second table has the
number of posts per word, and a third the totals that ranking needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadwork.operators.lookups import rows_with
from threadwork.sources.layouts import clustered
from threadwork.sources.store import TableStore

WORD = r"[\p{L}\p{M}\p{N}]+"
POSTINGS, WORDS, TOTALS = "postings", "words", "totals"
#: How fast a word's repetitions count less, and how much the length of a post matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(*texts: Column | str) -> Column:
    """All words of the texts in lower case: runs of letters, marks and numbers. NULL texts have none."""
    joined = F.concat_ws("\n", *texts)
    return F.transform(F.regexp_extract_all(joined, F.lit(WORD), F.lit(0)), F.lower)


def write_index(spark: SparkSession, posts: DataFrame, root: str) -> TableStore:
    """Publish a new index of title and text of all posts under ``root``.

    Words are counted within each post before anything moves.
    """
    texts = posts.select(F.col("id").alias("post_id"), words_of("title", "text_content").alias("words"))
    postings = (texts.select("post_id", F.size("words").alias("length"), F.explode("words").alias("word"))
                .groupBy("word", "post_id", "length").agg(F.count(F.lit(1)).cast("int").alias("times")))
    store = TableStore(spark, root)
    store.publish({POSTINGS: clustered(postings, [F.col("word"), F.col("post_id")]),
                   TOTALS: texts.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("words")).alias("mean_length"))})
    per_word = store.read(POSTINGS).groupBy("word").agg(F.count(F.lit(1)).alias("word_posts"))
    store.change(added={WORDS: clustered(per_word, [F.col("word")])})
    return store


def search(store: TableStore, searches: DataFrame, top: int = 20) -> DataFrame:
    """The best posts for each search: ``search_id, post_id, score, rank``.

    ``searches`` has search_id and text; a search matches posts that hold any
    of its words, and repeated words count once. Scores have 6 decimals, and of
    equal ones the smaller post id comes first. Searches without words or
    matches give no row.
    """
    asked = searches.select("search_id", F.explode(F.array_distinct(words_of("text"))).alias("word")).distinct()
    words = asked.select("word").distinct()
    totals = store.read(TOTALS).first()
    n, size = F.col("word_posts"), F.col("length") / F.lit(totals["mean_length"] or 1.0)
    rarity = F.log(1 + (F.lit(totals["posts"]) - n + 0.5) / (n + 0.5))
    weight = (rarity * (SATURATION + 1) * F.col("times")
              / (F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size)))
    known = asked.join(rows_with(store.read(WORDS), "word", words), "word")
    scored = (rows_with(store.read(POSTINGS), "word", words).join(known, "word")
              .groupBy("search_id", "post_id").agg(F.round(F.sum(weight), 6).alias("score")))
    best = Window.partitionBy("search_id").orderBy(F.desc("score"), "post_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("search_id", "post_id", "score", F.col("rank").cast("int").alias("rank")))
