"""Finding passages of benchmark items in training documents with a positional inverted index.

Every item is cut into windows of ten consecutive words.  The words' frequencies
over all documents tell each window's rarest word.  Only those words are
indexed: a posting holds the document, the position and the words around it.  A
window is looked up at the postings of its rarest word, kept where its second
rarest word is near, and compared word for word at the offset where it would
have to start.  All of it is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import read_table, stored

#: What separates words, before letters are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Indexed after the last word of each document, so that its posting tells the number of words.
END = " "

#: A list of words is sent to all executors up to this many rows, which take a few dozen MB at most.
BROADCAST_ROWS = 500_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def _lower(word: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _small(df: DataFrame) -> DataFrame:
    """Offer a table for broadcasting if it is small; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The distinct windows of all items with the items they come from: window, items.

    An item with fewer words, but not none, is one window.
    """
    items = benchmark.select("item_id", F.transform(_words("text"), _lower).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), width).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def _with_rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the rarest and second rarest word of each window by their frequency in the documents.

    ``at`` is the place of the rarest word in the window, from 0.  Words are
    compared in full lower case here, which can only add candidates.
    """
    words = windows.select("window", F.explode("window").alias("word")).select("window", F.lower("word").alias("word"))
    used = _small(stored(words.select("word").distinct(), "benchmark-words"))
    counts = (docs.select(F.explode(_words("text")).alias("word")).select(F.lower("word").alias("word"))
              .join(used, "word").groupBy("word").count())
    ranked = (words.distinct().join(counts, "word", "left")
              .groupBy("window").agg(F.array_sort(F.collect_list(F.struct(
                  F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("ranked")))
    return windows.join(ranked, "window").select(
        "window", "items", F.col("ranked")[0]["word"].alias("rarest"),
        F.element_at("ranked", F.least(F.size("ranked"), F.lit(2)))["word"].alias("second"),
        (F.array_position(F.transform("window", F.lower), F.col("ranked")[0]["word"]) - 1).cast("int").alias("at"))


def positional_index(docs: DataFrame, words: DataFrame, reach: int) -> DataFrame:
    """Postings of the given lower-case words: word, doc_id, position, before, around.

    ``around`` holds the words up to ``reach`` places away on both sides,
    ``before`` how many of them precede the posting.  Every document also has a
    posting of END at its number of words.
    """
    wanted = _small(words.union(words.sparkSession.createDataFrame([(END,)], words.schema)).distinct())
    position = F.col("position")
    return (docs.select("doc_id", _words("text").alias("words"))
            .select("doc_id", "words", F.posexplode(F.array_append("words", F.lit(END))).alias("position", "own"))
            .withColumn("word", F.lower("own")).join(wanted, "word")
            .select("word", "doc_id", "position", F.least(position, F.lit(reach)).alias("before"),
                    F.when(F.col("word") != END, F.slice(
                        "words", F.greatest(position - reach, F.lit(0)) + 1,
                        F.least(position, F.lit(reach)) + reach + 1)).alias("around")))


def find_windows(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: doc_id, items, start, length, is_phrase.

    A phrase match has the window's words in their order from ``start`` on.  A
    proximity match has all of them among the neighbours of its rarest word,
    where ``start`` is.
    """
    found = (index.where(F.col("word") != END)
             .join(_small(windows.withColumnRenamed("rarest", "word")), "word")
             .where(F.exists("around", lambda w: F.lower(w) == F.col("second")))
             .withColumn("around", F.transform("around", _lower)))
    first = F.col("before") - F.col("at")
    length = F.size("window")
    phrase = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, length) == F.col("window"))
    return (found.withColumn("is_phrase", phrase)
            .where(F.col("is_phrase") | (F.size(F.array_except("window", "around")) == 0))
            .select("doc_id", "items", F.when(phrase, F.col("position") - F.col("at")).otherwise(F.col("position"))
                    .alias("start"), length.alias("length"), "is_phrase"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """How much of every document stands in benchmark items.

    Returns doc_id, n_words, n_hit (words inside an occurring window), items
    (ids of items with occurring windows, sorted as strings).  A missing or
    empty text has no words and no hits.  A repeated document row gives a
    repeated result; texts that share a doc_id share their hits.  Without any
    benchmark words nothing is hit.
    """
    windows = stored(_with_rarest_words(item_windows(benchmark, width), docs), "benchmark-windows")
    index = stored(positional_index(docs, windows.select(F.col("rarest").alias("word")), width - 1),
                   "positional-index")
    phrases = stored(find_windows(index, windows).where("is_phrase").select("doc_id", "start", "length", "items"),
                     "benchmark-phrases")
    hit = (phrases.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
           .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = (phrases.select("doc_id", F.explode("items").alias("item")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.col("item").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return (index.where(F.col("word") == END).select("doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hit.join(items, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents, with a digest of the items found in each."""
    found = contamination(read_table(spark, folder, "documents", "doc_id", "text"),
                          read_table(spark, folder, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
