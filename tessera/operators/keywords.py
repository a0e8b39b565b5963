"""Keyword search with a stored inverted index, and exact joins of texts that share most of their terms.

Both start from terms with whole-number counts (``id, term, n``) and meet texts only at terms that they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.store import TableStore

#: Documents in one entry of the index; a frequent term has several entries, so that no task gets all of it.
ENTRY_DOCS = 1_000
#: BM25: how soon repeated terms stop to count, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def trigrams(text: Column) -> Column:
    """All runs of three characters of a text."""
    starts = F.sequence(F.lit(1), F.char_length(text) - 2)
    return F.when(F.char_length(text) > 2, F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def term_counts(df: DataFrame, id_col: str, terms: Column) -> DataFrame:
    """``id, term, n``: how often each row has each of its ``terms``."""
    return df.select(F.col(id_col).alias("id"), F.explode(terms).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))


def build_keyword_index(store: TableStore, name: str, docs: DataFrame, id_col: str, text_col: str) -> None:
    """Store an inverted index of ``docs`` as table ``name``, replacing an earlier one.

    Each row is an entry: a term, how many documents have it, and up to about ``ENTRY_DOCS`` of them with what the
    term adds to their score. Entries of a term are numbered from 0 to ``parts - 1``.
    """
    counts = term_counts(docs, id_col, words(F.col(text_col)))
    of_doc, of_term = Window.partitionBy("id"), Window.partitionBy("term")
    sized = counts.withColumn("length", F.sum("n").over(of_doc))
    totals = sized.select("id", "length").distinct().agg(F.count("*").alias("docs"), F.avg("length").alias("mean")).first()
    rare = F.log1p((totals["docs"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["mean"] or 1.0))
    parts = F.ceil(F.col("df") / ENTRY_DOCS)
    entries = (sized.withColumn("df", F.count("*").over(of_term))
               .select("term", "df", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"),
                       F.struct("id", (rare * F.col("n") * (SATURATION + 1) / (F.col("n") + held_back)).alias("weight")).alias("doc"))
               .groupBy("term", "df", "parts", "part").agg(F.collect_list("doc").alias("found")))
    store.write_version(name, entries)


def keyword_search(index: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents with the highest BM25 score per query.

    A word counts once per query. Only documents that share a word are found; scores are rounded to nine places, and
    ties go to the smaller id. A frequent word meets its queries entry by entry, each in its own place.
    """
    asked = queries.select(F.col(id_col).alias("query_id"), F.explode(F.array_distinct(words(F.col(text_col)))).alias("term"))
    sizes = index.select("term", "parts").distinct()
    wanted = (asked.join(sizes, "term")
              .select("query_id", "term", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    scores = (wanted.join(index.select("term", "part", "found"), ["term", "part"]).select("query_id", F.inline("found"))
              .groupBy("query_id", F.col("id").alias("doc_id")).agg(F.round(F.sum("weight"), 9).alias("score")))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (scores.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def sparse_cosine_pairs(counts: DataFrame, min_score: float) -> DataFrame:
    """``i, j, score``: all pairs ``i < j`` of ids whose term counts have a cosine similarity of ``min_score`` or more.

    Terms are ordered from rare to common. What follows a text's first terms is too short to reach the score alone,
    so two alike texts share one of these first terms (Bayardo et al., 2007). Only such pairs are compared in full;
    sums are of whole numbers and so exact.
    """
    squares = F.col("n") * F.col("n")
    of_text = Window.partitionBy("id")
    rare_first = of_text.orderBy("df", "term").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighed = (counts.withColumn("df", F.count("*").over(Window.partitionBy("term")))
               .withColumn("square", F.sum(squares).over(of_text)).withColumn("rest", F.sum(squares).over(rare_first)))
    first = weighed.filter((F.col("df") > 1) & (F.col("rest") >= F.col("square") * (min_score * min_score - 1e-9)))
    a, b = (first.select("term", F.col("id").alias(name), F.col("square").alias(f"square_{name}")) for name in ("i", "j"))
    pairs = a.join(b, "term").filter("i < j").drop("term").distinct()
    left, right = (counts.select(F.col("id").alias(name), "term", F.col("n").alias(f"n_{name}")) for name in ("i", "j"))
    score = F.col("dot") / F.sqrt(F.col("square_i").cast("double") * F.col("square_j"))
    return (pairs.join(left, "i").join(right, ["j", "term"]).groupBy("i", "j", "square_i", "square_j")
            .agg(F.sum(F.col("n_i") * F.col("n_j")).alias("dot")).select("i", "j", score.alias("score"))
            .filter(F.col("score") >= min_score))
