"""Document fingerprints: a Merkle tree over sections and paragraphs.

A text splits into sections at blank lines, and a section into paragraphs at line breaks. The hash of a paragraph
covers its text, and that of any node above covers the hashes below it, so equal roots mean equal texts, and
descending only into differing nodes finds the edited paragraphs. Under each paragraph hang small hashes of its
pieces, which tell how alike two texts are. Pieces end where certain letters end a word, so an insertion changes only
those near it. All of it is built from Spark SQL functions; no Python code runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import texts

#: A piece: 12 to 48 characters up to a word that ends with one of these letters; else what is left, or 48 characters.
PIECE = r"(?s).{12,46}?[adegilnrt]\s|.{1,48}"


def covering(nodes: Column) -> Column:
    """The hash of a node from the hashes of the ``nodes`` below it."""
    return F.sha2(F.array_join(F.transform(nodes, lambda n: n["hash"]), ",").cast("binary"), 256)


def merkle_tree(text: Column, piece: str = PIECE) -> Column:
    """``array<struct<hash, paragraphs: array<struct<hash, pieces: array<int>>>>>``, one struct per section."""

    def paragraph(p: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(p, F.lit(piece), F.lit(0)), lambda x: F.hash(x))
        return F.struct(F.sha2(p.cast("binary"), 256).alias("hash"), pieces.alias("pieces"))

    def section(below: Column) -> Column:
        return F.struct(covering(below).alias("hash"), below.alias("paragraphs"))

    paragraphs = F.transform(F.split(text, "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))
    return F.transform(paragraphs, section)


def leaves(tree: Column) -> Column:
    """The leaf hashes of a tree in text order."""
    return F.flatten(F.flatten(F.transform(tree, lambda s: F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def fingerprint_text(tree: Column) -> Column:
    """The tree as one string: the root, then its sections parted by ``/``, paragraphs by ``.``, leaves in hex."""
    leaf = lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    paragraph = lambda p: F.array_join(F.transform(p["pieces"], leaf), "")
    section = lambda s: F.array_join(F.transform(s["paragraphs"], paragraph), ".")
    return F.concat(covering(tree), F.lit(":"), F.array_join(F.transform(tree, section), "/"))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared distinct leaves over the sum of both counts: 0 to 1, and 1 for two empty texts."""
    a, b = F.array_distinct(a), F.array_distinct(b)
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def differing_paragraphs(old: Column, new: Column) -> Column:
    """``array<struct<section, paragraph>>`` (from 0): where ``new`` differs from ``old``, by place.

    Sections with equal hashes are not descended into.
    """

    def in_section(s: Column, i: Column) -> Column:
        before = F.get(old, i)
        changed = F.filter(
            F.transform(s["paragraphs"], lambda p, j: F.struct(
                i.alias("section"), j.alias("paragraph"),
                (~p["hash"].eqNullSafe(F.get(before["paragraphs"], j)["hash"])).alias("differs"))),
            lambda x: x["differs"])
        places = F.transform(changed, lambda x: F.struct(x["section"], x["paragraph"]))
        return F.when(s["hash"].eqNullSafe(before["hash"]), F.slice(places, 1, 0)).otherwise(places)

    return F.flatten(F.transform(new, in_section))


def with_next_text(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, text, next_text``: the text of the next row by descending id; the last row gets the first one's.

    Rows are dealt into ranges of ids whose upper ends are ids of the table, so a range and the first row of
    the range below it are all that a task needs. Rows with equal ids follow each other by text; a null id
    comes last. One range holds all rows of an id.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_key"))
    shares = [i / buckets for i in range(1, buckets)]
    ends, top = rows.agg(F.percentile_approx("_key", shares or [0.5], 100 * buckets), F.max("_key")).first()
    if top is None:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    ends = sorted({*(ends or []), top})
    bounds, step = F.array(*[F.lit(x) for x in ends]), math.isqrt(len(ends)) + 1
    # How many ends lie below the id: whole groups of ``step`` ends first, then the ends of one group.
    groups = F.size(F.filter(F.array(*[F.lit(x) for x in ends[step - 1::step]]), lambda x: x < F.col("_key")))
    rows = rows.withColumn("_group", groups * step)
    rest = F.filter(F.slice(bounds, F.col("_group") + 1, F.lit(step)), lambda x: x < F.col("_key"))
    rows = rows.withColumn("_range", F.col("_group") + F.size(rest))
    own = F.col("_range")
    # The largest id of a range is also what follows the smallest id of the range above; the top id follows the last.
    above = F.when(F.get(bounds, own) == F.col("_key"), F.pmod(own + 1, F.lit(len(ends))))
    placed = rows.select("*", F.explode(F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(0).alias("guest")),
        F.when(above.isNotNull(), F.struct(above.alias("range"), F.lit(1).alias("guest")))))).alias("_at"))
    # A guest sorts after all rows of its range.
    order = Window.partitionBy("_at.range").orderBy(F.col("_at.guest"), F.col("_key").desc(), F.xxhash64("text"), "text")
    return (placed.withColumn("next_text", F.lead("text").over(order)).filter("_at.guest = 0")
            .select("doc_id", "text", "next_text"))


def fingerprint_documents(docs: DataFrame, buckets: int | None = None, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike they are.

    The edited copy ends with the beginning of the next document (descending id) instead of its own last third.
    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    edited_paragraphs`` (places where the copy differs). A null text counts as empty; an empty text equals its
    edited copy. Repeated rows are rows of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = buckets or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_text(texts(docs, id_col, text_col), buckets)
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    rows = rows.select("doc_id", "text", n.cast("long").alias("n_chars"), edited.alias("edited"),
                       merkle_tree(F.col("text")).alias("tree"), merkle_tree(edited).alias("edited_tree"),
                       leaves(merkle_tree(F.col("next_text"))).alias("next_leaves"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("tree")).alias("fingerprint"),
        fingerprint_text(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(leaves(F.col("tree")), leaves(F.col("edited_tree"))).alias("near_edited"),
        likeness(leaves(F.col("tree")), F.col("next_leaves")).alias("near_next"),
        differing_paragraphs(F.col("tree"), F.col("edited_tree")).alias("edited_paragraphs"))
