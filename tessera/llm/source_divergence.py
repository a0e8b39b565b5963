"""How the sources of a language differ in their words: a divergence for each pair, and each source's telling terms.

Comparing all pairs of sources is a sparse matrix times its own transpose. It is computed row by row, after
Gustavson (1978): a source walks through its terms, the term-major index tells which peers use them too, and what
they differ by is added to one dense row of sums, one place per peer. No row per pair of postings is ever made.
Terms that a source does not use still have a small smoothed share; these baselines are added in closed form.
Terms are dealt to blocks, each block gives partial rows, and Spark adds them up.

All arithmetic is in whole numbers, so results do not depend on how the work is dealt. Shares are in billionths.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored

#: Bytes of terms: letters, A to Z as a to z, and all that is not ASCII. The rest separates terms.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Counters are handed on when they hold so many terms.
HELD_TERMS = 500_000
#: Bytes of a text that are split at a time.
SPLIT_BYTES = 1 << 20
#: Postings (a term in a source) in a block of terms, about.
BLOCK_POSTINGS = 100_000


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    start, text = 0, text.translate(LETTERS)
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; the empty term stands for the group itself."""
    def rows() -> pa.RecordBatch:
        found = [(lang, source, term, n, docs[lang, source][term]) for (lang, source), terms in counts.items()
                 for term, n in terms.items()]
        columns = zip(*found) if found else [[]] * 5
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["lang", "source", "term", "n", "docs"])

    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            seen = {b""}
            counts[lang, source][b""] = 0
            for words in _words(text):
                counts[lang, source].update(words)
                seen.update(words)
            docs[lang, source].update(seen)
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield rows()
            counts.clear()
            docs.clear()
    yield rows()


def share(count, total, terms):
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, by long division, which stays within 64 bits."""
    whole, rest = np.divmod(count + 2, total + 2 * terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digits
    return whole + 1


def difference(p, q):
    """``floor((p - q)**2 / (p + q))``."""
    return (p - q) ** 2 // (p + q)


def _compare_block(postings: pd.DataFrame, peers: pd.DataFrame, top: int) -> pd.DataFrame:
    """Partial sums for all pairs of ``peers``, and the best terms of each, over the terms of one block."""
    names, kept = peers["source"].to_numpy(), int(peers["kept_terms"].iloc[0])
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    telling = []
    if len(postings):
        term, vocabulary = pd.factorize(postings["term"], sort=True)
        order = np.argsort(term, kind="stable")
        term, n = term[order], postings["n"].to_numpy()[order]
        source = pd.Index(names).get_indexer(postings["source"])[order]
        first = np.searchsorted(term, np.arange(len(vocabulary) + 1))  # the index: where the postings of a term begin
        total = peers["total"].to_numpy()
        p, unused = share(n, total[source], kept), share(np.zeros_like(total), total, kept)
        users = np.bincount(source, minlength=len(names))
        for g in range(len(names)):
            row, mine = pairs[g], np.flatnonzero(source == g)
            neither = difference(unused[g], unused)
            # Each sum starts as if no term were used by both.
            row += (len(vocabulary) - users[g] - users) * neither
            np.add.at(row, source, difference(p, unused[g]))
            values, times = np.unique(p[mine], return_counts=True)
            for value, many in zip(values, times):
                row += many * difference(value, unused)
            # The index leads from my terms to the postings of all peers that use them.
            lengths = first[term[mine] + 1] - first[term[mine]]
            met = np.repeat(first[term[mine]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            ours, theirs, peer = np.repeat(p[mine], lengths), p[met], source[met]
            np.add.at(row, peer, difference(ours, theirs) - difference(ours, unused[peer])
                      - difference(theirs, unused[g]) + neither[peer])
        overall = np.zeros(len(vocabulary), dtype=np.int64)
        np.add.at(overall, term, n)
        q = share(overall, int(peers["lang_total"].iloc[0]), kept)[term]
        value = difference(p, q)
        best = np.lexsort((term, -value, source))
        best = best[(p > q)[best]]
        place = np.arange(len(best)) - np.searchsorted(source[best], source[best])
        telling = [(names[source[i]], "term", vocabulary[term[i]].decode(), value[i]) for i in best[place < top]]
    between = [(names[g], "pair", names[h], pairs[g, h]) for g in range(len(names)) for h in range(len(names)) if g != h]
    out = pd.DataFrame(between + telling, columns=["source", "part", "item", "value"])
    out.insert(0, "lang", peers["lang"].iloc[0])
    return out


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Divergence of each source from every other of its language, and the terms that set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, other columns are not read, and repeated
    rows count as often as they occur. A language keeps the terms that at least ``min_docs`` of its documents use.
    Gives ``lang, source, part, item, value, rank``. For the part ``pair``, items are the other sources and the value
    sums ``(p - q)**2 / (p + q)`` over the kept terms, p and q being the smoothed shares of a term in both. For the
    part ``term``, items are the ``top`` terms that the source uses more than its language. A source without kept
    terms has its pairs, a source alone in its language has none, and an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = (docs.select(*filled).withColumn("text", F.col("text").cast("binary"))
               .mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    is_term = F.length("term") > 0
    uses = Window.partitionBy("lang", "term")
    kept = stored(counted.withColumn("lang_docs", F.sum("docs").over(uses))
                  .withColumn("once", ((F.row_number().over(uses.orderBy("source")) == 1) & is_term).cast("long"))
                  .filter((F.col("lang_docs") >= min_docs) | ~is_term).select("lang", "source", "term", "n", "once"))
    in_lang = Window.partitionBy("lang")
    peers = (kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("once").alias("once"))
             .select("lang", "source", "total", F.sum("total").over(in_lang).alias("lang_total"),
                     F.sum("once").over(in_lang).alias("kept_terms")))
    blocks = max(1, math.ceil(kept.count() / block_postings))
    postings = (kept.filter(is_term).select("lang", "source", "term", "n")
                .withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")))
    everywhere = peers.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    parts = (postings.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
             .applyInPandas(lambda p, s: _compare_block(p, s, top), "lang string, source string, part string, item string, value long"))
    sums = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (sums.withColumn("rank", F.row_number().over(best_first))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top)))
