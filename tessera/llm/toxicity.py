"""Toxicity by maximum-scoring segments of word log-odds.

Words and their beginnings get smoothed log-odds of standing in toxic texts: the prior of a longer beginning
is a Dirichlet prior centred on the rate of the shorter one, down to the rate of all words, so that rare
inflections inherit what their stem shows. A linear-time scan then finds every maximal segment of a text
whose scores sum up highest. Since longer texts reach higher sums by chance, the sums of the best passages are
turned into an extreme-value probability that several clean passages are this good together (Karlin and Altschul,
1993), before a logistic curve, fitted on the same labelled rows, makes it a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import hash_share, prepare_workers, texts

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the whole word, which ends with a mark.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
END = "$"
#: Passages are told from this score on.
NOTABLE = 0.3
#: Minus the log of the chance from which on a passage adds to a better one: one in twenty clean texts has such a one.
SIGNIFICANT = 3.0


@dataclass
class ToxicityModel:
    """Scores of words and their beginnings, the background drift, and the calibration."""

    scores: dict[str, float] = field(default_factory=dict)
    drift: float = -0.05
    decay: float = 1.0
    spread: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def word_score(self, word: str) -> float:
        """The score of the word or of its longest known beginning, else the drift."""
        word = word.lower()
        for part in (word + END, *(word[:n] for n in BEGINNINGS[::-1] if len(word) >= n)):
            if part in self.scores:
                return self.scores[part]
        return self.drift

    def segments(self, words: list[str], known: dict[str, float]) -> list[tuple[float, int, int]]:
        """``(sum, start, end)`` of every maximal scoring segment of the ``words`` of a text.

        ``known`` remembers word scores from text to text.
        """
        for w in set(words).difference(known):
            known[w] = self.word_score(w)
        return maximal_segments([known[w] for w in words])

    def chance(self, sums: list[float], n_words: int) -> float:
        """Minus the log of the chance that a clean text of ``n_words`` words has passages with such ``sums``.

        Tried are the best passage, the best two, and so on, as long as each is significant alone; each further one
        must make up for the choice.
        """
        common = math.log(self.spread * max(n_words, 1))
        best, total = 0.0, 0.0
        for r, s in enumerate(sorted(sums, reverse=True), 1):
            total += self.decay * s - common
            if r == 1:
                rate = math.exp(-min(max(total, -500.0), 500.0))
                best = -math.log(max(-math.expm1(-rate), 1e-300)) if rate > 1e-12 else -math.log(max(rate, 1e-300))
            elif self.decay * s < common + SIGNIFICANT:
                break
            elif total > r:
                orders = math.lgamma(r + 1) + math.lgamma(r)
                best = max(best, total - (r - 1) * math.log(total) + orders - r * math.log(2))
        return best

    def score(self, sums: list[float], n_words: int) -> float:
        z = self.slope * min(self.chance(sums, n_words), 60.0) + self.offset
        return 1.0 / (1.0 + math.exp(-max(min(z, 500.0), -500.0)))


def maximal_segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments ``(sum, start, end)`` of a sequence, in linear time.

    A segment on the stack keeps the sum before it (``left``) and up to its end (``right``). A new positive
    score joins earlier segments as long as one began lower and ended lower.
    """
    stack: list[list] = []  # left, right, start, end, index of the nearest segment that began lower
    total = 0.0
    for i, s in enumerate(scores):
        if s <= 0:
            total += s
            continue
        left, total = total, total + s
        start, j = i, len(stack) - 1
        while True:
            while j >= 0 and stack[j][0] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= total:
                break
            left, start = stack[j][0], stack[j][2]
            del stack[j:]
            j = len(stack) - 1
        stack.append([left, total, start, i + 1, j])
    return [(right - left, start, end) for left, right, start, end, _ in stack]


def features(word: Column) -> Column:
    """The whole word with its end mark, and its beginnings."""
    short = [F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in BEGINNINGS]
    return F.array_compact(F.array(F.concat(word, F.lit(END)), *short))


def train(labelled: DataFrame, max_features: int = 50_000, prior: float = 20.0, min_texts: int = 4,
          min_z: float = 4.0) -> ToxicityModel:
    """Fit the model on ``labelled`` (``text, toxic``), a bounded number of rows.

    A feature counts once per text. Kept are at most ``max_features`` features that occur in ``min_texts`` texts
    and whose log-odds lie ``min_z`` standard errors from none, the surest first. Without rows of both labels
    every text scores low.
    """
    model = ToxicityModel()
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).persist()
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        rows.unpersist()
        return model
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    found = F.array_distinct(F.flatten(F.transform(words, features)))
    counts = (rows.select("toxic", F.explode(found).alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).filter(F.col("n") >= min_texts))
    # Rates as seen with a prior of `prior` texts at the overall rate; the error follows from the counts.
    base = toxic / (toxic + clean)
    t, c = F.col("t") + prior * base, F.col("n") - F.col("t") + prior * (1 - base)
    odds = F.log(t / c) - math.log(base / (1 - base))
    kept = (counts.withColumn("z", F.abs(odds) / F.sqrt(1 / t + 1 / c)).filter(F.col("z") >= min_z)
            .orderBy(F.desc("z"), "feature").limit(max_features).collect())
    # Longer features shrink towards the rate of their longest kept beginning instead of the overall rate.
    rate: dict[str, float] = {}
    for r in sorted(kept, key=lambda r: (r["feature"].endswith(END), len(r["feature"]))):
        word = r["feature"].rstrip(END)
        stem = next((rate[word[:n]] for n in BEGINNINGS[::-1] if word[:n] in rate and word[:n] != r["feature"]), base)
        rate[r["feature"]] = (r["t"] + prior * stem) / (r["n"] + prior)
    model.scores = {f: math.log(p / (1 - p)) - math.log(base / (1 - base)) for f, p in rate.items()}
    calibrate(model, rows)
    rows.unpersist()
    return model


def scored_text(model: ToxicityModel, text: str, known: dict[str, float]) -> tuple[list[float], int, float, list[dict]]:
    """The sums of all segments, the number of words, the score and the toxic passages of a text.

    Every word counts at each of its places, so a passage is found even if its words stood in the text before.
    """
    if len(known) > 150_000:
        known.clear()
    words = WORD.findall(text)
    segments = model.segments(words, known)
    sums = [s for s, _, _ in segments]
    score = model.score(sums, len(words))
    passages = []
    if score >= NOTABLE:
        spans = [m.span() for m in WORD.finditer(text)]
        passages = [{"start": spans[a][0], "end": spans[b - 1][1], "sum": s} for s, a, b in segments
                    if model.score([s], len(words)) >= NOTABLE]
    return sums, len(words), score, passages


def best_segments(rows: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """``keep, sums, words, score, passages`` of each row's ``text`` (see :func:`scored_text`)."""
    prepare_workers(rows.sparkSession)
    kind = rows.schema[keep].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        kinds = [pa.list_(pa.float64()), pa.int64(), pa.float64(),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("sum", pa.float64())]))]
        for batch in batches:
            out = [scored_text(model, value.as_py() or "", known) for value in batch.column(1)]
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[keep, "sums", "words", "score", "passages"])

    return rows.select(keep, "text").mapInArrow(
        scan, f"{keep} {kind}, sums array<double>, words long, score double, "
              "passages array<struct<start: long, end: long, sum: double>>")


def calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the extreme-value law to the best sums of clean texts, and the logistic curve to all of them."""
    seen = best_segments(rows, model, "toxic").select("toxic", "sums", "words").collect()  # as many as were labelled
    y, words = (np.array([r[k] for r in seen], float) for k in ("toxic", "words"))
    best = np.array([max(r["sums"], default=0.0) for r in seen])
    clean = best[y == 0]
    # Gumbel by moments; the location gives the number of chances per word.
    model.decay = math.pi / math.sqrt(6) / max(float(clean.std()), 0.25)
    model.spread = math.exp(model.decay * float(clean.mean()) - np.euler_gamma) / float(words[y == 0].mean())
    x = np.minimum([model.chance(r["sums"], r["words"]) for r in seen], 60.0)
    a, b = 0.5, -3.0
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p)
        grad = np.array([((p - y) * x).sum() + 1e-2 * a, (p - y).sum() + 1e-2 * b])
        hess = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-2]])
        step = np.linalg.solve(hess, grad)
        a, b = a - float(np.clip(step[0], -1, 1)), b - float(np.clip(step[1], -2, 2))
    # Without any evidence a text stays below the threshold, however many of the labelled ones are toxic.
    model.slope, model.offset = max(a, 1e-3), min(b, -1.0)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, id_col: str = "doc_id",
             text_col: str = "text") -> ToxicityModel:
    """A model from about ``max_rows`` of the rows of ``docs`` that ``labels`` (``doc_id, toxic``) marks.

    They are picked by the hash of their id; held-out ids and nulls teach nothing.
    """
    taught = labels.select("doc_id", "toxic").dropna().filter(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(taught.count(), 1))
    # The sample has a bounded number of short rows, so it can go to every task.
    return train(texts(docs, id_col, text_col).join(F.broadcast(taught.filter(hash_share(F.col("doc_id"), share))), "doc_id"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, score, predicted`` and the toxic ``passages``.

    A null or empty text scores like a text without any toxic word. Repeated rows give a row each; an empty
    table gives none.
    """
    model = train_on(docs, labels, id_col=id_col, text_col=text_col)
    scored = best_segments(texts(docs, id_col, text_col), model, "doc_id")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged and without a shuffle."""
    model = train_on(docs, labels, id_col=id_col, text_col=text_col)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            clean = [scored_text(model, value.as_py() or "", known)[2] < threshold for value in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
