"""Secret scans: fixed patterns, and strings that read like random characters rather than like identifiers.

Two first-order Markov models of characters are trained from labelled strings, one on random strings and one
on ordinary identifiers. A string is a secret when the log-likelihood ratio of the two is high in total and
per character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import hash_share, prepare_workers, texts

#: Patterns by kind, in the order that breaks ties; the group holds the secret itself.
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of hex digits counts from this length; a shorter run holds no longer one.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings that the models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Nats of log-likelihood ratio that a secret needs in total and per character pair.
TOTAL_NATS, PAIR_NATS = 20.0, 0.8
#: Counts that the overall shares of characters weigh against those after one character.
SMOOTHING = 20.0


def labelled_strings(docs: DataFrame, sample_documents: int = 4000, random_strings: int = 4000,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``value, is_random``: strings to train on.

    Ordinary identifiers come from about ``sample_documents`` documents, picked by the hash of their id, less
    the strings that the fixed patterns take for secrets. Random strings are hashes of counters, written in
    base 64 and in hex.
    """
    spark = docs.sparkSession
    share = min(1.0, sample_documents / max(docs.count(), 1))
    words = (texts(docs, id_col, text_col).filter(hash_share(F.col("doc_id"), share))
             .select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"))
             .filter(~F.col("value").rlike("^AKIA[A-Z0-9]{16,}$|[0-9a-f]{24,}")))
    digest = F.sha2(F.concat(F.lit("random string "), F.col("id").cast("string")), 256)
    drawn = spark.range(random_strings).select(
        F.when(F.col("id") % 2 == 0, F.regexp_replace(F.base64(F.unhex(digest)), "=", "")).otherwise(digest).alias("value"))
    return words.select("value", F.lit(False).alias("is_random")).union(drawn.select("value", F.lit(True)))


def train_ratio(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each pair of neighbouring characters, a fixed-size matrix.

    ``strings`` has ``value`` and ``is_random``. Pairs are counted by Spark. What follows a rare character is
    smoothed towards how common characters are overall, and a label without strings leaves an even model.
    """
    k = len(ALPHABET)
    pairs = strings.select("is_random", F.explode(F.expr(
        "transform(sequence(1, greatest(length(value) - 1, 1)), i -> substring(value, i, 2))")).alias("pair"))
    counts = np.zeros((2, k, k))
    place = {c: i for i, c in enumerate(ALPHABET)}
    # At most two labels times the square of the alphabet come back.
    allowed = pairs.filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    for r in allowed.groupBy("is_random", "pair").count().collect():
        counts[int(r["is_random"]), place[r["pair"][0]], place[r["pair"][1]]] += r["count"]
    overall = counts.sum(axis=1, keepdims=True) + 1
    overall /= overall.sum(axis=2, keepdims=True)
    logs = np.log((counts + SMOOTHING * overall) / (counts.sum(axis=2, keepdims=True) + SMOOTHING))
    return logs[1] - logs[0]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns: leftmost matches per kind, those too short left out."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(spans)


class SecretFinder:
    """Finds secrets of all kinds in a text."""

    def __init__(self, ratio: np.ndarray):
        self.ratio = ratio
        self.code = np.zeros(128, np.int64)
        self.code[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

    def is_random(self, value: str) -> bool:
        codes = self.code[np.frombuffer(value.encode("ascii"), np.uint8)]
        nats = self.ratio[codes[:-1], codes[1:]].sum()
        return bool(nats >= max(TOTAL_NATS, PAIR_NATS * (len(value) - 1)))

    def spans(self, text: str) -> tuple[list, list]:
        """The spans of the fixed patterns, and those with the random strings that touch none of them."""
        base = base_spans(text)
        more, i, reach = [], 0, 0
        for m in CANDIDATE.finditer(text):
            while i < len(base) and base[i][0] < m.end():
                reach = max(reach, base[i][2])
                i += 1
            if reach <= m.start() and self.is_random(m[0]):
                more.append((m.start(), 3, m.end()))
        return base, sorted(base + more)


def span_list(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined; code points, the end exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, strings: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans, redacted``.

    ``strings`` are the labelled training strings (default: :func:`labelled_strings` of ``docs``). A null or
    empty text has no span. Repeated rows and null ids give a row each. One pass over the texts, no shuffle.
    """
    prepare_workers(docs.sparkSession)
    ratio = train_ratio(strings if strings is not None else labelled_strings(docs, id_col=id_col, text_col=text_col))
    rows = texts(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(ratio)
        for batch in batches:
            counts, digests, lists, clean = [], [], [], []
            for value in batch.column(1):
                text = value.as_py()
                base, spans = finder.spans(text)
                kinds = [kind for _, kind, _ in spans]
                counts.append([kinds.count(k) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(span_list(base).encode()).hexdigest())
                lists.append(span_list(spans))
                clean.append(redacted(text, spans))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(digests, pa.string()), pa.array(lists, pa.string()),
                 pa.array(clean, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, "
                                 "base_sha256 string, spans string, redacted string")


def redact_secrets(docs: DataFrame, strings: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by a mark; all rows and the other columns stay."""
    prepare_workers(docs.sparkSession)
    ratio = train_ratio(strings if strings is not None else labelled_strings(docs, id_col=id_col, text_col=text_col))
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(ratio)
        for batch in batches:
            found = ((t, finder.spans(t)[1]) if t is not None else (None, []) for t in (x.as_py() for x in batch.column(at)))
            text = pa.array([redacted(t, spans) if spans else t for t, spans in found], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), text)

    return docs.mapInArrow(clean, docs.schema)
