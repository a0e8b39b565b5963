"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent. One keeps the natural mix, zero gives every source
the same weight; the exponent is found by bisection, as the flattest mix that repeats no source more often than
allowed, or as the mix of a wanted entropy. Weights become an order of training: each pass over a source is a
fresh permutation of its documents, and blocks of equal token budget take from every source in proportion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import stored


def tempered(tokens: list[float], exponent: float) -> list[float]:
    """Weights proportional to the token shares raised to ``exponent``."""
    top = max(tokens)
    powers = [(t / top) ** exponent for t in tokens]
    return [p / sum(powers) for p in powers]


def entropy(weights: list[float]) -> float:
    """Entropy in nats."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def repetitions(tokens: list[float], weights: list[float]) -> list[float]:
    """Passes over each source when the least repeated one is read exactly once."""
    rates = [w / t for w, t in zip(weights, tokens, strict=True)]
    return [r / min(rates) for r in rates]


def fit_exponent(tokens: list[float], max_repetition: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest exponent in 0 to 1 that respects the repetition limit, or that has at most the target entropy.

    Both fall as the exponent grows, so bisection finds it. An entropy out of reach gives the nearest end.
    """

    def too_flat(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if max_repetition is not None and max(repetitions(tokens, weights)) > max_repetition:
            return True
        return target_entropy is not None and entropy(weights) > target_entropy

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def word_count(text: Column) -> Column:
    """Words parted by white space, the default measure of length; an empty text counts as one."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


class SourcePlan:
    """Weights and passes of a closed list of sources; ``totals`` has a row with ``source, tokens`` for each."""

    def __init__(self, totals: list, max_repetition: float, target_entropy: float | None = None):
        self.totals = totals
        self.tokens = [float(r["tokens"]) for r in totals]
        self.weights = tempered(self.tokens, fit_exponent(self.tokens, max_repetition, target_entropy))
        self.passes = repetitions(self.tokens, self.weights)

    def value(self, source: Column, values: list) -> Column:
        """The value of the row's source, from a literal map."""
        pairs = [x for r, v in zip(self.totals, values, strict=True) if r["source"] is not None for x in (F.lit(r["source"]), F.lit(v))]
        of_null = next((v for r, v in zip(self.totals, values, strict=True) if r["source"] is None), None)
        return F.when(source.isNull(), F.lit(of_null)).otherwise(F.create_map(*pairs)[source] if pairs else F.lit(None))


def mix_sources(docs: DataFrame, source: Column | None = None, tokens: Column | None = None,
                max_repetition: float = 2.0, target_entropy: float | None = None, block_tokens: int = 1_000_000,
                seed: int = 0, rows_per_slice: int = 2_000, id_col: str = "doc_id") -> DataFrame:
    """Every draw of a document in the mix: ``doc_id, source, n_tokens, pass, block, position``.

    ``block`` is the training block of about ``block_tokens`` tokens, ``position`` a random order inside it.
    No document is left out: the largest source is read once, and the others up to ``max_repetition`` times,
    the last pass in part. A null source is a source of its own; repeated rows are separate documents. Sources
    are a closed list (the driver holds one number for each). An empty table gives an empty mix.

    A source may hold most rows: running token sums are taken within slices of about ``rows_per_slice`` rows,
    and the slices' sums are added up apart.
    """
    source = F.col("source") if source is None else source
    tokens = word_count(F.col("text")) if tokens is None else tokens
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), source.cast("string").alias("source"), tokens.alias("n_tokens"),
                              F.monotonically_increasing_id().alias("row")))
    totals = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")).collect()
    kind = rows.schema["doc_id"].dataType.simpleString()
    if not totals:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {kind}, source string, n_tokens long, pass int, block long, position long")
    plan = SourcePlan(totals, max_repetition, target_entropy)
    sizes, weights, passes = plan.tokens, plan.weights, plan.passes

    def per_source(values: list) -> Column:
        return plan.value(F.col("source"), values)

    slices = per_source([r["n"] // rows_per_slice + 1 for r in totals])
    drawn = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(per_source(passes) - 1e-9).cast("int") - 1)))
    drawn = (drawn.withColumn("draw", F.xxhash64("row", "pass", F.lit(seed)))
             .withColumn("slice", F.pmod(F.shiftright("draw", 20), slices)))
    keys = ["source", "pass", "slice"]
    sums = drawn.groupBy(*keys).agg(F.sum("n_tokens").alias("slice_tokens"))
    before = Window.partitionBy("source").orderBy("pass", "slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)).alias("tokens_before"))
    # One row per slice, thousands of times fewer than documents; the join key is whole for a null source, too.
    named = [F.coalesce(F.col("source"), F.lit("")).alias("k_source"), F.col("source").isNull().alias("k_null"),
             F.col("pass").alias("k_pass"), F.col("slice").alias("k_slice"), "tokens_before"]
    at = Window.partitionBy(*keys).orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(at), F.lit(0))).join(
        sums.select(*named), (F.coalesce(F.col("source"), F.lit("")) == F.col("k_source"))
        & (F.col("source").isNull() == F.col("k_null")) & (F.col("pass") == F.col("k_pass")) & (F.col("slice") == F.col("k_slice")))
    start = F.col("tokens_before") + F.col("_inside")
    return placed.filter(start < per_source([p * t for p, t in zip(passes, sizes, strict=True)])).select(
        "doc_id", "source", "n_tokens", "pass",
        F.floor(start / per_source([w * block_tokens for w in weights])).cast("long").alias("block"),
        F.xxhash64("draw", F.lit("order")).alias("position"))


def mixed_documents(docs: DataFrame, max_repetition: float = 2.0, block_tokens: int = 1_000_000, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix draws them: each row once or more, in the order of training blocks, all columns unchanged.

    Where a pass puts a row is a hash of the row's id and text, so rows are drawn where they lie, without a join.
    Blocks so hold ``block_tokens`` tokens on average, and the passes of one document lie in blocks far apart. Written
    files hold neighbouring blocks. Rows with a null source are a source of their own, null and empty texts count as one
    token, and every row is drawn at least once, rows that repeat an id and text too. An empty table stays empty.
    """
    source, tokens = F.col(source_col).cast("string"), word_count(F.col(text_col))
    totals = docs.groupBy(source.alias("source")).agg(F.sum(tokens).alias("tokens")).collect()
    if not totals:
        return docs
    plan = SourcePlan(totals, max_repetition)
    # Rows travel as one column, so that theirs cannot clash with those added here.
    rows = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.col(id_col).cast("string"), text_col).alias("key"),
        plan.value(source, plan.passes).alias("passes"),
        plan.value(source, [t / (w * block_tokens) for t, w in zip(plan.tokens, plan.weights, strict=True)]).alias("blocks"))
    drawn = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
    place = F.pmod(F.xxhash64("key", "pass", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = drawn.withColumn("at", F.col("pass") + place).filter((F.col("pass") == 0) | (F.col("at") < F.col("passes")))
    order = [F.floor(F.col("at") * F.col("blocks")), F.xxhash64("key", "at")]
    return drawn.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
