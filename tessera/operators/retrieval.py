"""Retrieval-augmented generation over document tables: chunking, embeddings, search, context, citations.

Embeddings come either from a user model (a callable from texts to vectors, run in batches in Python
workers) or, by default, from hashed term counts normalised to unit length, computed in the JVM by MLlib's
tokenizer, ``HashingTF`` and ``Normalizer``. Search is exact cosine top-n with the blocked kernel of
``tessera.operators.vectors``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import fill_template
from tessera.operators import vectors as V
from tessera.operators.inference import CallConfig, infer
from tessera.session import ship_package


def chunk_documents(docs: DataFrame, size: int = 1000, overlap: int = 100, id_col: str = "doc_id",
                    text_col: str = "text", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Overlapping character chunks of every text: chunk ``c`` starts at ``(c - 1) * (size - overlap)``.

    A chunk after the first exists while its start plus ``overlap`` is inside the text; an empty or NULL
    text gives one empty chunk. Chunks are generated per row (``sequence`` + ``posexplode``), so the work
    is spread with the documents and whole texts are always covered.
    """
    step = size - overlap
    text = F.coalesce(F.col(text_col), F.lit(""))
    n = F.char_length(text)
    extra = F.when(n - overlap > 0, F.ceil((n - overlap) / F.lit(step)) - 1).otherwise(0)
    count = F.greatest(F.lit(1), extra.cast("int") + 1)
    rows = docs.select(id_col, *keep, text.alias("_t"), F.sequence(F.lit(1), count).alias("_cs"))
    return (rows.select(id_col, *keep, "_t", F.explode("_cs").alias("chunk_number"))
            .select(id_col, *keep, F.col("chunk_number").cast("int"),
                    F.expr(f"substring(_t, (chunk_number - 1) * {step} + 1, {size})").alias("chunk_text")))


def hashed_embedding(df: DataFrame, text_col: str, out: str = "embedding", dim: int = 256) -> DataFrame:
    """Unit-length hashed word counts of ``text_col`` as ``array<float>`` (all-zero for texts without words)."""
    tmp = f"_{out}"
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="_emb_text", outputCol=f"{tmp}_tok", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol=f"{tmp}_tok", outputCol=f"{tmp}_tf", numFeatures=dim),
        Normalizer(inputCol=f"{tmp}_tf", outputCol=f"{tmp}_vec", p=2.0),
    ])
    src = df.withColumn("_emb_text", F.coalesce(F.col(text_col), F.lit("")))
    emb = pipe.fit(src).transform(src)
    return (emb.withColumn(out, F.transform(vector_to_array(f"{tmp}_vec"), lambda x: x.cast("float")))
            .drop("_emb_text", f"{tmp}_tok", f"{tmp}_tf", f"{tmp}_vec"))


def model_embedding(df: DataFrame, text_col: str, model_factory: Callable[[], Callable[[list[str]], list]],
                    out: str = "embedding", config: CallConfig | None = None) -> DataFrame:
    """Vectors from a user embedding model, called in batches; with a request rate, by ``max_tasks`` tasks."""
    cfg = config or CallConfig()
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.FloatType()))])
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time
        client = model_factory()
        rate = (cfg.requests_per_second / cfg.max_tasks) if cfg.requests_per_second else None
        last = 0.0
        for pdf in batches:
            vecs = []
            for start in range(0, len(pdf), cfg.batch_size):
                if rate:
                    wait = last + 1.0 / rate - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                texts = ["" if t is None else str(t) for t in pdf[text_col].iloc[start:start + cfg.batch_size]]
                vecs += [list(map(float, v)) for v in client(texts)]
            res = pdf.copy()
            res[out] = vecs
            yield res

    paced = df.repartition(cfg.max_tasks) if cfg.requests_per_second else df
    return paced.mapInPandas(run, schema)


def embed(df: DataFrame, text_col: str, model_factory=None, out: str = "embedding", dim: int = 256,
          config: CallConfig | None = None) -> DataFrame:
    """Add a vector per text: the user's model when given, else hashed term counts."""
    if model_factory is None:
        return hashed_embedding(df, text_col, out, dim)
    return model_embedding(df, text_col, model_factory, out, config)


def chunk_metadata(docs: DataFrame, size: int = 1000, overlap: int = 100, text_model=None,
                   dim: int = 256) -> DataFrame:
    """Chunks with a page (whole document) embedding and a chunk embedding."""
    pages = embed(docs.select("doc_id", "text"), "text", text_model, "page_embedding", dim).drop("text")
    # Joined before the texts are cut: chunks with their vectors are several times as large, and stay where they are made.
    chunks = chunk_documents(docs.join(pages, "doc_id"), size, overlap, keep=("source", "page_embedding"))
    return (embed(chunks, "chunk_text", text_model, "chunk_embedding", dim)
            .select("doc_id", "source", "chunk_number", "chunk_text", "page_embedding", "chunk_embedding"))


def search_chunks(queries: DataFrame, chunks: DataFrame, column: str = "chunk_embedding", top_n: int = 3,
                  query_id: str = "query_id", query_vec: str = "embedding") -> DataFrame:
    """For each query, the ``top_n`` chunks by cosine similarity on ``column``: rank, doc, chunk and score."""
    q = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_vec).alias("v"),
                       F.size(query_vec).alias("dim"))
    q = V.usable(q, "id", "v", nonzero=True)
    c = (V.usable(chunks.select("doc_id", "chunk_number", F.col(column).alias("v")), "doc_id", "v", nonzero=True)
         .select(F.xxhash64("doc_id", "chunk_number").alias("id"), "doc_id", "chunk_number", "v", F.size("v").alias("dim")))
    top = V.block_top_k(q, c, top_n, cosine=True, names=("doc_id", "chunk_number"))
    return top.select(F.col("query_id").alias(query_id), "rank", "doc_id", "chunk_number", "score")


def citations(hits: DataFrame, chunks: DataFrame, query_id: str = "query_id", best_only: bool = False) -> DataFrame:
    """Source, document, chunk, rank and score of each hit (or only each query's best hit)."""
    h = hits.filter(F.col("rank") == 1) if best_only else hits
    return (h.join(chunks.select("doc_id", "chunk_number", "source"), ["doc_id", "chunk_number"], "left")
            .select(query_id, "rank", "source", "doc_id", "chunk_number", "score"))


ANSWER_TEMPLATE = ("Answer the question using only the context below. If the context does not contain the "
                   "answer, say so.\n\nQuestion: {question}\n\nContext:\n{context}\n\nImages:\n{images}\n\nAnswer:")


def build_context(questions: DataFrame, hits: DataFrame, chunks: DataFrame, image_hits: DataFrame | None = None,
                  query_id: str = "query_id", template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Per question: retrieved chunk texts joined by newlines in rank order, image/caption pairs, the prompt.

    Each question's hits are bounded by ``top_n``, so the per-question aggregation stays small.
    """
    texts = hits.join(chunks.select("doc_id", "chunk_number", "chunk_text"), ["doc_id", "chunk_number"])
    ctx = texts.groupBy(query_id).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "chunk_text"))),
                                 lambda x: x["chunk_text"]), "\n").alias("context"))
    out = questions.join(ctx, query_id, "left")
    if image_hits is not None:
        pairs = image_hits.groupBy(query_id).agg(F.array_sort(F.collect_list(
            F.struct("rank", F.struct("image_uri", "caption").alias("pair")))).alias("_p"))
        out = out.join(pairs.select(query_id, F.transform("_p", lambda x: x["pair"]).alias("images")),
                       query_id, "left")
    else:
        out = out.withColumn("images", F.array().cast("array<struct<image_uri:string,caption:string>>"))
    image_text = F.array_join(F.transform(F.coalesce("images", F.array()),
                                          lambda x: F.concat(x["image_uri"], F.lit(": "), x["caption"])), "\n")
    prompt = fill_template(template, {"question": F.col("question"),
                                      "context": F.coalesce("context", F.lit("")), "images": image_text})
    return out.withColumn("context", F.coalesce("context", F.lit(""))).withColumn("prompt", prompt)


def answer(contexts: DataFrame, model_factory, cites: DataFrame, query_id: str = "query_id",
           config: CallConfig | None = None) -> DataFrame:
    """Generate an answer per prompt with the user's model and attach the ordered citations."""
    answered = infer(contexts.select(query_id, "question", "prompt"), model_factory, "prompt", config)
    cited = cites.groupBy(query_id).agg(F.array_sort(F.collect_list(
        F.struct("rank", "source", "doc_id", "chunk_number", "score"))).alias("citations"))
    return (answered.join(cited, query_id, "left")
            .select(query_id, "question", F.col("response").alias("answer"), "citations", "error"))


class ExtractiveAnswerer:
    """A deterministic stand-in generator: answers with the line of the whole context that
    shares most words with the rest of the prompt (ties to the first)."""

    def __call__(self, prompts: list[str], settings: dict) -> list[str]:
        out = []
        for p in prompts:
            before, _, rest = p.partition("Context:\n")
            context, _, after = rest.partition("\n\nImages:")
            asked = set(re.findall(r"\w+", (before + after).lower()))
            out.append(max(context.split("\n"), key=lambda line: len(asked & set(re.findall(r"\w+", line.lower())))))
        return out


def top_n_by(df: DataFrame, group: str, score: str, n: int, tie: str) -> DataFrame:
    """The ``n`` best rows per group (ties by ``tie``), with ``rank``; Spark limits per group before shuffling."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
