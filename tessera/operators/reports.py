"""Reports as pages of text and images: a searchable image table, and answers drawn from text and images together.

Texts are compared by how often their words occur, hashed to a fixed number of places. Counts are whole numbers, so
a matrix product adds them up exactly in any order: equal texts score alike in whichever task they are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import fill_template
from tessera.operators.inference import CallConfig, infer
from tessera.operators.retrieval import ANSWER_TEMPLATE, ExtractiveAnswerer, chunk_documents, model_embedding
from tessera.session import ship_package

#: Length of the vectors of texts and images.
DIMENSION = 256
#: Questions and items that one task compares.
QUESTION_BLOCK, ITEM_BLOCK = 2_048, 16_384


def word_counts(df: DataFrame, text_col: str, out: str, dim: int = DIMENSION) -> DataFrame:
    """Add how often words of ``text_col`` fall on each of ``dim`` places; all 0 for a null text or one without words."""
    words = PipelineModel([RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\W+"),
                           HashingTF(inputCol="_words", outputCol="_counts", numFeatures=dim)])
    counted = words.transform(df.withColumn("_text", F.coalesce(text_col, F.lit(""))))
    return counted.withColumn(out, vector_to_array("_counts")).drop("_text", "_words", "_counts")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def byte_frequencies(files: list[bytes]) -> np.ndarray:
    """The default image model: how often each byte value occurs in a file, scaled to length 1."""
    return unit(np.array([np.bincount(np.frombuffer(f, dtype=np.uint8), minlength=DIMENSION) for f in files], dtype=float))


def image_table(images: DataFrame, text_model: Callable | None = None, image_model: Callable | None = None,
                config: CallConfig | None = None) -> DataFrame:
    """Each image with its description and vectors of the description, of the file, and of both.

    ``text_model`` builds a client that turns a list of descriptions into vectors, ``image_model`` one for a list of
    files; both get empty values for null ones, and must give vectors of one length. By default they count words
    and bytes. The vector of both is the sum of the two, scaled to length 1.
    """
    rows = images.select("image_id", "file_name", "page_num", "img_path", "img_desc", "content")
    if text_model is None:
        rows = word_counts(rows, "img_desc", "text")
    else:
        rows = model_embedding(rows, "img_desc", text_model, "text", config)
    names = ["text_embedding_from_image_description", "mm_embedding_from_img_only", "mm_embedding_from_text_desc_and_img"]
    kept = rows.columns[:5]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in names])
    ship_package(images.sparkSession)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = image_model() if image_model else byte_frequencies
        for batch in batches:
            if batch.num_rows:
                text = np.array(batch.column("text").to_pylist(), dtype=float)
                text = text if text_model else unit(text)
                image = np.asarray(model([f or b"" for f in batch.column("content").to_pylist()]), dtype=float)
                vectors = [pa.array(list(v), pa.list_(pa.float64())) for v in (text, image, unit(text + image))]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + vectors, names=kept + names)

    return rows.mapInArrow(embed, schema)


def best_by_words(questions: DataFrame, items: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``question, rank, score`` and ``keys`` of the ``n`` items most like each question.

    ``questions`` has distinct ``question`` texts; ``items`` has a ``text`` and whole-number ``keys``, which order
    equal scores. The score is the cosine similarity of word counts, to six places; without words it is 0. Every
    question meets every item, block by block; no row is made per pair.
    """
    spark = questions.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    question_blocks = math.ceil(max(1, questions.count()) / QUESTION_BLOCK)
    item_blocks = max(math.ceil(items.count() / ITEM_BLOCK), tasks // question_blocks, 1)

    def blocks(df: DataFrame, mine: str, count: int, by: list[str], other: str, others: int) -> DataFrame:
        return (df.withColumn(mine, F.pmod(F.xxhash64(*by), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    asked = word_counts(questions.select("question"), "question", "counts")
    asked = blocks(asked, "q", question_blocks, ["question"], "i", item_blocks)
    found = word_counts(items.select(*keys, "text"), "text", "counts").drop("text")
    found = blocks(found, "i", item_blocks, keys, "q", question_blocks)

    def compare(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if not len(ask) or not len(have):
            return pd.DataFrame(columns=["question", *keys, "score"])
        have = have.sort_values(keys, ignore_index=True)
        a, b = np.vstack(ask["counts"]), np.vstack(have["counts"])
        square_a, square_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
        parts = []
        for text, counts, square in zip(ask["question"], a, square_a):
            lengths = np.sqrt(square * square_b)
            score = np.round(np.divide(b @ counts, lengths, out=np.zeros(len(b)), where=lengths > 0), 6)
            # Only what reaches the n-th score is sorted; rows are in key order, which a stable sort keeps.
            least = np.partition(score, -n)[-n] if len(score) > n else -1.0
            close = np.flatnonzero(score >= least)
            best = close[np.argsort(-score[close], kind="stable")[:n]]
            parts.append(have.loc[best, keys].assign(question=text, score=score[best]))
        return pd.concat(parts)[["question", *keys, "score"]]

    types = ", ".join(f"{k} {items.schema[k].dataType.simpleString()}" for k in keys)
    top = (asked.groupBy("q", "i").cogroup(found.groupBy("q", "i"))
           .applyInPandas(compare, f"question string, {types}, score double"))
    best_first = Window.partitionBy("question").orderBy(F.desc("score"), *keys)
    return top.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= n)


def _ranked(hits: DataFrame, name: str, *columns) -> DataFrame:
    """The hits of each question as one array of structs, best first; their number is bounded."""
    rows = F.array_sort(F.collect_list(F.struct("rank", F.struct(*columns).alias("hit"))))
    return hits.groupBy("question").agg(F.transform(rows, lambda r: r["hit"]).alias(name))


def _without(name: str, *fields: str):
    """An array of structs without some of their fields."""
    return F.transform(name, lambda hit: hit.dropFields(*fields))


def answer_reports(pages: DataFrame, images: DataFrame, model_factory: Callable, n: int = 10,
                   config: CallConfig | None = None, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Answer the question noted at each page from the ``n`` best chunks of text and the ``n`` best images.

    The model gets pairs of a prompt and the files of the images found, in the order in which the prompt lists them;
    a null file is empty. Equal questions are asked once. ``text_hits`` and ``image_hits`` name the sources.
    """
    questions = pages.filter("question is not null").select("question").distinct()
    chunks = (chunk_documents(pages, id_col="page_id", keep=("file_name", "page_num"))
              .withColumnRenamed("chunk_text", "text"))
    text_hits = best_by_words(questions, chunks, ["page_id", "chunk_number"], n).join(chunks, ["page_id", "chunk_number"])
    image_hits = (best_by_words(questions, images.withColumnRenamed("img_desc", "text"), ["image_id"], n)
                  .join(images, "image_id").withColumn("content", F.coalesce("content", F.lit(b""))))
    text = _ranked(text_hits, "text", "file_name", "page_num", "chunk_number", "score", "text")
    image = _ranked(image_hits, "image", "file_name", "page_num", "img_path", "img_desc", "score", "content")
    # A table without images still answers from text.
    found = text.join(image, "question", "left").withColumn("image", F.coalesce("image", F.array()))
    lines = F.transform("image", lambda i: F.concat(i["img_path"], F.lit(": "), F.coalesce(i["img_desc"], F.lit(""))))
    context = F.array_join(F.transform("text", lambda t: t["text"]), "\n")
    asked = found.select(
        "question", _without("text", "text").alias("text_hits"), _without("image", "content").alias("image_hits"),
        context.alias("context_text"), F.transform("image", lambda i: i["content"]).alias("files"),
        fill_template(template, {"context": context, "images": F.array_join(lines, "\n")}).alias("prompt"))
    answered = infer(asked, model_factory, "prompt", config, files_col="files")
    return (pages.select("page_id", "question").join(answered, "question")
            .select("page_id", "text_hits", "image_hits", "context_text", "prompt", F.col("response").alias("answer")))


class IllustratedAnswerer:
    """A deterministic stand-in for a model that reads text and images: the line of the context that fits best, and
    how many images came with it. It answers in pieces, as models do that stream."""

    def __call__(self, requests: list[tuple[str, list[bytes]]], settings: dict) -> list:
        lines = ExtractiveAnswerer()([prompt for prompt, _ in requests], settings)
        return [iter([line, f" ({len([f for f in files if f])} images)"]) for line, (_, files) in zip(lines, requests)]
