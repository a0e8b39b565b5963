"""Retrieval jobs: chunks, embeddings, chunk and image search, RAG context, citations and answers,
question embeddings and hybrid keyword + vector search (see ``tessera.plans.web`` for conventions)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import inference as I
from tessera.operators import keywords as K
from tessera.operators import retrieval as R
from tessera.operators import vectors as V
from tessera.plans.vectors import question_corpus
from tessera.session import shared_dir
from tessera.sources.store import TableStore, artifact_key
from tessera.sources.tables import read_table

TOP_N = 3
#: Width of the hashed text vectors used for chunk and question search.
EMBED_DIM = 256


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping 1000-character chunks (100 overlap) of every document."""
    return R.chunk_documents(read_table(spark, root, "documents"), 1000, 100)


CHUNK_DOCUMENTS_SQL = """
WITH d AS (SELECT doc_id, source, coalesce(text, '') AS t, length(coalesce(text, '')) AS n FROM documents),
c AS (SELECT doc_id, source, t,
             greatest(1, CASE WHEN n - 100 > 0 THEN CAST(ceil((n - 100) / 900.0) AS INTEGER) - 1 ELSE 0 END + 1) AS cnt
      FROM d)
SELECT doc_id, source, CAST(k AS INTEGER) AS chunk_number, substring(t, (k - 1) * 900 + 1, 1000) AS chunk_text
FROM c, range(1, cnt + 1) r(k)
"""


def _metadata(spark: SparkSession, root: str) -> DataFrame:
    """The stored chunk metadata of ``root`` (built once, then reused by searches)."""
    store = TableStore(spark)
    name = f"chunk_metadata_{artifact_key(spark, root, ['documents'], dim=EMBED_DIM)}"
    if not store.exists(name):
        store.write_version(name, R.chunk_metadata(read_table(spark, root, "documents"), dim=EMBED_DIM))
    return store.read(name)


def chunk_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of every document with page and chunk embeddings, stored for search."""
    return _metadata(spark, root)


def _questions(spark: SparkSession, root: str) -> DataFrame:
    bench = read_table(spark, root, "benchmark")
    return R.embed(bench.select(F.col("item_id").alias("query_id"), F.col("text").alias("question")),
                   "question", dim=EMBED_DIM)


def search_text_chunks(spark: SparkSession, root: str, column: str = "chunk_embedding") -> DataFrame:
    """Top chunks per benchmark question by cosine similarity on the chosen vector column."""
    return R.search_chunks(_questions(spark, root), _metadata(spark, root), column, TOP_N)


def rag_citations(spark: SparkSession, root: str, best_only: bool = False) -> DataFrame:
    """Source, document, chunk, rank and score of every retrieval hit."""
    meta = _metadata(spark, root)
    hits = R.search_chunks(_questions(spark, root), meta, "chunk_embedding", TOP_N)
    return R.citations(hits, meta, best_only=best_only)


def rag_context(spark: SparkSession, root: str) -> DataFrame:
    """Per question: retrieved chunk texts in rank order and the filled answer prompt."""
    meta = _metadata(spark, root)
    questions = _questions(spark, root)
    hits = R.search_chunks(questions, meta, "chunk_embedding", TOP_N)
    return R.build_context(questions.select("query_id", "question"), hits, meta).select(
        "query_id", "question", "context", "images", "prompt")


def rag_answer(spark: SparkSession, root: str) -> DataFrame:
    """Retrieve, assemble, answer (stand-in extractive model) and cite, per question."""
    meta = _metadata(spark, root)
    questions = _questions(spark, root)
    hits = R.search_chunks(questions, meta, "chunk_embedding", TOP_N)
    ctx = R.build_context(questions.select("query_id", "question"), hits, meta)
    return R.answer(ctx, R.ExtractiveAnswerer, R.citations(hits, meta))


def embed_questions(spark: SparkSession, root: str) -> DataFrame:
    """The question corpus with a title embedding (hashed term counts; a user model can be passed to ``embed``)."""
    return R.embed(question_corpus(spark, root), "title")


def hybrid_search(spark: SparkSession, root: str, n: int = 10, per_list: int = 20, rrf_k: int = 60) -> DataFrame:
    """Every question's title searched against the question corpus by keywords and by vectors, merged.

    Keyword scores come from a stored inverted index (BM25); vector scores are cosine similarities of hashed
    character-trigram vectors, which also match spelling variants. Each side gives a ranked list of
    ``per_list`` documents per query; the lists are merged by reciprocal rank fusion (Cormack et al., 2009):
    score = sum of 1 / (rrf_k + rank). Useful to find questions posted again under a new id.
    """
    corpus = question_corpus(spark, root).select(F.col("id").cast("long"), "title")
    queries = read_table(spark, root, "forum_questions").select(F.col("id").cast("long"), "title")
    store, name = TableStore(spark), f"keyword_index_{artifact_key(spark, root, ['forum_questions'])}"
    if not store.exists(name):
        K.build_keyword_index(store, name, corpus, "id", "title")
    keyword = (K.keyword_search(store.read(name), queries, per_list, "id", "title")
               .select("query_id", "doc_id", F.col("rank").alias("keyword_rank")))
    grams = PipelineModel([
        RegexTokenizer(inputCol="title", outputCol="_c", pattern="", gaps=True, toLowercase=True),
        NGram(inputCol="_c", outputCol="_g", n=3), HashingTF(inputCol="_g", outputCol="_tf", numFeatures=1024)])

    def vectors(df: DataFrame) -> DataFrame:
        counted = grams.transform(df.withColumn("title", F.coalesce("title", F.lit(""))))
        return V.usable(counted.select("id", vector_to_array("_tf").alias("v"), F.lit(1024).alias("dim")), "id", "v", nonzero=True)

    vector = (V.block_top_k(vectors(queries), vectors(corpus), per_list, cosine=True)
              .select("query_id", F.col("neighbor_id").alias("doc_id"), F.col("rank").alias("vector_rank")))
    merged = keyword.join(vector, ["query_id", "doc_id"], "full_outer")
    rrf = (F.coalesce(F.lit(1.0) / (F.lit(rrf_k) + F.col("keyword_rank")), F.lit(0.0))
           + F.coalesce(F.lit(1.0) / (F.lit(rrf_k) + F.col("vector_rank")), F.lit(0.0)))
    scored = merged.withColumn("rrf_score", rrf)
    return (R.top_n_by(scored, "query_id", "rrf_score", n, "doc_id")
            .select("query_id", F.col("rank").cast("int"), "doc_id", "rrf_score", "keyword_rank", "vector_rank"))


def _image_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per inspected image: caption from its latest parsed result and three vectors.

    ``caption_embedding`` embeds the caption text, ``image_embedding`` stands in for an image model (it
    embeds the image's path words), and ``combined_embedding`` embeds both texts together.
    """
    parsed = I.parse_inspection_responses(read_table(spark, root, "inspection_log")).join(
        read_table(spark, root, "inspection_log").select("request_id", "sent_at", "image_uri"),
        ["request_id", "sent_at"])
    latest = parsed.groupBy("image_uri").agg(F.max(F.struct("sent_at", "label")).alias("s"))
    path_words = F.regexp_replace("image_uri", r"[/_.:]+", " ")
    images = latest.select(
        "image_uri",
        F.concat(F.coalesce(F.col("s.label"), F.lit("unlabelled")), F.lit(" image "), path_words).alias("caption"),
        path_words.alias("_path"))
    images = R.embed(images, "caption", out="caption_embedding")
    images = R.embed(images, "_path", out="image_embedding")
    images = R.embed(images.withColumn("_both", F.concat_ws(" ", "caption", "_path")), "_both",
                     out="combined_embedding")
    return images.drop("_path", "_both")


def search_images(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """Text queries (one per result label) against captions, and every image against image vectors."""
    # The image table feeds both searches, the query labels and the caption joins: it is checkpointed once
    # to the shared folder instead of being recomputed (with its log scan) by each of them.
    shared_dir(spark)
    images = _image_table(spark, root).withColumn("image_id", F.xxhash64("image_uri")).checkpoint(eager=True)
    labels = images.select(F.split("caption", " ")[0].alias("label")).distinct()
    text_q = R.embed(labels.select(F.xxhash64("label").alias("query_id"),
                                   F.concat(F.col("label"), F.lit(" image")).alias("query")), "query")
    results = []
    for kind, qdf, column, exclude in [("text", text_q, "caption_embedding", False),
                                       ("image", images.select(F.col("image_id").alias("query_id"),
                                                               F.col("image_uri").alias("query"),
                                                               F.col("image_embedding").alias("embedding")),
                                        "image_embedding", True)]:
        q = V.usable(qdf.select(F.col("query_id").alias("id"), F.col("embedding").alias("v"),
                                F.size("embedding").alias("dim")), "id", "v", nonzero=True)
        c = V.usable(images.select(F.col("image_id").alias("id"), F.col(column).alias("v"),
                                   F.size(column).alias("dim")), "id", "v", nonzero=True)
        top = V.block_top_k(q, c, top_n, cosine=True, exclude_self=exclude)
        results.append(top.join(qdf.select("query_id", "query"), "query_id")
                       .join(images.select(F.col("image_id").alias("neighbor_id"), "image_uri", "caption"),
                             "neighbor_id")
                       .select(F.lit(kind).alias("query_kind"), "query", "rank", "image_uri", "caption", "score"))
    return results[0].unionByName(results[1])


def duplicate_questions(spark: SparkSession, root: str, min_score: float = 0.97) -> DataFrame:
    """Pairs of questions whose titles are near copies: a question posted again under a new id.

    Titles are trimmed, lower-cased and compared by their character trigrams, which stay alike under small changes.
    Equal titles are compared once; a title of fewer than three characters has no near copies.
    """
    questions = read_table(spark, root, "forum_questions").select(F.col("id").cast("long"), "title")
    known = questions.withColumn("text", F.lower(F.trim("title"))).filter(F.char_length("text") > 2)
    texts = known.groupBy("text").agg(F.min("id").alias("text_id"))
    pairs = K.sparse_cosine_pairs(K.term_counts(texts, "text_id", K.trigrams(F.col("text"))), min_score)
    alike = pairs.union(texts.select("text_id", "text_id", F.lit(1.0)))
    members = known.join(texts, "text").select("text_id", "id", "title")
    a, b = (members.select(F.col("text_id").alias(f"text_{n}"), F.struct("id", "title").alias(n)) for n in ("a", "b"))
    met = (alike.join(a, alike["i"] == a["text_a"]).join(b, alike["j"] == b["text_b"])
           .filter((F.col("i") != F.col("j")) | (F.col("a.id") < F.col("b.id")))
           .select("score", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")))
    return met.select(F.col("low.id").alias("i"), F.col("high.id").alias("j"), "score", F.col("low.title").alias("title_i"),
                      F.col("high.title").alias("title_j"))
