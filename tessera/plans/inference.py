"""Prompt, inference and response-log jobs (see ``tessera.plans.web`` for conventions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import inference as I
from tessera.sources.store import fresh_name, store_root
from tessera.sources.tables import read_table

NL = "chr(10)"


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """A topic-classification prompt per forum question."""
    return I.render_prompts(read_table(spark, root, "forum_questions"))


RENDER_PROMPTS_SQL = f"""
SELECT id, 'Classify the programming topic of the question below. Answer with one tag.' || {NL} || {NL}
           || 'Title: ' || coalesce(title, '') || {NL} || {NL} || coalesce(body, '') AS prompt
FROM forum_questions
"""


def few_shot_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Quality-rating prompts with two labelled examples per quality value."""
    return I.few_shot_prompts(read_table(spark, root, "documents"), read_table(spark, root, "labels"), n=2)


FEW_SHOT_PROMPTS_SQL = f"""
WITH lab AS (SELECT doc_id, min(quality) AS quality FROM labels GROUP BY 1 HAVING min(quality) IS NOT NULL),
d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
ex AS (SELECT d.doc_id, l.quality, d.text,
              row_number() OVER (PARTITION BY l.quality ORDER BY d.doc_id) AS rn
       FROM d JOIN lab l USING (doc_id)),
e AS (SELECT * FROM ex WHERE rn <= 2),
blk AS (SELECT string_agg('Text: ' || text || {NL} || 'Quality: ' || CAST(quality AS VARCHAR),
                          {NL} || {NL} ORDER BY quality, doc_id) AS block FROM e)
SELECT d.doc_id, 'Rate the quality of the text as 0 or 1.' || {NL} || {NL} || blk.block || {NL} || {NL}
                 || 'Text: ' || d.text || {NL} || 'Quality:' AS prompt
FROM d, blk WHERE d.doc_id NOT IN (SELECT doc_id FROM e)
"""


def chat_history(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation turn with the ordered turns before it."""
    return I.chat_history(read_table(spark, root, "conversations"))


def parse_inspection_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every stored inspection response."""
    return I.parse_inspection_responses(read_table(spark, root, "inspection_log"))


_LATENCY_SQL = r"""
CASE WHEN regexp_extract(predictionLatency, '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(ms|s)\s*$', 2) = 'ms'
       THEN CAST(regexp_extract(predictionLatency, '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(ms|s)\s*$', 1) AS DOUBLE)
     WHEN regexp_extract(predictionLatency, '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(ms|s)\s*$', 2) = 's'
       THEN CAST(regexp_extract(predictionLatency, '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(ms|s)\s*$', 1) AS DOUBLE)
            * 1000 END"""

PARSE_INSPECTION_RESPONSES_SQL = f"""
SELECT request_id, sent_at, status_code,
       coalesce(response IS NOT NULL AND json_valid(response), false) AS parse_ok,
       CASE WHEN json_valid(response) THEN json_extract_string(response, '$.predictionResult.annotations[0].label') END
         AS label,
       CASE WHEN json_valid(response) THEN TRY_CAST(json_extract(response, '$.predictionResult.annotations[0].score')
         AS DOUBLE) END AS score,
       CASE WHEN json_valid(response) THEN TRY_CAST(json_extract(response, '$.error.code') AS BIGINT) END
         AS error_code,
       {_LATENCY_SQL} AS latency_ms
FROM inspection_log
"""


def latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency percentiles per endpoint."""
    return I.latency_report(read_table(spark, root, "inspection_log"))


LATENCY_REPORT_SQL = f"""
WITH r AS (SELECT endpoint, {_LATENCY_SQL} AS ms FROM inspection_log)
SELECT endpoint, count(*) AS n, quantile_cont(ms, 0.75) AS p75, quantile_cont(ms, 0.90) AS p90,
       quantile_cont(ms, 0.95) AS p95, quantile_cont(ms, 0.99) AS p99
FROM r WHERE ms IS NOT NULL GROUP BY 1
"""


def approx_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """One-pass approximate latency percentiles per endpoint (rank error 1e-4 of n)."""
    return I.latency_report(read_table(spark, root, "inspection_log"), approximate=True)


def pack_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Each source's documents packed into one text under path headers."""
    return I.pack_files(read_table(spark, root, "documents"), "source", "doc_id", "text")


PACK_SOURCE_FILES_SQL = f"""
SELECT source, count(*) AS file_count, list(doc_id ORDER BY doc_id) AS files,
       string_agg('--- doc_' || CAST(doc_id AS VARCHAR) || ' ---' || {NL} || coalesce(text, '') || {NL}, ''
                  ORDER BY doc_id) AS packed,
       CAST(length(string_agg('--- doc_' || CAST(doc_id AS VARCHAR) || ' ---' || {NL} || coalesce(text, '') || {NL},
                              '' ORDER BY doc_id)) AS BIGINT) AS packed_chars
FROM documents GROUP BY source
"""


def annotation_requests(spark: SparkSession, root: str) -> DataFrame:
    """A text-detection request body per distinct inspected image."""
    return I.annotation_requests(read_table(spark, root, "inspection_log"))


ANNOTATION_REQUESTS_SQL = """
SELECT image_uri,
       CAST(json_object('requests', [json_object('image', json_object('source', json_object('gcsImageUri', image_uri)),
                                                 'features', [json_object('type', 'TEXT_DETECTION', 'maxResults', 10)])])
            AS VARCHAR) AS request
FROM (SELECT DISTINCT image_uri FROM inspection_log)
"""


def batch_inference(spark: SparkSession, root: str) -> DataFrame:
    """Topic prompts for every question run through a model in paced batches, with an error column.

    The bundled model is a deterministic keyword stand-in; pass a real client to ``I.infer`` in production.
    """
    prompts = I.render_prompts(read_table(spark, root, "forum_questions"))
    cfg = I.CallConfig(batch_size=5, requests_per_second=None, max_tasks=8)
    return I.infer(prompts, I.KeywordTopicModel, "prompt", cfg).select("id", "response", "error", "attempts")


def annotation_chain(spark: SparkSession, root: str) -> DataFrame:
    """Detected text, its translation and its entities for every inspected image (stand-in services)."""
    images = read_table(spark, root, "inspection_log").select("image_uri")
    return I.annotation_chain(images, I.PathTextDetector, I.UppercaseTranslator, I.WordEntityExtractor)


def assemble_parts(spark: SparkSession, root: str) -> DataFrame:
    """Multimodal request parts per inspection request: instruction text, then each numbered image."""
    log = read_table(spark, root, "inspection_log")
    requests = log.select("request_id").distinct().withColumn(
        "text", F.lit("Inspect the following images for surface defects. Answer defect or no_defect per image."))
    items = log.select("request_id", F.col("image_uri").alias("uri")).distinct().withColumn("position", F.lit(0))
    return I.assemble_parts(requests, items)


def media_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Requests of mixed text and media in order, written as a batch; those with unusable items are quarantined."""
    folder = f"{store_root(spark, 'exports')}/{fresh_name('media-requests')}"
    return I.write_media_batch(read_table(spark, root, "media_items"), folder)[0]


MEDIA_REQUEST_BATCH_SQL = """
WITH i AS (SELECT *, text IS NOT NULL AND uri IS NULL AS is_text,
                  uri IS NOT NULL AND text IS NULL AND coalesce(lower(mime_type) IN
                    ('image/png', 'image/jpeg', 'video/mp4', 'audio/mpeg', 'application/pdf'), false) AS is_media
           FROM media_items)
SELECT request_id, list({'text': text, 'uri': uri, 'mime_type': CASE WHEN is_media THEN lower(mime_type) END}
                        ORDER BY position, item_id) AS parts
FROM i GROUP BY request_id HAVING bool_and(is_text OR is_media)
"""


def inspect_images(spark: SparkSession, root: str) -> DataFrame:
    """Every inspection image sent to a model (stand-in), with its stored request and response."""
    folder = f"{store_root(spark, 'exports')}/{fresh_name('inspections')}"
    return I.inspect_images(read_table(spark, root, "inspection_images"), I.BrightnessInspector, folder)


def defect_rates(spark: SparkSession, root: str) -> DataFrame:
    """Defects found per camera and day."""
    return I.defect_rates(read_table(spark, root, "inspection_log"))


DEFECT_RATES_SQL = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC) AS nth FROM inspection_log),
r AS (SELECT CASE WHEN contains(image_uri, '/') THEN regexp_replace(image_uri, '/[^/]*$', '') ELSE '' END AS camera,
             CAST(timezone('UTC', sent_at) AS DATE) AS day,
             CASE WHEN json_valid(response)
                  THEN json_extract_string(response, '$.predictionResult.annotations[0].label') END AS label
      FROM a WHERE nth = 1),
c AS (SELECT camera, day, count(*) AS requests, count(*) FILTER (label = 'defect') AS defects,
             count(*) FILTER (label = 'no_defect') AS sound FROM r GROUP BY 1, 2)
SELECT *, requests - defects - sound AS unusable,
       CASE WHEN defects + sound > 0 THEN defects / (defects + sound) END AS defect_rate
FROM c
"""
