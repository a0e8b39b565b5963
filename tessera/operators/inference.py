"""Batch inference around models the user supplies: prompts, context, request bodies, calls and parsing.

Spark does the data work (joins, ordering, grouping, JSON) in the JVM. Model calls run in
``mapInPandas``: one client per task, requests in batches, a request rate shared by a bounded number of
tasks, retries with back-off, and an error column instead of failed jobs.
"""

from __future__ import annotations

import base64
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import fill_template, latency_ms
from tessera.operators.quantiles import exact_percentiles
from tessera.session import ship_package
from tessera.sources.files import read_jsonl, write_jsonl

#: Default prompt for topic classification of a question.
TOPIC_TEMPLATE = ("Classify the programming topic of the question below. Answer with one tag.\n\n"
                  "Title: {title}\n\n{body}")


def render_prompts(df: DataFrame, template: str = TOPIC_TEMPLATE, key: str = "id",
                   values: dict[str, Column] | None = None) -> DataFrame:
    """``key`` and ``prompt``: the template with ``{name}`` placeholders filled from columns (NULL as '')."""
    return df.select(key, fill_template(template, values).alias("prompt"))


QUALITY_INSTRUCTION = "Rate the quality of the text as 0 or 1."


def few_shot_prompts(docs: DataFrame, labels: DataFrame, n: int = 2,
                     instruction: str = QUALITY_INSTRUCTION) -> DataFrame:
    """Quality-rating prompts with ``n`` labelled examples per quality value before each other document.

    A label without a quality gives no example. Examples are the ``n`` labelled documents with the smallest id per quality value: a per-group limit on
    ``row_number`` that Spark applies before the shuffle, so each task sends at most ``n`` rows per value.
    The example block is a single value (a global aggregate), used as a scalar subquery.
    """
    lab = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality is not null")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    if n <= 0:
        return docs.select("doc_id", F.concat(F.lit(instruction + "\n\nText: "), F.col("text"),
                                              F.lit("\nQuality:")).alias("prompt"))
    w = Window.partitionBy("quality").orderBy("doc_id")
    examples = (docs.join(lab, "doc_id").withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
                .select("doc_id", "quality", "text"))
    block = examples.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("quality", "doc_id", "text"))),
                                                  lambda x: F.concat(F.lit("Text: "), x["text"], F.lit("\nQuality: "),
                                                                     x["quality"].cast("string"))),
                                      "\n\n").alias("block"))
    others = docs.join(examples.select("doc_id"), "doc_id", "left_anti")
    prompt = F.concat(F.lit(instruction + "\n\n"), block.scalar(), F.lit("\n\nText: "), F.col("text"),
                      F.lit("\nQuality:"))
    return others.select("doc_id", prompt.alias("prompt"))


def chat_history(turns: DataFrame) -> DataFrame:
    """Each turn with the (turn, role, text) of all earlier turns of its conversation, in order.

    A window frame over strictly smaller turn numbers (``rangeBetween(unboundedPreceding, -1)``), so rows
    sharing a turn never see each other; the collected structs are sorted by turn, role and text.
    """
    w = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    item = F.when(F.col("turn").isNotNull(), F.struct("turn", "role", "text"))
    empty = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    # A turn without a number is smaller than no other turn: it sees nothing and nobody sees it.
    hist = F.when(F.col("turn").isNull(), empty).otherwise(F.array_sort(F.collect_list(item).over(w)))
    return (turns.withColumn("history", hist)
            .withColumn("history_turns", F.size("history").cast("int"))
            .select("conv_id", "turn", "role", "text", "history", "history_turns"))


def well_formed_json(text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing else.

    The parser stops after the first value, so the text is tried as the only item of a list and as the only
    field of an object: what follows the value breaks at least one of them.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    one = F.try_variant_get(item, "$[0]", "variant").isNotNull() & F.try_variant_get(item, "$[1]", "variant").isNull()
    return F.coalesce(one & field.isNotNull(), F.lit(False))


def parse_inspection_responses(log: DataFrame) -> DataFrame:
    """Typed label, score, error code and latency from stored JSON responses.

    ``parse_ok`` tells whether the whole response is well-formed JSON; repeated keys are. Fields are read from
    the parsed variant with typed, failure-tolerant extraction, the last one of a repeated key.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.when(well_formed_json(F.col("response")), F.try_parse_json(F.col("response")))
    return log.select(
        "request_id", "sent_at", "status_code",
        well_formed_json(F.col("response")).alias("parse_ok"),
        F.try_variant_get(v, "$.predictionResult.annotations[0].label", "string").alias("label"),
        F.try_variant_get(v, "$.predictionResult.annotations[0].score", "double").alias("score"),
        F.try_variant_get(v, "$.error.code", "bigint").alias("error_code"),
        latency_ms(F.col("predictionLatency")).alias("latency_ms"))


def defect_rates(log: DataFrame) -> DataFrame:
    """Per camera (the folder of an image) and day: requests with a defect, with none, and without a usable result.

    A request counts by its latest attempt, even where that failed after an earlier success.
    """
    labels = parse_inspection_responses(log.withColumn("request_id", F.struct("request_id", "image_uri")))
    latest = labels.groupBy("request_id.request_id").agg(F.max(F.struct("sent_at", "request_id.image_uri", "label")).alias("last"))
    defect, sound = (F.count_if(F.col("last.label") == label) for label in ("defect", "no_defect"))
    return (latest.groupBy(F.regexp_extract("last.image_uri", "(?s)^(.*)/", 1).alias("camera"),
                           F.to_date("last.sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), defect.alias("defects"), sound.alias("sound"))
            .select("camera", "day", "requests", "defects", "sound",
                    (F.col("requests") - F.col("defects") - F.col("sound")).alias("unusable"),
                    F.try_divide("defects", F.col("defects") + F.col("sound")).alias("defect_rate")))


PERCENTILES = [0.75, 0.90, 0.95, 0.99]


def latency_report(log: DataFrame, by: str = "endpoint", approximate: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Per ``by``: row count and p75/p90/p95/p99 of latency in milliseconds over rows whose latency parses.

    Exact percentiles interpolate linearly between closest ranks and are computed over range partitions
    (``tessera.operators.quantiles``), so no task holds all values of a busy endpoint. The approximate
    form is a mergeable quantile sketch with rank error ``1/accuracy`` of n, in one pass.
    """
    rows = log.select(by, latency_ms(F.col("predictionLatency")).alias("ms")).filter(F.col("ms").isNotNull())
    if not approximate:
        return exact_percentiles(rows, by, "ms", PERCENTILES)
    pct = F.percentile_approx("ms", PERCENTILES, accuracy)
    out = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), pct.alias("q"))
    return out.select(by, "n", *[F.col("q")[i].cast("double").alias(f"p{int(round(p * 100))}")
                                 for i, p in enumerate(PERCENTILES)])


def pack_files(files: DataFrame, by: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per group: file count, sorted ids, and all texts in id order under ``--- doc_<id> ---`` headers.

    The packed text of a group is one value, so a group is assembled in one task; the ids are sorted
    inside the aggregate, never on the driver.
    """
    part = F.concat(F.lit("--- doc_"), F.col(key).cast("string"), F.lit(" ---\n"),
                    F.coalesce(F.col(text), F.lit("")), F.lit("\n"))
    agg = files.groupBy(by).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), part.alias("p")))).alias("_parts"))
    return agg.select(by, "file_count", F.transform("_parts", lambda x: x["k"]).alias("files"),
                      F.array_join(F.transform("_parts", lambda x: x["p"]), "").alias("packed")
                      ).withColumn("packed_chars", F.char_length("packed").cast("long"))


def annotation_requests(images: DataFrame, uri: str = "image_uri", feature: str = "TEXT_DETECTION",
                        max_results: int = 10) -> DataFrame:
    """One image-annotation request body per distinct image URI, as JSON text (escaping by ``to_json``)."""
    body = F.struct(F.array(F.struct(
        F.struct(F.struct(F.col(uri).alias("gcsImageUri")).alias("source")).alias("image"),
        F.array(F.struct(F.lit(feature).alias("type"), F.lit(max_results).alias("maxResults"))).alias("features"),
    )).alias("requests"))
    return images.select(uri).distinct().select(uri, F.to_json(body).alias("request"))


# --- model calls ----------------------------------------------------------------------------------------

@dataclass
class CallConfig:
    """Sampling settings passed to the model, and the pacing of calls."""

    temperature: float = 0.2
    top_p: float = 0.8
    top_k: int = 40
    max_output_tokens: int = 256
    batch_size: int = 5
    requests_per_second: float | None = None
    max_tasks: int = 8
    max_retries: int = 3
    backoff_seconds: float = 0.5
    extra: dict = field(default_factory=dict)

    def sampling(self) -> dict:
        return {"temperature": self.temperature, "top_p": self.top_p, "top_k": self.top_k,
                "max_output_tokens": self.max_output_tokens, **self.extra}


RESPONSE_SCHEMA = T.StructType([T.StructField("response", T.StringType()), T.StructField("error", T.StringType()),
                                T.StructField("attempts", T.IntegerType())])


class _Caller:
    """The model client of one task: it keeps its pace, tries again after failures and reports errors."""

    def __init__(self, model: Callable, cfg: CallConfig):
        self.model, self.cfg = model, cfg
        self.pause = cfg.max_tasks / cfg.requests_per_second if cfg.requests_per_second else 0.0
        self.next_call = 0.0

    def answers(self, inputs: list) -> list[tuple[str | None, str | None, int]]:
        """``(response, error, attempts)`` per input. A batch that keeps failing is asked again one by one."""
        error, attempt = None, 0
        while attempt <= self.cfg.max_retries:
            if attempt:
                time.sleep(self.cfg.backoff_seconds * 2 ** (attempt - 1))
            time.sleep(max(0.0, self.next_call - time.monotonic()))
            self.next_call = time.monotonic() + self.pause
            attempt += 1
            try:
                out = [o if o is None or isinstance(o, str) else "".join(o) for o in self.model(inputs, self.cfg.sampling())]
                if len(out) != len(inputs):
                    raise ValueError("model returned a different number of outputs than inputs")
                return [(o, None, attempt) for o in out]
            except Exception as exc:  # the error is recorded per row instead of failing the job
                error = f"{type(exc).__name__}: {exc}"
        if len(inputs) > 1:
            return [answer for one in inputs for answer in self.answers([one])]
        return [(None, error, attempt)]


def infer(df: DataFrame, model_factory: Callable[[], Callable[[list, dict], list]], input_col: str = "prompt",
          config: CallConfig | None = None, files_col: str | None = None) -> DataFrame:
    """Run ``input_col`` through a user model; adds ``response``, ``error`` and ``attempts``.

    ``model_factory`` is called once per task to build a client; the client takes a batch of inputs and
    the sampling settings and returns one answer per input: a text, or its pieces as they stream in, which are
    joined. With ``files_col``, an array of binary files, each input is a pair of the text and the list of its
    files. A null input is not sent and gets no response.

    With a request rate, rows are spread over ``max_tasks`` tasks, which share it equally; without one, they stay in
    the partitions they are in. An input that keeps failing after the retries gets the error text; the others of its
    batch and the job go on.
    """
    cfg = config or CallConfig()
    schema = T.StructType(df.schema.fields + RESPONSE_SCHEMA.fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        caller = _Caller(model_factory(), cfg)
        for pdf in batches:
            inputs = [None if v is None else str(v) for v in pdf[input_col]]
            if files_col:
                inputs = [None if text is None else (text, [bytes(f) for f in files])
                          for text, files in zip(inputs, pdf[files_col])]
            sent = [i for i, v in enumerate(inputs) if v is not None]
            rows = [(None, None, 0)] * len(inputs)
            for start in range(0, len(sent), cfg.batch_size):
                places = sent[start:start + cfg.batch_size]
                for place, answer in zip(places, caller.answers([inputs[i] for i in places])):
                    rows[place] = answer
            yield pdf.assign(**{name: [r[i] for r in rows] for i, name in enumerate(RESPONSE_SCHEMA.names)})

    ship_package(df.sparkSession)
    paced = df.repartition(cfg.max_tasks) if cfg.requests_per_second else df
    return paced.mapInPandas(run, schema)


def request_id(*cols: str) -> Column:
    """Stable request id from the request's inputs, so that retried or repeated runs can reuse results."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def infer_cached(df: DataFrame, model_factory, input_col: str, store, table: str,
                 config: CallConfig | None = None) -> DataFrame:
    """``infer`` that stores successful responses by request id and only calls the model for new requests."""
    keyed = df.withColumn("request_id", request_id(input_col))
    if store.exists(table):
        done = store.read(table)
        todo = keyed.join(done.select("request_id"), "request_id", "left_anti")
    else:
        done, todo = None, keyed
    fresh = infer(todo.select("request_id", input_col).dropDuplicates(["request_id"]), model_factory, input_col,
                  config).filter(F.col("error").isNull()).select("request_id", "response")
    results = fresh if done is None else done.unionByName(fresh)
    store.write_version(table, results)
    stored = store.read(table)
    return keyed.join(stored, "request_id", "left")


class KeywordTopicModel:
    """A deterministic stand-in text model: answers with the most frequent word of three or more letters
    in the question's title and body (ties to the alphabetically first). Useful to exercise the inference path."""

    def __call__(self, prompts: list[str], settings: dict) -> list[str]:
        import re
        out = []
        for p in prompts:
            question = p.split("Title: ", 1)[-1]
            words = re.findall(r"[A-Za-z][A-Za-z0-9+#.]{2,}", question.lower())
            if not words:
                out.append("")
                continue
            counts: dict[str, int] = {}
            for w in words:
                counts[w] = counts.get(w, 0) + 1
            out.append(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0])
        return out


def json_field(text: Column, path: str) -> Column:
    """A value of a JSON response by path, with quotes stripped: the link from one request to the next."""
    return F.get_json_object(text, path)


# --- multimodal parts and chained annotation -----------------------------------------------------------

PART = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("uri", T.StringType()), T.StructField("mime", T.StringType())])


def mime_from_uri(uri: Column) -> Column:
    """MIME type from a file extension, for image, video, audio and document references."""
    ext = F.lower(F.regexp_extract(uri, r"\.([A-Za-z0-9]+)$", 1))
    return (F.when(ext == "png", "image/png").when(ext.isin("jpg", "jpeg"), "image/jpeg")
            .when(ext == "gif", "image/gif").when(ext == "mp4", "video/mp4").when(ext == "mp3", "audio/mpeg")
            .when(ext == "wav", "audio/wav").when(ext == "pdf", "application/pdf")
            .otherwise("application/octet-stream"))


def assemble_parts(requests: DataFrame, items: DataFrame, key: str = "request_id") -> DataFrame:
    """Ordered multimodal parts per request: the request text, then ``Image 1:`` + image 1, ``Image 2:`` ...

    ``requests`` has (key, text); ``items`` has (key, position, uri) and optionally ``mime``. Media kinds
    come from the MIME type (image, video, audio, document); labels are numbered per kind in position order.
    """
    if "mime" not in items.columns:
        items = items.withColumn("mime", mime_from_uri(F.col("uri")))
    kind = (F.when(F.col("mime").startswith("image/"), "image").when(F.col("mime").startswith("video/"), "video")
            .when(F.col("mime").startswith("audio/"), "audio").otherwise("document"))
    w = Window.partitionBy(key, "kind").orderBy("position", "uri")
    numbered = (items.withColumn("kind", kind).withColumn("n", F.row_number().over(w))
                .select(key, F.struct("position", "uri", "kind", "mime", "n").alias("it")))
    grouped = numbered.groupBy(key).agg(F.array_sort(F.collect_list("it")).alias("its"))

    def pair(it):
        label = F.concat(F.initcap(it["kind"]), F.lit(" "), it["n"].cast("string"), F.lit(":"))
        return F.array(F.struct(F.lit("text").alias("kind"), label.alias("text"),
                                F.lit(None).cast("string").alias("uri"), F.lit(None).cast("string").alias("mime")),
                       F.struct(it["kind"].alias("kind"), F.lit(None).cast("string").alias("text"),
                                it["uri"].alias("uri"), it["mime"].alias("mime")))

    head = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("string").alias("mime")))
    media = F.coalesce(F.flatten(F.transform("its", pair)), F.array().cast(T.ArrayType(PART)))
    return (requests.join(grouped, key, "left")
            .select(key, F.concat(head, media).alias("parts"))
            .withColumn("part_count", F.size("parts")))


def annotation_chain(images: DataFrame, ocr, translate, entities, uri: str = "image_uri", target: str = "en",
                     config: CallConfig | None = None) -> DataFrame:
    """Text detection, then translation of the detected text, then entity extraction of the translation.

    Each stage is a batch of requests to a user-supplied service (``infer``); the text that links two
    stages is read from the previous JSON response by path and escaped into the next request body.
    """
    reqs = annotation_requests(images, uri)
    r1 = infer(reqs, ocr, "request", config).select(
        uri, F.col("response").alias("ocr_response"), F.col("error").alias("ocr_error"))
    detected = json_field(F.col("ocr_response"), "$.responses[0].textAnnotations[0].description")
    s2 = r1.withColumn("detected_text", detected).withColumn(
        "translate_request", F.to_json(F.struct(F.array(F.col("detected_text")).alias("q"),
                                                F.lit(target).alias("target"))))
    r2 = infer(s2, translate, "translate_request", config).withColumnsRenamed(
        {"response": "translate_response", "error": "translate_error"}).drop("attempts")
    translated = json_field(F.col("translate_response"), "$.data.translations[0].translatedText")
    s3 = r2.withColumn("translated_text", translated).withColumn(
        "entity_request", F.to_json(F.struct(F.struct(F.lit("PLAIN_TEXT").alias("type"),
                                                      F.col("translated_text").alias("content")).alias("document"),
                                             F.lit("UTF8").alias("encodingType"))))
    r3 = infer(s3, entities, "entity_request", config)
    return r3.select(uri, "detected_text", "translated_text",
                     F.col("response").alias("entities_response"),
                     F.coalesce("ocr_error", "translate_error", "error").alias("error"))


class PathTextDetector:
    """A deterministic stand-in text-detection service: 'reads' the file name of each requested image."""

    def __call__(self, requests: list[str], settings: dict) -> list[str]:
        out = []
        for r in requests:
            uri = json.loads(r)["requests"][0]["image"]["source"]["gcsImageUri"]
            words = uri.split("/")
            text = " ".join(w.rsplit(".", 1)[0].replace("_", " ") for w in words)
            out.append(json.dumps({"responses": [{"textAnnotations": [{"description": text}]}]}))
        return out


class UppercaseTranslator:
    """A deterministic stand-in translation service: returns the text in upper case."""

    def __call__(self, requests: list[str], settings: dict) -> list[str]:
        out = []
        for r in requests:
            q = json.loads(r).get("q") or [None]
            text = q[0].upper() if q[0] is not None else None
            out.append(json.dumps({"data": {"translations": [{"translatedText": text}]}}))
        return out


class WordEntityExtractor:
    """A deterministic stand-in entity service: every distinct word is an entity of type OTHER."""

    def __call__(self, requests: list[str], settings: dict) -> list[str]:
        out = []
        for r in requests:
            content = json.loads(r)["document"].get("content") or ""
            names = sorted(set(content.split()))
            out.append(json.dumps({"entities": [{"name": n, "type": "OTHER"} for n in names]}))
        return out


def _base64(content: str) -> Column:
    """A file in base64 on one line; Spark may break long ones."""
    return F.regexp_replace(F.base64(F.col(content)), r"[\r\n]", "")


def prediction_requests(images: DataFrame, content: str = "content", key: str = "path") -> DataFrame:
    """One JSON prediction body per image: ``{"instances": [{"content": <base64 of the bytes>}]}``."""
    body = F.to_json(F.struct(F.array(F.struct(_base64(content).alias("content"))).alias("instances")))
    return images.select(key, body.alias("request"))


def inspect_images(images: DataFrame, model_factory, folder: str, config: CallConfig | None = None) -> DataFrame:
    """Send each image to the user's model as ``{"image_bytes": <base64>}`` and store what comes back.

    Requests, responses and errors are written to ``folder`` as JSON, one object per image, and read from there. An
    image without content is not sent; one that fails has an error and leaves the others alone.
    """
    body = F.to_json(F.struct(_base64("content").alias("image_bytes")))
    requests = images.select("image_id", "image_uri", F.when(F.col("content").isNotNull(), body).alias("request"))
    answers = infer(requests, model_factory, "request", config).drop("attempts")
    write_jsonl(answers, folder)
    return read_jsonl(images.sparkSession, folder, answers.schema)


class BrightnessInspector:
    """A deterministic stand-in for an image-inspection service: files whose bytes are low on average are defects."""

    def __call__(self, requests: list[str], settings: dict) -> list[str]:
        out = []
        for r in requests:
            content = base64.b64decode(json.loads(r)["image_bytes"])
            mean = sum(content) / max(len(content), 1)
            label = "defect" if mean < 128 else "no_defect"
            out.append(json.dumps({"predictionResult": {"annotations": [{"label": label, "score": mean / 255}]}}))
        return out


MEDIA_TYPES = ["image/png", "image/jpeg", "video/mp4", "audio/mpeg", "application/pdf"]


def media_requests(items: DataFrame, media_types: list[str] = MEDIA_TYPES) -> DataFrame:
    """Per ``request_id``: its ``parts`` in order, and ``unusable``, the ids of items that no model can take.

    An item is a text, or a uri with one of the ``media_types`` in any case. Order is by position, then item id.
    """
    is_text = F.col("text").isNotNull() & F.col("uri").isNull()
    is_media = F.col("uri").isNotNull() & F.col("text").isNull() & F.lower("mime_type").isin(media_types)
    usable = F.coalesce(is_text | is_media, F.lit(False))
    part = F.struct("text", "uri", F.when(~is_text, F.lower("mime_type")).alias("mime_type"))
    return (items.groupBy("request_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "item_id", part.alias("part")))).alias("items"),
                 F.array_sort(F.collect_list(F.when(~usable, F.col("item_id")))).alias("unusable"))
            .select("request_id", F.transform("items", lambda i: i["part"]).alias("parts"), "unusable"))


def write_media_batch(items: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the requests that a model can take as JSON lines, and the others to quarantine, both below ``folder``.

    Returns both as read back: ``request_id, parts`` and ``request_id, unusable``. A request with any unusable item is
    quarantined as a whole.
    """
    spark = items.sparkSession
    requests = media_requests(items).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = requests.filter(F.size("unusable") == 0).drop("unusable"), requests.filter(F.size("unusable") > 0).drop("parts")
        write_jsonl(good, f"{folder}/requests")
        write_jsonl(bad, f"{folder}/quarantine")
    finally:
        requests.unpersist()
    return read_jsonl(spark, f"{folder}/requests", good.schema), read_jsonl(spark, f"{folder}/quarantine", bad.schema)
