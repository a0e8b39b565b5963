"""Text operators: chunking laws, templates, latency parsing, chat history, few-shot edge cases."""

from __future__ import annotations

import pyspark.sql.functions as F

from tessera.functions.columns import fill_template, latency_ms
from tessera.operators import inference as I
from tessera.operators import retrieval as R


def test_chunk_laws(spark):
    # made-up documents: short, exactly one chunk long, just over, empty and NULL
    docs = spark.createDataFrame([(1, "a" * 10, "s"), (2, "b" * 1000, "s"), (3, "c" * 1001, "s"), (4, "", "s"),
                                  (5, None, None)], "doc_id long, text string, source string")
    rows = {(r.doc_id, r.chunk_number): r.chunk_text for r in R.chunk_documents(docs, 1000, 100).collect()}
    assert rows[(1, 1)] == "a" * 10 and rows[(2, 1)] == "b" * 1000 and (2, 2) not in rows
    assert rows[(3, 2)] == "c" * 101 and rows[(4, 1)] == "" and rows[(5, 1)] == ""


def test_template_does_not_interpret_braces(spark):
    df = spark.createDataFrame([("{body}", "x{title}y"), (None, "b")], "title string, body string")
    got = [r[0] for r in df.select(fill_template("T:{title}|B:{body}")).collect()]
    assert got == ["T:{body}|B:x{title}y", "T:|B:b"]


def test_latency_parsing(spark):
    vals = ["0.213456s", "213ms", "0.213 s", " 5 ms ", "abc", None, "12", "1.5e3ms"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "t string").select(latency_ms("t")).collect()]
    assert [round(g, 9) for g in got[:4]] == [213.456, 213.0, 213.0, 5.0] and got[4:] == [None, None, None, None]


def test_chat_history_excludes_same_turn(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"),
            (2, 5, "user", "x")]
    out = {(r.conv_id, r.turn, r.text): r for r in
           I.chat_history(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert out[(1, 1, "a")].history_turns == 1 and out[(1, 1, "b")].history_turns == 1
    assert [h.text for h in out[(1, 2, "c")].history] == ["hi", "a", "b"]
    assert out[(2, 5, "x")].history == []


def test_few_shot_without_examples(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    p = I.few_shot_prompts(docs, labels, n=0).first().prompt
    assert p.startswith("Rate the quality of the text as 0 or 1.\n\nText: ") and "Quality: " not in p


def test_approximate_percentiles_within_one_percent_rank(spark, sf01):
    log = spark.read.parquet(f"{sf01}/inspection_log.parquet")
    approx = {r.endpoint: r for r in I.latency_report(log, approximate=True).collect()}
    vals = (log.select("endpoint", latency_ms("predictionLatency").alias("ms")).filter(F.col("ms").isNotNull())
            .groupBy("endpoint").agg(F.sort_array(F.collect_list("ms")).alias("v")).collect())
    for r in vals:
        n = len(r.v)
        for p, name in [(0.75, "p75"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")]:
            got = approx[r.endpoint][name]
            ranks = [i for i, x in enumerate(r.v) if x == got]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(1.0, 0.01 * n)


def test_batch_inference_records_errors(spark):
    class Flaky:
        def __call__(self, prompts, settings):
            if any("boom" in p for p in prompts):
                raise RuntimeError("service unavailable")
            return [p.upper() for p in prompts]

    df = spark.createDataFrame([(1, "ok"), (2, "boom")], "id long, prompt string")
    cfg = I.CallConfig(batch_size=1, max_retries=1, backoff_seconds=0.0, max_tasks=2)
    out = {r.id: r for r in I.infer(df, Flaky, "prompt", cfg).collect()}
    assert out[1].response == "OK" and out[1].error is None
    assert out[2].response is None and "service unavailable" in out[2].error and out[2].attempts == 2


def test_exact_percentiles_match_brute_force_across_many_partitions(spark):
    import numpy as np

    from tessera.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(7)
    # made-up latencies: one hot group with most rows, a tiny group, repeated values and a NULL group
    rows = ([("hot", float(v)) for v in rng.integers(0, 500, 3000)] + [("tiny", 5.0), ("tiny", 1.0)]
            + [(None, float(v)) for v in rng.integers(0, 50, 40)] + [("hot", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, "g", "v", [0.75, 0.9, 0.95, 0.99], partitions=37).collect()}
    for g in ["hot", "tiny", None]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(vals)
        for p in [75, 90, 95, 99]:
            assert abs(got[g][f"p{p}"] - np.percentile(vals, p)) < 1e-9


def test_chat_history_matches_brute_force_on_odd_rows(spark, data_dir):
    import os

    turns = spark.read.parquet(os.path.join(data_dir, "odd", "conversations.parquet"))
    rows = turns.collect()

    def key(t):
        # Spark orders struct fields ascending with NULL first
        return tuple((v is not None, v) for v in t)

    got = I.chat_history(turns).collect()
    assert len(got) == len(rows)
    for r in got:
        want = [] if r.turn is None else sorted(
            [(o.turn, o.role, o.text) for o in rows
             if o.conv_id == r.conv_id and o.turn is not None and o.turn < r.turn], key=key)
        assert [tuple(h) for h in r.history] == want
        assert r.history_turns == len(want)


def test_cached_inference_calls_the_model_only_for_new_requests(spark):
    import tempfile

    from tessera.sources.store import TableStore

    calls = spark.sparkContext.accumulator(0)

    class Counting:
        def __call__(self, prompts, settings):
            calls.add(len(prompts))
            return [p[::-1] for p in prompts]

    store = TableStore(spark, tempfile.mkdtemp(prefix="tessera-infer-"))
    df = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "id long, prompt string")
    cfg = I.CallConfig(batch_size=2, max_tasks=2)
    first = {r.id: r.response for r in I.infer_cached(df, Counting, "prompt", store, "answers", cfg).collect()}
    assert first == {1: "ba", 2: "dc", 3: "ba"} and calls.value == 2
    more = spark.createDataFrame([(4, "ef"), (5, "cd")], "id long, prompt string")
    again = {r.id: r.response for r in I.infer_cached(more, Counting, "prompt", store, "answers", cfg).collect()}
    assert again == {4: "fe", 5: "dc"} and calls.value == 3


def test_chunk_search_keeps_large_document_ids_and_breaks_ties_in_order(spark):
    big = 2**62 + 5
    rows = [(big, 1, [1.0, 0.0]), (big, 2, [0.6, 0.8]), (-3, 2, [1.0, 0.0]), (-3, 1, [2.0, 0.0]), (7, 1, [0.0, 0.0]), (8, 1, None)]
    chunks = spark.createDataFrame(rows, "doc_id long, chunk_number int, chunk_embedding array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    hits = R.search_chunks(queries, chunks, top_n=4).orderBy("rank")
    assert [(r.rank, r.doc_id, r.chunk_number) for r in hits.collect()] == [(1, -3, 1), (2, -3, 2), (3, big, 1), (4, big, 2)]


def test_chunks_and_their_vectors_stay_where_they_are_made(spark, capsys):
    docs = spark.createDataFrame([(1, "s", "word " * 500), (2, "s", None)], "doc_id long, source string, text string")
    chunks = R.chunk_metadata(docs)
    chunks.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Join")
    assert sorted((r.doc_id, r.chunk_number, len(r.chunk_text)) for r in chunks.collect()) == [
        (1, 1, 1000), (1, 2, 1000), (1, 3, 700), (2, 1, 0)]
