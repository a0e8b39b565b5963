"""Rules of prompts, stored responses and stand-in models, on small made-up rows."""

from __future__ import annotations

from datetime import datetime

from tessera.operators import inference as I
from tessera.operators.retrieval import ExtractiveAnswerer


def test_labels_without_quality_are_neither_examples_nor_left_out(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, None), (1, 0), (2, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.prompt for r in I.few_shot_prompts(docs, labels, 1).collect()}
    assert set(got) == {0, 3, 4, 5}
    assert "Text: text 1\nQuality: 0\n\nText: text 2\nQuality: 1" in got[0]


def test_parse_ok_means_one_whole_json_value(spark):
    texts = {'{"a":1}': True, '{"a":1} xyz': False, '{"a":1,"a":2}': True, '{"a":': False, "": False, "1, 2": False,
             "1],[2": False, '1},{"y":2': False, "[1, 2]": True, None: False}
    rows = [(str(i), datetime(2024, 3, 1), 200, "1ms", t) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, "request_id string, sent_at timestamp, status_code long, predictionLatency string, "
                                      "response string")
    got = {r.request_id: r.parse_ok for r in I.parse_inspection_responses(log).collect()}
    assert [got[str(i)] for i in range(len(texts))] == list(texts.values())


def test_answers_come_from_anywhere_in_the_context():
    prompt = "Question: where do herons nest?\n\nContext:\nPike eat frogs.\nOn poles herons nest early.\n\nImages:\n"
    assert ExtractiveAnswerer()([prompt], {}) == ["On poles herons nest early."]


def test_model_calls_without_a_rate_keep_the_partitions(spark):
    df = spark.range(30).selectExpr("cast(id as string) prompt").repartition(11)
    echo = lambda: lambda batch, settings: [x + "!" for x in batch]
    assert I.infer(df, echo, "prompt").rdd.getNumPartitions() == 11
    paced = I.infer(df, echo, "prompt", I.CallConfig(requests_per_second=1000, max_tasks=2))
    assert paced.rdd.getNumPartitions() == 2
    assert {r.response for r in paced.collect()} == {f"{i}!" for i in range(30)}
