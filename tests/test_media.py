"""Media requests and image inspection, on made-up items and files."""

from __future__ import annotations

import base64
import json

from tessera.operators import inference as I

ITEMS = "item_id long, request_id long, position long, text string, uri string, mime_type string"


def test_requests_are_written_or_quarantined_never_both(spark, tmp_path):
    rows = [(1, 1, 5, 'say "hi"\n  é ', None, None), (2, 1, 2, None, "a.PNG", "Image/PNG"), (3, 1, 5, "", None, "x/y"),
            (4, 2, 1, "fine", None, None), (5, 2, 2, None, None, None), (6, 2, 3, "both", "b.png", "image/png"),
            (7, 3, 1, None, "c.gif", "image/gif"), (8, 4, 1, None, "d.pdf", None), (9, 5, 1, None, "", "application/pdf")]
    rows += [(100 + i, 6, 1, f"t{i}", None, None) for i in range(500)]
    good, bad = I.write_media_batch(spark.createDataFrame(rows[::-1], ITEMS).repartition(4), str(tmp_path))
    parts = {r.request_id: [tuple(p) for p in r.parts] for r in good.collect()}
    assert parts.pop(6) == [(f"t{i}", None, None) for i in range(500)]
    assert parts == {1: [(None, "a.PNG", "image/png"), ('say "hi"\n  é ', None, None), ("", None, None)],
                     5: [(None, "", "application/pdf")]}
    assert {r.request_id: r.unusable for r in bad.collect()} == {2: [5, 6], 3: [7], 4: [8]}
    lines = [json.loads(line) for f in (tmp_path / "requests").glob("*.json") for line in f.read_text("utf-8").split("\n") if line]
    assert sorted(line["request_id"] for line in lines) == [1, 5, 6]


def test_one_failing_image_leaves_the_others_alone(spark, tmp_path):
    def answer(requests, settings):
        """Fails on files that start with an x, and answers others with their length."""
        contents = [base64.b64decode(json.loads(r)["image_bytes"], validate=True) for r in requests]
        if any(c.startswith(b"x") for c in contents):
            raise ValueError("unreadable image")
        return [json.dumps({"bytes": len(c)}) for c in contents]

    contents = [b"\x89PNG" * 300, b"", None, b"x-ray", b"GIF", b"GIF", bytes(range(256))]
    df = spark.createDataFrame([(i, f"i{i}.png", c) for i, c in enumerate(contents)],
                               "image_id long, image_uri string, content binary").coalesce(1)
    config = I.CallConfig(max_retries=1, backoff_seconds=0.01)
    got = {r.image_id: r for r in I.inspect_images(df, lambda: answer, str(tmp_path / "out"), config).collect()}
    for i, content in enumerate(contents):
        r = got[i]
        if content is None:
            assert (r.request, r.response, r.error) == (None, None, None)
            continue
        assert base64.b64decode(json.loads(r.request)["image_bytes"], validate=True) == content
        assert "\n" not in r.request
        if content.startswith(b"x"):
            assert r.response is None and "unreadable image" in r.error
        else:
            assert json.loads(r.response) == {"bytes": len(content)} and r.error is None
    stored = [json.loads(line) for f in (tmp_path / "out").glob("*.json") for line in f.read_text().splitlines()]
    assert sorted(s["image_id"] for s in stored) == list(range(7))


def test_stored_responses_can_be_parsed_like_the_inspection_log(spark, sf01, tmp_path):
    images = spark.read.parquet(f"{sf01}/inspection_images.parquet").filter("length(content) > 0")
    got = I.inspect_images(images, I.BrightnessInspector, str(tmp_path / "out"))
    log = got.selectExpr("image_uri request_id", "current_timestamp() sent_at", "200L status_code", "response",
                         "null predictionLatency")
    assert {r.label for r in I.parse_inspection_responses(log).collect()} <= {"defect", "no_defect"}
