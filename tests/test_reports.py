"""Search and answers over reports, on small made-up pages and images, against a plain computation."""

from __future__ import annotations

import functools
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from tessera.operators import reports as R
from tessera.sources.store import TableStore

PAGES = "page_id long, file_name string, page_num long, text string, question string"
IMAGES = "image_id long, file_name string, page_num long, image_num long, img_path string, content binary, img_desc string"


def page_rows():
    rng = random.Random(1)
    words = ["cost", "tax", "share", "staff", "Región", "growth", "the", "chart", "x", "2021"]
    questions = {3: "What is the TAX of staff?", 8: "growth", 9: "growth", 12: "", 20: "?!", 25: "cost cost share"}
    return [(i, f"r{i // 10}.pdf", i % 10 + 1,
             None if i == 5 else "" if i == 6 else " ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 600]))),
             questions.get(i)) for i in range(1, 30)]


def image_rows():
    rng = random.Random(2)
    return [(i, f"r{i % 3}.pdf", i, 1, f"img/{i}.png", None if i == 4 else b"" if i == 7 else bytes([i % 5] * i),
             None if i == 2 else " ".join(rng.choice(["tax", "chart", "growth", "map", "staff"]) for _ in range(4)))
            for i in range(1, 25)]


@functools.cache
def place(word: str) -> int:
    return HashingTF(numFeatures=256).indexOf(word)


@functools.cache
def counts(text: str | None) -> Counter:
    return Counter(place(w) for w in re.findall(r"[a-z0-9_]+", (text or "").lower(), re.ASCII))


def cosine(a: Counter, b: Counter) -> float:
    lengths = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
    return round(sum(n * b[w] for w, n in a.items()) / lengths, 6) if lengths else 0.0


@pytest.fixture(scope="module")
def answers(spark):
    """Answers of a model that lists digests of the files it gets, in pieces."""
    def model():
        return lambda requests, settings: [(f"{hashlib.md5(f).hexdigest()}\n" for f in files) for _, files in requests]

    pages = spark.createDataFrame(page_rows(), PAGES).repartition(4)
    images = spark.createDataFrame(image_rows(), IMAGES).repartition(3)
    return {r.page_id: r for r in R.answer_reports(pages, images, model, n=10).collect()}


def test_hits_match_comparing_everything(answers):
    chunks = [(p, c + 1, name, page, (text or "")[c * 900:c * 900 + 1000]) for p, name, page, text, _ in page_rows()
              for c in range(max(1, math.ceil((len(text or "") - 100) / 900)))]
    asked = {p: q for p, *_, q in page_rows() if q is not None}
    assert set(answers) == set(asked)
    for page_id, question in asked.items():
        got, words = answers[page_id], counts(question)
        best = sorted(chunks, key=lambda c: (-cosine(words, counts(c[4])), c[0], c[1]))[:10]
        assert [tuple(h) for h in got.text_hits] == [(n, p, c, cosine(words, counts(t))) for _, c, n, p, t in best]
        assert got.context_text == "\n".join(c[4] for c in best)
        images = sorted(image_rows(), key=lambda i: (-cosine(words, counts(i[6])), i[0]))[:10]
        assert [tuple(h) for h in got.image_hits] == [(i[1], i[2], i[4], i[6], cosine(words, counts(i[6]))) for i in images]
        for i in images:
            assert f"{i[4]}: {i[6] or ''}" in got.prompt
        assert question in got.prompt and got.context_text in got.prompt


def test_model_reads_the_files_of_the_images_found(answers):
    content = {i[4]: i[5] or b"" for i in image_rows()}
    for r in answers.values():
        want = [hashlib.md5(content[h.img_path]).hexdigest() for h in r.image_hits]
        assert r.answer.splitlines() == want


def test_equal_questions_get_equal_hits(answers):
    assert answers[8].text_hits == answers[9].text_hits and answers[8].answer == answers[9].answer


def test_blocks_do_not_change_the_hits(spark, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, _, _, t, _ in page_rows()], "page_id long, text string")
    asked = spark.createDataFrame([(q,) for q in {p[4] for p in page_rows()} if q is not None], "question string")
    whole = sorted(map(tuple, R.best_by_words(asked, items, ["page_id"], 3).collect()))
    monkeypatch.setattr(R, "QUESTION_BLOCK", 2)
    monkeypatch.setattr(R, "ITEM_BLOCK", 4)
    assert sorted(map(tuple, R.best_by_words(asked, items, ["page_id"], 3).collect())) == whole


def test_reports_without_images_answer_from_text(spark):
    pages = spark.createDataFrame(page_rows(), PAGES)
    got = R.answer_reports(pages, spark.createDataFrame([], IMAGES), R.IllustratedAnswerer).collect()
    assert len(got) == 6 and all(r.image_hits == [] and r.answer.endswith("(0 images)") for r in got)


def test_image_vectors(spark):
    rows = {r.image_id: r for r in R.image_table(spark.createDataFrame(image_rows(), IMAGES).repartition(3)).collect()}
    assert len(rows) == 24
    for image_id, _, _, _, path, content, desc in image_rows():
        r, words = rows[image_id], counts(desc)
        text = np.array([words[i] for i in range(256)], dtype=float)
        image = np.bincount(np.frombuffer(content or b"", dtype=np.uint8), minlength=256).astype(float)
        text, image = (v / (np.linalg.norm(v) or 1) for v in (text, image))
        both = (text + image) / (np.linalg.norm(text + image) or 1)
        assert r.img_path == path and r.img_desc == desc
        np.testing.assert_allclose(r.text_embedding_from_image_description, text, atol=1e-12)
        np.testing.assert_allclose(r.mm_embedding_from_img_only, image, atol=1e-12)
        np.testing.assert_allclose(r.mm_embedding_from_text_desc_and_img, both, atol=1e-12)
        assert r.mm_embedding_from_img_only == rows[image_id].mm_embedding_from_img_only


def test_image_table_takes_models_and_replaces_the_stored_one(spark, tmp_path):
    images = spark.createDataFrame(image_rows(), IMAGES)
    text_model = lambda: lambda texts: [[float(len(t)), 0.0] for t in texts]
    image_model = lambda: lambda files: [[0.0, float(len(f))] for f in files]
    store = TableStore(spark, str(tmp_path))
    store.replace("images", R.image_table(images))
    got = store.replace("images", R.image_table(images.filter("image_id = 3"), text_model, image_model)).collect()
    assert len(got) == 1 == store.read("images").count()
    desc = len(image_rows()[2][6])
    assert got[0].text_embedding_from_image_description == [desc, 0] and got[0].mm_embedding_from_img_only == [0, 3]
    np.testing.assert_allclose(got[0].mm_embedding_from_text_desc_and_img, np.array([desc, 3]) / math.hypot(desc, 3))
