"""Keyword index and sparse joins against plain computations, and the searches built on them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.operators import keywords as K
from tessera.plans import retrieval
from tessera.sources.store import TableStore


def titles(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the"] * 12 + ["spark", "Join", "naïve", "42", "東京", "slow", "shuffle", "window", "index", "sum"]
    return [(i, None if i == 3 else "?" if i == 4 else " ".join(rng.choice(words) for _ in range(rng.randint(1, 9)))) for i in range(n)]


@pytest.mark.parametrize("entry_docs", [1000, 7])
def test_keyword_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, entry_docs):
    """Also where frequent words are split into many entries."""
    monkeypatch.setattr(K, "ENTRY_DOCS", entry_docs)
    docs, queries = titles(1, 120), titles(2, 30)
    schema = "id long, title string"
    store = TableStore(spark, str(tmp_path))
    K.build_keyword_index(store, "titles", spark.createDataFrame(docs, schema), "id", "title")
    index = store.read("titles")
    assert (index.filter("term = 'the'").count() > 5) == (entry_docs == 7)
    got = {}
    for r in K.keyword_search(index, spark.createDataFrame(queries, schema), 10, "id", "title").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))

    def words(text):
        return Counter(re.findall(r"\w+", (text or "").lower()))

    bags = {i: words(t) for i, t in docs if words(t)}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    df = Counter(w for b in bags.values() for w in b)

    def score(query, bag):
        return round(sum(math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2
                         / (bag[w] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)) for w in query if w in bag), 9)

    for i, text in queries:
        ranked = sorted((-score(words(text), b), d) for d, b in bags.items() if set(b) & set(words(text)))[:10]
        assert [(n, d) for n, d, _ in sorted(got.get(i, []))] == [(n, d) for n, (_, d) in enumerate(ranked, 1)]
        assert [s for *_, s in sorted(got.get(i, []))] == pytest.approx([-s for s, _ in ranked])


@pytest.mark.parametrize("least", [0.5, 0.9])
def test_sparse_join_equals_comparing_all_pairs(spark, least):
    texts = {i: t.lower() for i, t in titles(5, 90) if t and len(t) > 2}
    bags = {i: Counter(t[k:k + 3] for k in range(len(t) - 2)) for i, t in texts.items()}

    def cosine(a, b):
        return sum(n * b[g] for g, n in a.items()) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))

    want = {(i, j): cosine(bags[i], bags[j]) for i in bags for j in bags if i < j}
    want = {pair: s for pair, s in want.items() if s >= least}
    df = spark.createDataFrame(list(texts.items()), "id long, title string")
    got = {(r.i, r.j): r.score for r in K.sparse_cosine_pairs(K.term_counts(df, "id", K.trigrams(df["title"])), least).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(math.isclose(got[p], want[p]) for p in want)


def test_duplicate_questions(spark, tmp_path):
    # made-up titles: reposts with other case and blanks, one small change in a long title, and short ones
    long = "how do i keep the order of rows when i read many small files from a folder with a wildcard path"
    rows = [(1, "Why is my join slow"), (5, "  why is my JOIN slow "), (3, "why is my join slow"), (4, "why is my list slow"),
            (7, long), (6, long + "s"), (8, "hi"), (9, "hi"), (10, None), (11, None)]
    spark.createDataFrame(rows, "id long, title string").write.parquet(str(tmp_path / "forum_questions.parquet"))
    got = {(r.i, r.j): r for r in retrieval.duplicate_questions(spark, str(tmp_path)).collect()}
    assert set(got) == {(1, 3), (1, 5), (3, 5), (6, 7)}
    assert got[1, 5].score == 1 and got[1, 5].title_j == "  why is my JOIN slow " and 0.97 <= got[6, 7].score < 1


def test_hybrid_search_ranks_the_question_itself_first(spark, sf01):
    corpus = {r.id: r.title for r in retrieval.question_corpus(spark, sf01).collect()}
    rows = retrieval.hybrid_search(spark, sf01).collect()
    assert {r.doc_id for r in rows} <= set(corpus)
    for r in rows:
        want = sum(1 / (60 + n) for n in (r.keyword_rank, r.vector_rank) if n is not None)
        assert math.isclose(r.rrf_score, want)
        if r["rank"] == 1 and corpus.get(r.query_id):
            assert corpus[r.doc_id].lower().split() == corpus[r.query_id].lower().split() or r.rrf_score >= 2 / 65
