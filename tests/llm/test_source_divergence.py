"""Divergence of sources against the formula applied to every pair and every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def rows() -> list[tuple]:
    rng = random.Random(4)
    found = []
    for i in range(400):
        source = rng.choice([None, "a", "a", "a", "b", "ç", "Z"])
        words = [rng.choice(["ab", "AB", "été", "ÉTÉ", "x1y", "don't", f"w{chr(97 + i % 26)}", source or "none"])
                 for _ in range(rng.randint(0, 30))]
        found.append((i, " ".join(words), rng.choice(["en", "en", None]), source))
    found += [(500, None, "en", "silent"), (501, "1 2 3", "en", "digits"), (502, "few words", "xx", "p"), (503, "", "xx", "q"),
              (504, "alone", "yy", "only")]
    return [(*r, 1, "clash") for r in found]


def brute_force(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, seen, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in docs:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        counts[lang or "", None].update(terms)
        seen[lang or ""].update(set(terms))
    for lang, docs_with in seen.items():
        kept = sorted(t for t, n in docs_with.items() if n >= min_docs)
        shares = {}
        for group in [g for g in counts if g[0] == lang]:
            total = sum(counts[group][t] for t in kept)
            shares[group[1]] = [1 + 10**9 * (counts[group][t] + 2) // (total + 2 * len(kept)) for t in kept]

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        sources = [s for s in shares if s is not None]
        for s in sources:
            pairs = [(-sum(map(differ, shares[s], shares[o])), o.encode()) for o in sources if o != s]
            terms = [(-differ(p, q), t.encode()) for t, p, q in zip(kept, shares[s], shares[None])
                     if counts[lang, s][t] and p > q]
            for part, ranked in [("pair", sorted(pairs)), ("term", sorted(terms)[:top])]:
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("block_postings", [100_000, 7])
def test_matches_brute_force(spark, block_postings):
    """The result is the same however many blocks the terms are dealt to."""
    df = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = source_divergence.source_divergence(df, min_docs=10, top=4, block_postings=block_postings).collect()
    want = brute_force(rows(), 10, 4)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    for count, total, terms in [(0, 0, 1), (10**12, 10**13, 10**9), (7, 8 * 10**15, 3), (5, 5, 0)]:
        assert source_divergence.share(count, total, terms) == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_long_texts_are_split_between_terms():
    text = b"Word " * 500_000 + "fin été".encode()
    pieces = list(source_divergence._words(text))
    assert len(pieces) > 1 and Counter(w for p in pieces for w in p) == {b"word": 500_000, b"fin": 1, "été".encode(): 1}
