"""Chunk recipes and groups of equal texts, against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import exact_copies

SCHEMA = "doc_id long, text string, recipe string, part int, kept string"


def lowered(text: str | None) -> bytes:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "").encode()


def rows() -> list[tuple]:
    rng = random.Random(3)
    long = "".join(rng.choice("abcdefgh \n") for _ in range(60_000))
    found = [(1, None), (2, ""), (3, "Äb C"), (4, "äb c"), (5, "Äb c"), (6, long), (7, long.upper()), (8, long + "x"),
             (9, "x" + long), (10, "a" * 100_000), (11, "a" * 100_000), (12, "a" * 99_999), (13, "same"), (13, "same"),
             (None, "SAME"), (None, "alone"), (14, " same")]
    return [(i, t, "clash", 1, "clash") for i, t in found + [(i, "Copy") for i in range(100, 400)]]


@pytest.mark.parametrize("id_bytes", [16, 1])
def test_groups_match_brute_force(spark, id_bytes):
    """Also where one byte is too short to tell all chunks apart, so that identifiers must grow."""
    groups = defaultdict(list)
    for i, t, *_ in rows():
        groups[lowered(t)].append(i)
    want = []
    for i, t, *_ in rows():
        ids = groups[lowered(t)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(lowered(t)).hexdigest()))
    got = exact_copies.exact_copies(spark.createDataFrame(rows(), SCHEMA).repartition(3), id_bytes=id_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clashing_identifiers_are_noticed(spark):
    many = spark.createDataFrame([(str(i).encode(),) for i in range(300)], "text binary")
    assert not exact_copies.identifiers_hold(many, 1)
    assert exact_copies.identifiers_hold(many.union(many), 16)


def test_chunks_follow_content():
    """They give back the text, stay bounded, and an insertion changes only those near it."""
    rng = random.Random(8)
    data = bytes(rng.choice(b"etaoin shrdlu") for _ in range(2_500_000))
    before = exact_copies.chunks(data)
    assert b"".join(before) == data and max(map(len, before)) <= exact_copies.LONGEST_CHUNK
    assert 2000 < len(data) / len(before) < 8000
    after = exact_copies.chunks(data[:1_000_000] + b"new" + data[1_000_000:])
    assert len(set(after) - set(before)) <= 3
    assert exact_copies.chunks(b"") == [] and exact_copies.chunks(b"x") == [b"x"]
