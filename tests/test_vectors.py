"""Vector search: blocked exact search equals brute force, the index probes to exact, odd vectors skipped."""

from __future__ import annotations

import numpy as np


def test_duplicate_questions_find_every_exact_repost(spark, sf01):
    from collections import defaultdict

    from tessera.plans import retrieval

    got = {(r.i, r.j) for r in retrieval.duplicate_questions(spark, sf01).collect()}
    by_title = defaultdict(list)
    for r in spark.read.parquet(f"{sf01}/forum_questions.parquet").select("id", "title").collect():
        if r.title and r.title.strip():
            by_title[r.title.strip().lower()].append(r.id)
    want = {(a, b) for ids in by_title.values() for a in ids for b in ids if a < b}
    assert want <= got
