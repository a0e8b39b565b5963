"""Streams: the final tables equal batch results for any batch split, across stops and restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from tessera.sources.store import BucketedTable


def _parts(spark, src: str, folder: str, parts: int) -> list[list[str]]:
    """Split a table into ``parts`` groups of Parquet files (a made-up arrival order)."""
    df = spark.read.parquet(src)
    out = []
    for i in range(parts):
        df.filter(f"pmod(hash(*), {parts}) = {i}").repartition(2).write.mode("overwrite").parquet(f"{folder}/p{i}")
        out.append(sorted(glob.glob(f"{folder}/p{i}/*.parquet")))
    return out


def _arrive(files: list[str], incoming: str, tag: str) -> None:
    os.makedirs(incoming, exist_ok=True)
    for j, f in enumerate(files):
        shutil.copy(f, os.path.join(incoming, f"{tag}_{j}.parquet"))


def test_untouched_buckets_are_carried_over(spark):
    base = tempfile.mkdtemp(prefix="tessera-buckets-")
    table = BucketedTable(spark, base, "t", "b")
    table.commit(1, spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "k long, b int"), None, None)
    table.commit(2, spark.createDataFrame([(4, 1)], "k long, b int"), [1], 1)
    assert table.manifest(2)["buckets"] == {"0": 1, "1": 2, "2": 1}
    assert sorted(r.k for r in table.read().collect()) == [1, 3, 4]
    table.commit(3, spark.createDataFrame([], "k long, b int"), [2], 2)
    assert sorted(r.k for r in table.read().collect()) == [1, 4]


def _as_folder(spark, root: str, name: str) -> str:
    """A new root that holds table ``name`` as a folder of several files."""
    new = tempfile.mkdtemp(prefix="tessera-folders-")
    spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{new}/{name}.parquet")
    return new
