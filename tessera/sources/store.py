"""Versioned table and model storage in the shared folder.

A stored table is a folder of immutable versions ``v0000000001``, ``v0000000002`` ... each written by one
Spark job. A version counts only once Spark's commit marker ``_SUCCESS`` is present, so readers always see
either the previous or the new version complete: replacing a table is atomic without renaming folders.
Small metadata (build time, trigger values, metrics) is kept as JSON text beside the version.

All file operations go through the Hadoop FileSystem of the session, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir

_VERSION = re.compile(r"^v(\d{10})$")


class HadoopPath:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(self._conf)

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p if p is not None else self.path))

    def is_folder(self) -> bool:
        return self.exists() and bool(self.fs.getFileStatus(self.path).isDirectory())

    def list_names(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path)]

    def write_text(self, p, text: str) -> None:
        out = self.fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, p) -> None:
        self.fs.delete(p, True)


def store_root(spark: SparkSession, area: str) -> str:
    """Folder ``area`` (``tables``, ``models``, ``streams`` ...) in the shared folder."""
    return f"{shared_dir(spark)}/tessera/{area}"


class TableStore:
    """Named tables with atomic replacement and per-version metadata."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark, "tables")).rstrip("/")

    def _table_fs(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{name}")

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        fs = self._table_fs(name)
        out = []
        for entry in fs.list_names():
            m = _VERSION.match(entry)
            if m and fs.exists(fs._jvm.org.apache.hadoop.fs.Path(fs.child(entry), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:010d}"

    def write_version(self, name: str, df: DataFrame, version: int | None = None,
                      partition_by: list[str] | None = None, metadata: dict | None = None) -> int:
        """Write ``df`` as a new version (or re-write an uncommitted ``version``) and commit it.

        Metadata is written before the data, so a committed version always has its metadata. Writing the
        same version number again (a retried batch) overwrites the earlier attempt.
        """
        if version is None:
            current = self.current_version(name)
            version = 1 if current is None else current + 1
        path = self.version_path(name, version)
        fs = self._table_fs(name)
        meta = dict(metadata or {})
        meta.setdefault("written_at", time.time())
        fs.write_text(fs.child(f"_meta_v{version:010d}.json"), json.dumps(meta, default=str))
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                metadata: dict | None = None) -> DataFrame:
        """Create or replace table ``name`` from ``df`` and return the stored rows."""
        self.write_version(name, df, partition_by=partition_by, metadata=metadata)
        return self.read(name)

    def metadata(self, name: str, version: int | None = None) -> dict | None:
        version = version if version is not None else self.current_version(name)
        if version is None:
            return None
        fs = self._table_fs(name)
        p = fs.child(f"_meta_v{version:010d}.json")
        return json.loads(fs.read_text(p)) if fs.exists(p) else {}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = version if version is not None else self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))


class ModelStore:
    """Fitted models saved under a name, each with its stored metrics."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark, "models")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, model, metrics: dict | None = None, info: dict | None = None) -> None:
        """Save ``model`` (an MLlib writable model) under ``name``, replacing an earlier one."""
        model.write().overwrite().save(f"{self.path(name)}/model")
        fs = HadoopPath(self.spark, self.path(name))
        fs.write_text(fs.child("metrics.json"), json.dumps({"metrics": metrics or {}, "info": info or {}}))

    def load(self, name: str):
        from pyspark.ml import PipelineModel

        return PipelineModel.load(f"{self.path(name)}/model")

    def exists(self, name: str) -> bool:
        fs = HadoopPath(self.spark, self.path(name))
        return fs.exists(fs.child("metrics.json"))

    def stored(self, name: str) -> dict:
        fs = HadoopPath(self.spark, self.path(name))
        return json.loads(fs.read_text(fs.child("metrics.json")))


def fresh_name(prefix: str) -> str:
    """A unique table name for a run that must start from an empty target."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class BucketedTable:
    """A keyed table stored as buckets, where an upsert rewrites only the buckets it touches.

    Rows live in bucket folders ``v<version>/<bucket_col>=<b>``; version ``v`` is committed by its manifest
    ``_manifest_v<version>.json``, which names, for every non-empty bucket, the version whose folder holds
    it and records the schema. Untouched buckets are carried over by reference, so the cost of an update
    follows the size of the touched buckets, not of the table. A retried version is rewritten from the
    same base manifest, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, bucket_col: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.bucket_col = bucket_col
        self._fs = HadoopPath(spark, self.path)

    def _manifest_path(self, version: int):
        return self._fs.child(f"_manifest_v{version:010d}.json")

    def manifest(self, version: int) -> dict | None:
        p = self._manifest_path(version)
        return json.loads(self._fs.read_text(p)) if self._fs.exists(p) else None

    def current_version(self) -> int | None:
        found = [int(n[len("_manifest_v"):-5]) for n in self._fs.list_names()
                 if n.startswith("_manifest_v") and n.endswith(".json")]
        return max(found) if found else None

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        man = self.manifest(version)
        if man is None:
            raise FileNotFoundError(f"no version {version} of {self.path}")
        schema = T.StructType.fromJson(json.loads(man["schema"]))
        wanted = man["buckets"] if buckets is None else {str(b): man["buckets"][str(b)] for b in buckets
                                                        if str(b) in man["buckets"]}
        paths = [f"{self.path}/v{v:010d}/_{self.bucket_col}={b}" for b, v in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Each bucket folder is read as its own root, so the bucket value comes from the data column.
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, version: int, rows: DataFrame, touched: list[int] | None, base: int | None) -> None:
        """Write ``rows`` (all rows of the ``touched`` buckets; all buckets when ``touched`` is None) as
        ``version`` on top of the ``base`` version's manifest."""
        folder = f"{self.path}/v{version:010d}"
        # clustered by bucket first, so that small buckets get one file; a large one is split over several tasks
        (rows.withColumn(f"_{self.bucket_col}", F.col(self.bucket_col))
         .hint("rebalance", f"_{self.bucket_col}")
         .write.mode("overwrite").partitionBy(f"_{self.bucket_col}").parquet(folder))
        written = [int(n.split("=", 1)[1]) for n in HadoopPath(self.spark, folder).list_names()
                   if n.startswith(f"_{self.bucket_col}=")]
        base_man = self.manifest(base) if base is not None else None
        buckets = dict(base_man["buckets"]) if base_man and touched is not None else {}
        for b in touched or []:
            buckets.pop(str(b), None)
        # each bucket folder keeps the bucket as a data column too, under the folder key ``_<bucket_col>``
        for b in written:
            buckets[str(b)] = version
        man = {"schema": rows.schema.json(), "buckets": buckets}
        self._fs.write_text(self._manifest_path(version), json.dumps(man))


_CODE_FINGERPRINT: str | None = None


def code_fingerprint() -> str:
    """Hash of this package's source: stored artifacts built by other code are never reused."""
    global _CODE_FINGERPRINT
    if _CODE_FINGERPRINT is None:
        import hashlib
        import os

        pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha1()
        for folder, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        h.update(name.encode() + fh.read())
        _CODE_FINGERPRINT = h.hexdigest()[:12]
    return _CODE_FINGERPRINT


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of the input tables, so that changed data is never served from store."""
    import hashlib

    parts = []
    for p in paths:
        fs = HadoopPath(spark, p)
        if fs.exists():
            st = fs.fs.getFileStatus(fs.path)
            total = fs.fs.getContentSummary(fs.path).getLength()
            parts.append(f"{p}:{total}:{st.getModificationTime()}")
        else:
            parts.append(f"{p}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def artifact_key(spark: SparkSession, root: str, tables: list[str], **params) -> str:
    """Key of a stored artifact: code, input tables under ``root`` and parameters."""
    import hashlib

    paths = [f"{root.rstrip('/')}/{t}.parquet" for t in tables]
    text = "|".join([code_fingerprint(), root, input_fingerprint(spark, paths)]
                    + [f"{k}={params[k]}" for k in sorted(params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]
