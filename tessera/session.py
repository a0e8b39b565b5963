"""Session helpers: sensible defaults for the jobs, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on. UTC makes date and hour extraction match the stored UTC instants;
#: adaptive execution coalesces small shuffles and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above. Cluster users normally pass their own session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret timestamps as UTC instants; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When the setting is absent and the
    session runs in local mode (tests, a laptop), a fresh temporary folder is created and registered;
    on a cluster an absent setting is an error, since executors cannot share a machine-local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        # Spark appends a random sub-folder to the configured checkpoint folder; use its parent.
        path = jdir.get()
        return path.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(path)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for ``mapInPandas`` and pandas UDF code).

    Installed packages and ``--py-files`` already do this; otherwise the package folder is zipped once
    per application and added with ``addPyFile``, which copies it to every executor.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    assert importlib.util.find_spec("tessera") is not None
    sc.addPyFile(archive)
    _SHIPPED.add(app)
