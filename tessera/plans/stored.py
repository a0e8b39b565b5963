"""Shared helpers for jobs that train a named model once and reuse it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tessera.sources.store import ModelStore, artifact_key


def model_for(spark: SparkSession, name: str, root: str, train: Callable[[], tuple[PipelineModel, dict]],
              tables: list[str] | None = None) -> tuple[PipelineModel, dict]:
    """The stored model ``name`` trained on the tables in ``root``; trains and stores it when missing.

    ``train`` returns the fitted model and its metrics; both are stored under ``name``, replacing any model
    trained on other tables, on changed tables or by other code (see ``artifact_key``).
    """
    store = ModelStore(spark)
    key = artifact_key(spark, root, tables or [], model=name)
    if store.exists(name):
        stored = store.stored(name)
        if stored.get("info", {}).get("key") == key:
            return store.load(name), stored["metrics"]
    model, metrics = train()
    store.save(name, model, metrics, {"root": root, "key": key})
    return store.load(name), metrics
