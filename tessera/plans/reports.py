"""Jobs over reports: ``report_pages`` and ``report_images`` (see ``tessera.plans.web`` for conventions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import reports as R
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table


def image_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of all images with their vectors; it replaces the one stored before."""
    return TableStore(spark).replace("image_metadata", R.image_table(read_table(spark, root, "report_images")))


def report_answers(spark: SparkSession, root: str) -> DataFrame:
    """An answer to each question noted in the reports, with the text and images it draws on (stand-in model)."""
    return R.answer_reports(read_table(spark, root, "report_pages"), read_table(spark, root, "report_images"),
                            R.IllustratedAnswerer)
