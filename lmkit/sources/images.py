"""Image sources: a folder of image files, scanned with ``binaryFile``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Scan image files recursively: ``path`` (``file:/...`` style URI),
    ``modification_time``, ``length`` and ``content``, the layout of the
    ``image_files`` table. Empty files are skipped by the source."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
