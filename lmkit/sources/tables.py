"""Readers of the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Scans are lazy: Catalyst prunes columns and pushes filters into the
Parquet reader, so callers select what they need right after loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "annotation_xml",
    "landmark_sets",
    "image_files",
    "runs",
    "checkpoints",
    "model_versions",
    "training_steps",
    "requests",
    "uploads",
    "upload_reviews",
    "relabel_xml",
    "photo_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for logs whose repeated rows are identical copies.

    ``dropDuplicates`` on the key hashes it once and keeps partial
    de-duplication on the map side, so a key copied many times costs one
    row per map task, not one task for the whole group.
    """
    return df.dropDuplicates(keys)
