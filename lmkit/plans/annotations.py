"""Annotation jobs: ingest both sources, merge by sample, split, and report.

Each job reads the raw tables from ``tables_dir`` and returns a DataFrame.
Jobs with ``persist=True`` also write their tables under the warehouse folder
(``lmkit.sources.warehouse``); rerunning them over the same input leaves those
tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions.paths import DATASET_ROOT
from lmkit.operators import annotations as ann
from lmkit.operators import sampling
from lmkit.sources import warehouse
from lmkit.sources.tables import load

TYPED_COLUMNS = ["image_path", "left", "top", "width", "height", "landmarks"]

# DuckDB SQL over the raw table stating what ingest_landmark_sets returns; the
# tests compare the job with it. White space is space, tab, LF, VT, FF, CR.
_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_INT = "CASE WHEN regexp_full_match(trim({v}, " + _WS + "), '[+-]?[0-9]+') THEN TRY_CAST(trim({v}, " + _WS + ") AS INTEGER) END"
INGEST_LANDMARK_SETS_SQL = (
    """
WITH r AS (
  SELECT row_id, trim(image_path, """ + _WS + """) AS image_path, crops, landmarks,
         """ + _INT.format(v="crops['left']") + """ AS l,
         """ + _INT.format(v="crops['top']") + """ AS t,
         """ + _INT.format(v="crops['width']") + """ AS w,
         """ + _INT.format(v="crops['height']") + """ AS h
  FROM landmark_sets
),
e AS (
  SELECT *,
         CASE WHEN crops IS NULL THEN 'no_box'
              WHEN l IS NULL OR t IS NULL OR w IS NULL OR h IS NULL OR w <= 0 OR h <= 0 THEN 'bad_box'
              WHEN landmarks IS NULL THEN 'no_points'
              WHEN len(landmarks) < 68 OR list_bool_or(list_transform(landmarks[1:68],
                     lambda p: p IS NULL OR len(p) <> 2 OR p[1] IS NULL OR p[2] IS NULL
                          OR isnan(p[1]) OR isnan(p[2]) OR isinf(p[1]) OR isinf(p[2]))) THEN 'bad_points'
         END AS error
  FROM r
)
SELECT row_id, image_path,
       CASE WHEN error IS NULL THEN l END AS "left", CASE WHEN error IS NULL THEN t END AS top,
       CASE WHEN error IS NULL THEN w END AS width, CASE WHEN error IS NULL THEN h END AS height,
       CASE WHEN error IS NULL THEN list_transform(landmarks[1:68], lambda p: [CAST(p[1] AS DOUBLE), CAST(p[2] AS DOUBLE)]) END AS landmarks,
       error
FROM e
"""
)


def parsed_xml(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Every annotation_xml row parsed and validated (with ``loaded_at``)."""
    raw = load(spark, tables_dir, "annotation_xml").select(
        "record_id", "source_file", "position", "loaded_at", "xml"
    )
    return ann.parse_annotation_xml(raw, "xml", root)


def validated_landmark_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "landmark_sets").select(
        "row_id", "image_path", "crops", "landmarks", "source"
    )
    return ann.validate_landmark_sets(raw)


def ingest_annotation_xml(
    spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT, persist: bool = True
) -> DataFrame:
    """Parse each exported ``<image>`` element into a typed annotation row.

    One row per input row (repeated texts stay separate). Valid rows go to
    the ``annotations_xml`` table, failing rows with their raw text and reason
    to ``annotations_xml_quarantine``; both keyed by ``record_id``.
    """
    parsed = parsed_xml(spark, tables_dir, root)
    result = parsed.select("record_id", "source_file", *TYPED_COLUMNS, "error")
    if persist:
        staged = warehouse.cut_lineage(parsed)
        good = staged.filter(F.col("error").isNull()).select(
            "record_id", "source_file", "position", "loaded_at", *TYPED_COLUMNS
        )
        bad = staged.filter(F.col("error").isNotNull()).select(
            "record_id", "source_file", "position", "loaded_at", "xml", "error"
        )
        warehouse.upsert(good, warehouse.table_location(spark, tables_dir, "annotations_xml"), ["record_id"])
        warehouse.upsert(
            bad, warehouse.table_location(spark, tables_dir, "annotations_xml_quarantine"), ["record_id"]
        )
        result = staged.select("record_id", "source_file", *TYPED_COLUMNS, "error")
    return result


def ingest_landmark_sets(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Validate already-tabulated annotations into the typed form; invalid
    rows are quarantined with their reason (``landmark_sets_quarantine``)."""
    checked = validated_landmark_sets(spark, tables_dir)
    result = checked.select("row_id", *TYPED_COLUMNS, "error")
    if persist:
        staged = warehouse.cut_lineage(checked)
        bad = staged.filter(F.col("error").isNotNull()).select("row_id", "image_path", "source", "error")
        warehouse.upsert(bad, warehouse.table_location(spark, tables_dir, "landmark_sets_quarantine"), ["row_id"])
        result = staged.select("row_id", *TYPED_COLUMNS, "error")
    return result


def annotations(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Merged, deduplicated annotations keyed by ``sample_id`` (no writes).
    Elements without a file name no image, so they make no sample."""
    xml_ok = parsed_xml(spark, tables_dir, root).filter(F.col("error").isNull() & F.col("image_path").isNotNull())
    table_ok = validated_landmark_sets(spark, tables_dir).filter(F.col("error").isNull())
    return ann.merge_annotations(xml_ok, table_ok)


def merge_annotations(
    spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT, persist: bool = True
) -> DataFrame:
    """Upsert valid annotations of both sources into the ``annotations``
    table keyed by ``sample_id``; idempotent on rerun."""
    merged = annotations(spark, tables_dir, root)
    if persist:
        merged = warehouse.cut_lineage(merged)
        warehouse.upsert(merged, warehouse.table_location(spark, tables_dir, "annotations"), ["sample_id"])
    return merged


def annotation_error_counts(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Rows lost per source, export file and validation reason ('ok' for
    valid rows), with their share of that source and file."""
    xml = parsed_xml(spark, tables_dir, root).select(
        F.lit("xml").alias("source"), F.col("source_file").alias("file"), "error"
    )
    tab = validated_landmark_sets(spark, tables_dir).select(
        F.lit("table").alias("source"), F.col("source").alias("file"), "error"
    )
    return ann.error_counts(xml.unionByName(tab))


def resolve_image_paths(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Absolute image path of each element's file reference, read from the
    start tag so malformed and box-less elements resolve too."""
    raw = load(spark, tables_dir, "annotation_xml").select("record_id", "xml")
    return ann.resolve_image_paths(raw, "xml", root).select("record_id", "raw_file", "image_path")


def extract_first_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First face box of each well-formed element as integers."""
    raw = load(spark, tables_dir, "annotation_xml").select("record_id", "xml")
    return ann.extract_first_box(raw, "xml").select(
        "record_id", "n_boxes", "left", "top", "width", "height", "valid"
    )


def duplicate_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated export elements and landmark rows that repeat an image."""
    xml = load(spark, tables_dir, "annotation_xml").select("record_id", "source_file", "xml")
    tab = load(spark, tables_dir, "landmark_sets").select("row_id", "image_path")
    return ann.duplicate_groups(xml, tab)


def splits(spark: SparkSession, tables_dir: str, seed: int = 42, root: str = DATASET_ROOT) -> DataFrame:
    """Merged annotations with a 90/10 ``split`` by image path (no writes)."""
    return sampling.split_samples(annotations(spark, tables_dir, root), "image_path", seed=seed)


def split_annotations(
    spark: SparkSession, tables_dir: str, seed: int = 42, root: str = DATASET_ROOT, persist: bool = True
) -> DataFrame:
    """Assign each sample to 'train' or 'valid' (0.9 / 0.1 by image path)
    and write the samples partitioned by split (``samples_by_split``)."""
    result = splits(spark, tables_dir, seed, root)
    if persist:
        path = warehouse.table_location(spark, tables_dir, "samples_by_split")
        written = warehouse.overwrite(result, path, partition_by=["split"])
        return written.select("sample_id", "image_path", "split")
    return result.select("sample_id", "image_path", "split")


def split_sizes(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Samples per split and steps per epoch at batch sizes 64 and 8."""
    return sampling.split_sizes(splits(spark, tables_dir, seed))


def strict_annotation_load(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT, strict: bool = False) -> DataFrame:
    """Load export files whole or not at all.

    One row per file with its first bad element (``no_file`` for one that names
    no image). The annotations of files without any go to the
    ``accepted_annotations`` table. With ``strict`` a bad element is an error
    that names it, and nothing is loaded.
    """
    parsed = warehouse.cut_lineage(parsed_xml(spark, tables_dir, root))
    error = F.coalesce("error", F.when(F.col("image_path").isNull(), "no_file"))
    rows = parsed.withColumn("bad", F.when(error.isNotNull(), F.struct("record_id", error.alias("error"))))
    first = F.min_by("bad", F.when(F.col("bad").isNotNull(), F.struct("position", "record_id")))
    files = rows.groupBy("source_file").agg(F.count("*").alias("rows"), F.count("bad").alias("bad_rows"), first.alias("first"))
    report = files.select(
        "source_file",
        "rows",
        "bad_rows",
        F.col("first.record_id").alias("first_bad_record"),
        F.col("first.error").alias("first_error"),
        (F.col("bad_rows") == 0).alias("accepted"),
    )
    if strict:
        bad = report.where("not accepted").orderBy("source_file").first()
        if bad:
            raise ValueError(f"{bad.source_file}: record {bad.first_bad_record} is bad ({bad.first_error}); {bad.bad_rows} of {bad.rows} rows are")
    accepted = parsed.join(report.where("accepted").select("source_file"), "source_file", "left_semi")
    columns = ["record_id", "source_file", "position", "loaded_at", *TYPED_COLUMNS]
    warehouse.overwrite(accepted.select(*columns), warehouse.table_location(spark, tables_dir, "accepted_annotations"))
    return report
