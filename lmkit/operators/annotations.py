"""Annotation ingest: validate XML elements and tabulated landmark sets into
one typed form, merge both sources by sample, and report data quality.

Typed annotation columns: ``image_path``, ``left``, ``top``, ``width``,
``height`` (int) and ``landmarks`` (68 ``[x, y]`` doubles). A sample is
identified by ``sample_id = image_path#left#top#width#height``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmkit.functions.geometry import N_POINTS
from lmkit.functions.paths import DATASET_ROOT, resolve_path
from lmkit.sources.annotations import CORRUPT_COLUMN, parse_image_element

BOX_FIELDS = ("left", "top", "width", "height")

# Start tag of an image element and its file attribute, quotes of either kind.
IMAGE_TAG_PATTERN = "<image\\b[^>]*?\\bfile\\s*="
FILE_ATTRIBUTE_PATTERN = "<image\\b[^>]*?\\bfile\\s*=\\s*(?:'([^']*)'|\"([^\"]*)\")"


#: A decimal number; casts alone also take type suffixes and hexadecimal notation.
DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(c: Column) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def read_int(c: Column) -> Column:
    """Text as an int, surrounding white space ignored; null when it is not
    an integer (Spark's string casts trim white space and reject '12.5')."""
    return c.try_cast("int")


def read_finite_double(c: Column) -> Column:
    """Text as a double, surrounding white space ignored; null when it is
    not a finite number."""
    v = F.when(_strip(c).rlike(DECIMAL), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def is_finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def sample_id(image_path, left, top, width, height) -> Column:
    """Sample identity: image path and the four box integers joined by '#'."""
    parts = [image_path, left, top, width, height]
    parts = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("#", *[p.cast("string") for p in parts])


def first_box(parsed: Column) -> Column:
    """First box of a parsed element as ``(n_boxes, left, top, width, height,
    parts)``; the integers are null when absent or not integers."""
    box = F.get(parsed["box"], 0)
    return F.struct(
        F.coalesce(F.size(parsed["box"]), F.lit(0)).alias("n_boxes"),
        read_int(box["_left"]).alias("left"),
        read_int(box["_top"]).alias("top"),
        read_int(box["_width"]).alias("width"),
        read_int(box["_height"]).alias("height"),
        box["part"].alias("parts"),
    )


def parsed_once(df: DataFrame, parsed: Column, name: str = "_el") -> DataFrame:
    """Add the parsed element as a column that later filters cannot inline.

    Without the generator in between, Catalyst pushes filters on derived
    columns below the projection and repeats the XML parse once per
    reference; ``explode`` of a one-element array evaluates it once per row.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def validate_image_elements(
    staged: DataFrame, keep: list[str], root: str = DATASET_ROOT, n_points: int = N_POINTS
) -> DataFrame:
    """Validate parsed ``<image>`` elements held in column ``_el`` into the
    typed annotation columns; ``keep`` columns pass through."""
    staged = staged.withColumn("_box", first_box(F.col("_el")))
    box = F.col("_box")
    parts = F.slice(box["parts"], 1, n_points)
    points = F.transform(parts, lambda p: F.array(p["_x"].try_cast("double"), p["_y"].try_cast("double")))
    # Casts also take type suffixes, hexadecimal notation and NaN. One look at all texts
    # of an element finds these; a pattern for each number would take longer than the parsing.
    odd_number = F.array_join(F.flatten(F.transform(parts, lambda p: F.array(p["_x"], p["_y"]))), " ").rlike("[^0-9eE+.\\s-]")
    error = (
        F.when(F.col("_el")[CORRUPT_COLUMN].isNotNull(), F.lit("malformed"))
        .when(box["n_boxes"] == 0, F.lit("no_box"))
        .when(
            box["left"].isNull()
            | box["top"].isNull()
            | box["width"].isNull()
            | box["height"].isNull()
            | (box["width"] <= 0)
            | (box["height"] <= 0),
            F.lit("bad_box"),
        )
        .when(F.coalesce(F.size(box["parts"]), F.lit(0)) < n_points, F.lit("too_few_points"))
        .when(odd_number | F.exists(points, lambda p: ~is_finite(p[0]) | ~is_finite(p[1])), F.lit("bad_point"))
    )
    out = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return out.select(
        *keep,
        F.when(ok, resolve_path(F.col("_el._file"), root)).alias("image_path"),
        *[F.when(ok, box[f]).alias(f) for f in BOX_FIELDS],
        F.when(ok, points).alias("landmarks"),
        "error",
    )


def parse_annotation_xml(
    df: DataFrame, xml_col: str = "xml", root: str = DATASET_ROOT, n_points: int = N_POINTS
) -> DataFrame:
    """Validate one ``<image>`` element per row into typed annotation columns.

    Adds ``image_path``, ``left``, ``top``, ``width``, ``height``,
    ``landmarks`` and ``error``; other input columns pass through. ``error``
    is null for a valid row, else the first failing check of ``malformed``,
    ``no_box``, ``bad_box``, ``too_few_points`` and ``bad_point``. Only the
    first box and its first ``n_points`` parts (document order) count; part
    names are ignored. On error the typed columns are null.
    """
    staged = parsed_once(df, parse_image_element(xml_col))
    return validate_image_elements(staged, list(df.columns), root, n_points)


def read_annotations(spark, path: str, root: str = DATASET_ROOT, row_tag: str = "image", n_points: int = N_POINTS) -> DataFrame:
    """Scan exported XML annotation files (one row per ``<image>`` element)
    and validate them like :func:`parse_annotation_xml`. Columns:
    ``source_file``, the typed annotation columns and ``error``."""
    from lmkit.sources.annotations import read_annotation_files

    scanned = read_annotation_files(spark, path, row_tag)
    staged = scanned.select("source_file", F.col("xml_struct").alias("_el"))
    return validate_image_elements(staged, ["source_file"], root, n_points)


ANNOTATION_TABLE_SCHEMA = {
    "image_path": "string",
    "crops": "map<string,string>",
    "landmarks": "array<array<float>>",
}


def check_annotation_schema(df: DataFrame) -> DataFrame:
    """Verify a tabulated annotation input: ``image_path`` string, ``crops``
    map of strings, ``landmarks`` array of number pairs. Landmarks of any
    numeric element type are accepted; anything else raises ``ValueError``."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in ANNOTATION_TABLE_SCHEMA if c not in types]
    if missing:
        raise ValueError(f"annotation table lacks columns {missing}")
    if types["image_path"] != "string" or types["crops"] != "map<string,string>":
        raise ValueError(f"unexpected annotation column types: {types}")
    lm = types["landmarks"]
    if lm not in ("array<array<float>>", "array<array<double>>", "array<array<int>>", "array<array<bigint>>"):
        raise ValueError(f"landmarks must be an array of number pairs, got {lm}")
    return df


def validate_landmark_sets(df: DataFrame, n_points: int = N_POINTS) -> DataFrame:
    """Validate tabulated annotations (``image_path``, ``crops`` map,
    ``landmarks`` list) into the typed form.

    ``image_path`` is trimmed and always kept. ``error`` is the first failing
    check of ``no_box`` (crops null), ``bad_box`` (a key missing, a value not
    an integer, or width/height <= 0), ``no_points`` (landmarks null) and
    ``bad_points`` (under ``n_points`` pairs; or among the first ``n_points``
    a null pair, a pair without two values, or a null or non-finite value).
    Extra pairs are ignored. On error box columns and landmarks are null.
    """
    check_annotation_schema(df)
    crops = F.col("crops")
    vals = {f: read_int(F.try_element_at(crops, F.lit(f))) for f in BOX_FIELDS}
    lm = F.col("landmarks")
    head = F.slice(lm, 1, n_points)
    bad_pair = F.exists(
        head,
        lambda p: p.isNull()
        | (F.size(p) != 2)
        | ~is_finite(F.get(p, 0).cast("double"))
        | ~is_finite(F.get(p, 1).cast("double")),
    )
    error = (
        F.when(crops.isNull(), F.lit("no_box"))
        .when(
            vals["left"].isNull()
            | vals["top"].isNull()
            | vals["width"].isNull()
            | vals["height"].isNull()
            | (vals["width"] <= 0)
            | (vals["height"] <= 0),
            F.lit("bad_box"),
        )
        .when(lm.isNull(), F.lit("no_points"))
        .when((F.size(lm) < n_points) | bad_pair, F.lit("bad_points"))
    )
    out = df.withColumn("error", error)
    ok = F.col("error").isNull()
    points = F.transform(head, lambda p: F.array(p[0].cast("double"), p[1].cast("double")))
    rest = [c for c in df.columns if c not in ("image_path", "crops", "landmarks")]
    return out.select(
        *rest,
        _strip(F.col("image_path")).alias("image_path"),
        *[F.when(ok, vals[f]).alias(f) for f in BOX_FIELDS],
        F.when(ok, points).alias("landmarks"),
        "error",
    )


def resolve_image_paths(df: DataFrame, xml_col: str = "xml", root: str = DATASET_ROOT) -> DataFrame:
    """File reference of each image element, read from its start tag, so that
    malformed or box-less elements still resolve. Keeps rows whose text has an
    image start tag with a file attribute; ``raw_file`` is null when the
    quoted value cannot be read. Adds ``raw_file`` and ``image_path``."""
    x = F.col(xml_col)
    single = F.regexp_extract(x, FILE_ATTRIBUTE_PATTERN, 1)
    double = F.regexp_extract(x, FILE_ATTRIBUTE_PATTERN, 2)
    matched = x.rlike(FILE_ATTRIBUTE_PATTERN)
    raw = F.when(matched, F.when(x.rlike("<image\\b[^>]*?\\bfile\\s*=\\s*'"), single).otherwise(double))
    return (
        df.filter(x.rlike(IMAGE_TAG_PATTERN))
        .withColumn("raw_file", raw)
        .withColumn("image_path", resolve_path(F.col("raw_file"), root))
    )


def extract_first_box(df: DataFrame, xml_col: str = "xml") -> DataFrame:
    """First face box of each well-formed element as integers, with
    ``n_boxes`` and ``valid`` (four integers, positive width and height)."""
    staged = parsed_once(df, parse_image_element(xml_col)).filter(F.col("_el")[CORRUPT_COLUMN].isNull())
    box = first_box(F.col("_el"))
    staged = staged.withColumn("_box", box)
    b = F.col("_box")
    valid = F.coalesce(
        b["left"].isNotNull()
        & b["top"].isNotNull()
        & (b["width"] > 0)
        & (b["height"] > 0),
        F.lit(False),
    )
    return staged.select(
        *df.columns,
        b["n_boxes"].cast("int").alias("n_boxes"),
        *[b[f].alias(f) for f in BOX_FIELDS],
        valid.alias("valid"),
    )


def merge_annotations(xml_rows: DataFrame, table_rows: DataFrame) -> DataFrame:
    """One row per ``sample_id`` from the valid rows of both sources.

    ``xml_rows``: valid parsed XML with ``record_id`` and ``loaded_at``;
    ``table_rows``: valid landmark sets with ``row_id``. The kept row is the
    XML row with the latest ``loaded_at`` then smallest ``record_id``; only
    without XML rows, the table row with the smallest ``row_id``.
    ``n_copies`` counts valid rows of both sources.

    The choice is a ``min_by`` aggregate, so a sample repeated millions of
    times is reduced map-side before the shuffle instead of being sorted in a
    single window task.
    """
    cols = ["image_path", *BOX_FIELDS, "landmarks"]
    x = xml_rows.select(
        *cols,
        F.lit("xml").alias("source"),
        F.col("record_id").alias("source_row"),
        F.struct(
            F.lit(0).alias("source_rank"),
            (-F.unix_micros(F.col("loaded_at"))).alias("recency"),
            F.col("record_id").alias("row"),
        ).alias("_order"),
    )
    t = table_rows.select(
        *cols,
        F.lit("table").alias("source"),
        F.col("row_id").alias("source_row"),
        F.struct(
            F.lit(1).alias("source_rank"),
            F.lit(0).cast("bigint").alias("recency"),
            F.col("row_id").alias("row"),
        ).alias("_order"),
    )
    both = x.unionByName(t).withColumn(
        "sample_id", sample_id("image_path", "left", "top", "width", "height")
    )
    payload = F.struct(*cols, "source", "source_row")
    merged = both.groupBy("sample_id").agg(
        F.min_by(payload, F.col("_order")).alias("_kept"), F.count(F.lit(1)).alias("n_copies")
    )
    return merged.select(
        "sample_id",
        *[F.col("_kept")[c].alias(c) for c in cols],
        F.col("_kept.source").alias("source"),
        F.col("_kept.source_row").alias("source_row"),
        "n_copies",
    )


def error_counts(rows: DataFrame) -> DataFrame:
    """Rows per (source, file, reason) with their share of the (source,
    file). ``rows`` has ``source``, ``file`` and ``error`` columns; a null
    error counts as reason 'ok'."""
    counted = rows.groupBy(
        "source", "file", F.coalesce(F.col("error"), F.lit("ok")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("rows"))
    totals = counted.groupBy("source", "file").agg(F.sum("rows").alias("_total"))
    return counted.join(totals, ["source", "file"]).select(
        "source", "file", "reason", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def duplicate_groups(xml: DataFrame, tables: DataFrame) -> DataFrame:
    """Groups of two or more XML rows with byte-identical text, and of
    landmark rows whose trimmed image path is equal."""
    g1 = xml.groupBy(F.col("xml").alias("group_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("record_id").alias("first_row"),
        F.count_distinct("source_file").alias("files"),
    ).withColumn("source", F.lit("xml"))
    g2 = tables.groupBy(_strip(F.col("image_path")).alias("group_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_id").alias("first_row"),
        F.lit(1).cast("bigint").alias("files"),
    ).withColumn("source", F.lit("table"))
    both = g1.unionByName(g2).filter(F.col("rows") >= 2)
    return both.select("source", "group_key", "rows", "first_row", "files")
