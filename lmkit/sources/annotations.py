"""Annotation sources: exported XML (files or a string column) and tables.

An export lists ``<image file=...>`` elements, each with ``<box top left
width height>`` children holding ``<part name x y/>`` points. The schema is
always declared: inference would turn values such as ``name='00'`` into
numbers and would make column types depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt_record"

# Attributes are read as strings; validation casts them later.
IMAGE_ELEMENT_SCHEMA = (
    "_file string, "
    "box array<struct<_top:string, _left:string, _width:string, _height:string, "
    "part:array<struct<_name:string, _x:string, _y:string>>>>, "
    f"{CORRUPT_COLUMN} string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    # Keep attribute text as written; validation trims box values itself.
    "ignoreSurroundingSpaces": "false",
}


def is_one_image(xml: Column) -> Column:
    """Whether one ``<image>`` element, after an optional XML declaration and
    with any comments, spans the text. The parser itself stops at the first
    closing tag."""
    xml = F.when(F.contains(xml, F.lit("<!--")), F.regexp_replace(xml, "(?s)<!--.*?-->", "")).otherwise(xml)
    text = F.regexp_replace(xml, "^\\s*(<\\?xml[^>]*\\?>)?\\s*|\\s+$", "")
    closed = F.instr(text, "</image>") == F.length(text) - len("</image>") + 1
    return text.rlike("^<image[\\s/>]") & (closed | text.rlike("^<image[^<]*/>$"))


def parse_image_element(xml_col) -> Column:
    """Parse a string column holding one ``<image>`` element. Text that is
    not well-formed XML, or more or other than one such element, yields a
    struct whose ``_corrupt_record`` is set."""
    c = F.col(xml_col) if isinstance(xml_col, str) else xml_col
    parsed = F.from_xml(c, IMAGE_ELEMENT_SCHEMA, XML_OPTIONS)
    return F.when(is_one_image(c), parsed).otherwise(parsed.withField(CORRUPT_COLUMN, c))


def read_annotation_files(spark: SparkSession, path: str, row_tag: str = "image") -> DataFrame:
    """Scan exported XML files, one row per ``<image>`` element.

    Columns: ``source_file``, ``xml_struct`` (the parsed element). Spark's XML
    source splits large files on element boundaries; repartition after the
    scan when a few big files hold most elements.
    """
    schema = IMAGE_ELEMENT_SCHEMA
    df = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .options(**XML_OPTIONS)
        .schema(schema)
        .load(path)
    )
    cols = [c for c in df.columns]
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.struct(*[F.col(c) for c in cols]).alias("xml_struct"),
    )


def image_element(image_path: Column, left: Column, top: Column, width: Column, height: Column, points: Column) -> Column:
    """An ``<image>`` element with one box and its ``[x, y]`` points, named 00,
    01 and so on, as a struct in the layout that the readers above use."""
    part = F.transform(
        points,
        lambda point, i: F.struct(F.lpad(i.cast("string"), 2, "0").alias("_name"), point[0].alias("_x"), point[1].alias("_y")),
    )
    box = F.struct(top.alias("_top"), left.alias("_left"), width.alias("_width"), height.alias("_height"), part.alias("part"))
    return F.struct(image_path.alias("_file"), F.array(box).alias("box"))


def write_annotation_files(elements: DataFrame, path: str) -> None:
    """Write elements (columns ``_file`` and ``box``) as an annotation export:
    XML documents of a ``<dataset>`` each, in place of those at ``path``."""
    elements.select("_file", "box").write.mode("overwrite").format("xml").options(rootTag="dataset", rowTag="image").save(path)
