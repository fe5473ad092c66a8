"""Help for the people who annotate: drafts for new images, and faces whose
points should be looked at again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.operators import images as img
from lmkit.operators import sampling, scoring
from lmkit.plans.annotations import annotations
from lmkit.plans.frames import landmarks_unit_frame
from lmkit.plans.images import decoded_images
from lmkit.plans.scoring import resolve_checkpoint_id
from lmkit.runtime import ship_package
from lmkit.sources import warehouse
from lmkit.sources.annotations import image_element, write_annotation_files
from lmkit.sources.tables import load


def preannotate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted points and annotation XML for readable images without any.

    The whole image counts as the face box. The elements are also written as an
    annotation export, ``draft_annotations`` in the warehouse. ``landmarks`` and
    ``xml`` are null for images under 4 pixels wide or high, which have no
    features, and where no model version is served.
    """
    annotated = annotations(spark, tables_dir).select("image_path").distinct()
    new = decoded_images(spark, tables_dir).join(annotated, "image_path", "left_anti")
    faces = new.select("image_path", "width", "height", img.grid_features(F.col("pixels"), F.col("width"), F.col("height")).alias("features"))
    faces = faces.dropDuplicates(["image_path"])
    checkpoint_id = resolve_checkpoint_id(spark, tables_dir)
    if checkpoint_id is None:
        scored = faces.withColumn("prediction", F.lit(None).cast("array<double>"))
    else:
        scored = scoring.predict_linear(faces, scoring.load_weights(load(spark, tables_dir, "checkpoints"), checkpoint_id))
    size = F.array(F.col("width"), F.col("height"))
    points = F.transform(
        geo.unflatten_landmarks("prediction"), lambda p: F.array((p[0] + 0.5) * size[0], (p[1] + 0.5) * size[1])
    )
    drafts = warehouse.cut_lineage(scored.select("image_path", "width", "height", points.alias("landmarks")))
    rounded = F.transform("landmarks", lambda p: F.transform(p, lambda v: F.round(v, 4)))
    element = image_element(F.col("image_path"), F.lit(0), F.lit(0), F.col("width"), F.col("height"), rounded)
    export = drafts.where("landmarks is not null").select(element.alias("element")).select("element.*")
    write_annotation_files(export, warehouse.table_location(spark, tables_dir, "draft_annotations"))
    xml = F.when(F.col("landmarks").isNotNull(), F.to_xml(element, {"rowTag": "image"}))
    return drafts.withColumn("xml", xml)


def suspect_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All faces, ranked by how far their points are from the mean face's form.

    Each face is laid over the mean face by the shift, turn and scaling that
    bring the points closest; ``shape_error`` is the root mean square of the
    distances that remain, ``worst_point`` the point with the largest.
    """
    faces = landmarks_unit_frame(spark, tables_dir)
    means = faces.select(F.posexplode("points").alias("i", "p")).groupBy("i").agg(F.avg(F.col("p")[0]).alias("x"), F.avg(F.col("p")[1]).alias("y"))
    mean = np.array([complex(row["x"], row["y"]) for row in means.orderBy("i").collect()])
    mean -= mean.mean() if len(mean) else 0

    def compare(points: pd.Series) -> pd.DataFrame:
        # As complex numbers around their centre, points turn and grow by one factor.
        places = np.array([np.stack(face) for face in points])
        own = places[..., 0] + 1j * places[..., 1]
        own -= own.mean(axis=1, keepdims=True)
        square = (np.abs(own) ** 2).sum(axis=1)
        factor = (own.conj() @ mean) / np.where(square > 0, square, 1.0)
        distance = np.abs(factor[:, None] * own - mean)
        return pd.DataFrame({"shape_error": np.sqrt((distance**2).mean(axis=1)), "worst_point": distance.argmax(axis=1)})

    ship_package(spark)
    compared = faces.select("sample_id", F.pandas_udf(compare, "shape_error double, worst_point int")("points").alias("c")).select("sample_id", "c.*")
    ranked = sampling.ordered_positions(compared.withColumn("order", -F.col("shape_error")), [], ["order", "sample_id"])
    return ranked.select("sample_id", "shape_error", "worst_point", (F.col("position") + 1).alias("rank"))
