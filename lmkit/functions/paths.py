"""Path expressions for annotation file references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET_ROOT = "/data/faces"


def resolve_path(file_col, root: str = DATASET_ROOT) -> Column:
    """Prefix a relative file reference with the dataset root; absolute paths
    (starting with '/') are kept as written. No trimming or case change."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    prefix = root.rstrip("/") + "/"
    return F.when(c.startswith("/"), c).otherwise(F.concat(F.lit(prefix), c))


def strip_file_scheme(path_col) -> Column:
    """``file:/data/x.pgm`` to ``/data/x.pgm``: drops one leading 'file:'."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.when(c.startswith("file:"), F.substr(c, F.lit(6))).otherwise(c)
