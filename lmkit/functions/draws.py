"""Seeded uniform draws that depend only on (seed, purpose, key).

Every random choice in the library (the split, shuffle order, augmentation
angles, jitter factors, sampled batches) is a hash of its seed, a purpose
string and a row key. Results therefore do not depend on partitioning, row
order, task retries or other rows, and DuckDB or any other engine with ``md5``
can recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def uniform_draw(purpose, key, seed=42) -> Column:
    """Uniform value in [0, 1): the first eight hex digits of
    ``md5('<seed>:<purpose>:<key>')`` read as an integer, divided by 2**32."""
    text = F.concat_ws(
        ":",
        _as_col(seed).cast("string"),
        _as_col(purpose).cast("string"),
        _as_col(key).cast("string"),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def epoch_purpose(name: str, epoch) -> Column:
    """Purpose string that includes the epoch, so each epoch draws afresh."""
    return F.concat(F.lit(name + "-e"), _as_col(epoch).cast("string"))
