"""Binary PGM (P5) and PPM (P6) headers parsed with built-in expressions.

An image is readable when its content starts with 'P5' or 'P6', then white
space, the width, white space, the height, white space, '255' and exactly one
white-space byte, followed by at least ``width * height * channels`` bytes.
Extra bytes are ignored. A header may be of any length: it is matched once at
the start of the whole content, and its fields are read from that match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r\\f\\x0B]"
HEADER_PATTERN = "^(P[56])" + _WS + "+([0-9]+)" + _WS + "+([0-9]+)" + _WS + "+255" + _WS


def pnm_header(content) -> Column:
    """Struct ``(format, width, height, channels, offset, readable)``.

    ``format``, sizes and ``offset`` (where pixel data starts) are null when
    the content is not a readable image; ``readable`` is never null.
    """
    c = F.col(content) if isinstance(content, str) else content
    head = F.regexp_extract(F.decode(c, "ISO-8859-1"), HEADER_PATTERN, 0)
    fmt = F.regexp_extract(head, HEADER_PATTERN, 1)
    width = F.regexp_extract(head, HEADER_PATTERN, 2).try_cast("bigint")
    height = F.regexp_extract(head, HEADER_PATTERN, 3).try_cast("bigint")
    channels = F.when(fmt == "P5", F.lit(1)).when(fmt == "P6", F.lit(3))
    offset = F.length(head)
    needed = width.cast("double") * height.cast("double") * channels
    readable = F.coalesce(
        (fmt != "")
        & (width > 0)
        & (height > 0)
        & ((F.octet_length(c) - offset) >= needed),
        F.lit(False),
    )
    return F.struct(
        F.when(readable, fmt).alias("format"),
        F.when(readable, width.cast("int")).alias("width"),
        F.when(readable, height.cast("int")).alias("height"),
        F.when(readable, channels).alias("channels"),
        F.when(readable, offset).alias("offset"),
        readable.alias("readable"),
    )
