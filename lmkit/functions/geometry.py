"""Landmark geometry as Column expressions (no UDFs).

Points are ``array<array<double>>`` of ``[x, y]`` pairs, x to the right and y
down. Frames:

- source: pixels of the original image;
- box: ``(x - left, y - top)``;
- unit: box divided by ``(width, height)``, so the box spans 0 to 1;
- centred: unit minus 0.5, the regression target;
- canvas: ``(centred + 0.5) * size``, points on the model's square input.

Nothing is clipped in any frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANVAS_SIZE = 224
N_POINTS = 68


def _c(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def translate_landmarks(points, left, top) -> Column:
    """Source frame to box frame."""
    left, top = _c(left), _c(top)
    return F.transform(_c(points), lambda p: F.array(p[0] - left, p[1] - top))


def scale_landmarks(points, width, height) -> Column:
    """Box frame to unit frame; a zero size gives null coordinates."""
    width, height = _c(width).cast("double"), _c(height).cast("double")
    return F.transform(
        _c(points), lambda p: F.array(F.try_divide(p[0], width), F.try_divide(p[1], height))
    )


def unit_landmarks(points, left, top, width, height) -> Column:
    """Source frame straight to unit frame."""
    return scale_landmarks(translate_landmarks(points, left, top), width, height)


def rotate_landmarks(points, angle_deg) -> Column:
    """Rotate unit-frame points about (0.5, 0.5) by ``angle_deg`` degrees,
    counter-clockwise as seen on an image whose y axis points down.

    With ``a = x - 0.5`` and ``b = y - 0.5``:
    ``x' = a cos t + b sin t + 0.5`` and ``y' = -a sin t + b cos t + 0.5``.
    """
    theta = F.radians(_c(angle_deg).cast("double"))
    cos_m1, sin_t = F.cos(theta) - F.lit(1.0), F.sin(theta)

    # Written as an offset from the point, so a zero angle returns the
    # input exactly: x' = x + a (cos t - 1) + b sin t, y' = y - a sin t + b (cos t - 1).
    def turn(p):
        a = p[0] - F.lit(0.5)
        b = p[1] - F.lit(0.5)
        return F.array(p[0] + a * cos_m1 + b * sin_t, p[1] - a * sin_t + b * cos_m1)

    return F.transform(_c(points), turn)


def center_landmarks(points) -> Column:
    """Unit frame to centred frame."""
    return F.transform(_c(points), lambda p: F.array(p[0] - F.lit(0.5), p[1] - F.lit(0.5)))


def flatten_landmarks(points) -> Column:
    """68 pairs to 136 values interleaved x0, y0, x1, y1, ..."""
    return F.flatten(_c(points))


def unflatten_landmarks(vector) -> Column:
    """136 interleaved values back to 68 ``[x, y]`` pairs."""
    v = _c(vector)
    n = F.floor(F.size(v) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.slice(v, i * 2 + 1, 2))


def to_canvas(points, size: int = CANVAS_SIZE) -> Column:
    """Centred frame to canvas pixels."""
    s = F.lit(float(size))
    return F.transform(
        _c(points), lambda p: F.array((p[0] + F.lit(0.5)) * s, (p[1] + F.lit(0.5)) * s)
    )


def vector_to_canvas(vector, size: int = CANVAS_SIZE) -> Column:
    """Centred 136-value vector to 68 canvas pairs."""
    return to_canvas(unflatten_landmarks(vector), size)
