"""Small NumPy kernels for 8-bit gray rasters.

These are per-image helpers called inside Arrow-batched Spark stages
(``mapInArrow`` / pandas UDFs in ``lmkit.operators.images``); Spark partitions
and shuffles the images, the kernels only do the pixel arithmetic of one row.
Images are 2-D ``uint8`` arrays indexed ``[row, col]``.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

#: Lines rotated at once, so that intermediate values stay in a core's cache.
ROTATED_LINES = 32


def gray_pixels(content: bytes, offset: int, width: int, height: int, channels: int) -> np.ndarray:
    """Gray raster of a readable P5/P6 image. P6 colours are converted with
    ``floor((299 R + 587 G + 114 B + 500) / 1000)``."""
    n = width * height * channels
    raw = np.frombuffer(content, dtype=np.uint8, count=n, offset=offset)
    if channels == 1:
        return raw.reshape(height, width)
    rgb = raw.reshape(height, width, 3).astype(np.int64)
    gray = (299 * rgb[..., 0] + 587 * rgb[..., 1] + 114 * rgb[..., 2] + 500) // 1000
    return gray.astype(np.uint8)


def color_planes(content: bytes, offset: int, width: int, height: int, channels: int) -> list[np.ndarray]:
    """Red, green and blue raster of a readable P5/P6 image; a gray one gives
    the same raster three times."""
    raw = np.frombuffer(content, dtype=np.uint8, count=width * height * channels, offset=offset).reshape(height, width, channels)
    return [raw[..., min(i, channels - 1)] for i in range(3)]


def checksums(img: np.ndarray) -> tuple[int, int]:
    """Sum of pixels, and sum of (row-major index + 1) * pixel."""
    flat = img.reshape(-1).astype(np.int64)
    weights = np.arange(1, flat.size + 1, dtype=np.int64)
    return int(flat.sum()), int((flat * weights).sum())


def crop(img: np.ndarray, left: int, top: int, width: int, height: int) -> np.ndarray:
    """Cut ``height x width`` pixels starting at (top, left); area outside
    the image is black (0)."""
    out = np.zeros((height, width), dtype=np.uint8)
    ih, iw = img.shape
    r0, r1 = max(top, 0), min(top + height, ih)
    c0, c1 = max(left, 0), min(left + width, iw)
    if r0 < r1 and c0 < c1:
        out[r0 - top : r1 - top, c0 - left : c1 - left] = img[r0:r1, c0:c1]
    return out


def grid_features(img: np.ndarray, cells: int = 4) -> list:
    """Mean normalised value ``(p / 255 - 0.5) / 0.5`` per cell of a
    ``cells x cells`` grid, cells row-major. Pixel (r, q) of an h x w image
    belongs to cell ``cells * floor(cells r / h) + floor(cells q / w)``.
    An empty cell gives None."""
    h, w = img.shape
    row_cell = (np.arange(h) * cells) // h if h else np.zeros(0, dtype=np.int64)
    col_cell = (np.arange(w) * cells) // w if w else np.zeros(0, dtype=np.int64)
    cell = (row_cell[:, None] * cells + col_cell[None, :]).reshape(-1)
    vals = img.reshape(-1).astype(np.float64)
    sums = np.bincount(cell, weights=vals, minlength=cells * cells)
    counts = np.bincount(cell, minlength=cells * cells)
    out = []
    for s, n in zip(sums, counts):
        out.append(None if n == 0 else float(s / n / 127.5 - 1.0))
    return out


@lru_cache(maxsize=128)
def _resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """Row-stochastic ``out x in`` matrix of a triangle (bilinear) filter,
    widened by the scale factor when shrinking (antialiasing)."""
    scale = in_size / out_size
    support = max(scale, 1.0)
    centers = (np.arange(out_size) + 0.5) * scale
    src = np.arange(in_size) + 0.5
    dist = np.abs(src[None, :] - centers[:, None]) / support
    weights = np.clip(1.0 - dist, 0.0, None)
    total = weights.sum(axis=1, keepdims=True)
    nearest = np.clip(np.floor(centers).astype(np.int64), 0, in_size - 1)
    empty = total[:, 0] == 0
    weights[empty, nearest[empty]] = 1.0
    total[empty] = 1.0
    return weights / total


def resize(img: np.ndarray, out_h: int = 224, out_w: int = 224) -> np.ndarray:
    """Stretch to ``out_h x out_w`` ignoring aspect ratio, bilinear with
    antialiasing when shrinking, rounded half up."""
    wy = _resize_weights(img.shape[0], out_h)
    wx = _resize_weights(img.shape[1], out_w)
    out = wy @ img.astype(np.float64) @ wx.T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def jitter(img: np.ndarray, brightness: float, contrast: float, brightness_first: bool) -> np.ndarray:
    """Brightness ``p * b`` and contrast ``mean + c (p - mean)``, applied in
    the given order, each clipped to 0..255; the result is rounded half up."""
    x = img.astype(np.float64)

    def apply_brightness():
        np.multiply(x, brightness, out=x)
        np.clip(x, 0.0, 255.0, out=x)

    def apply_contrast():
        mean = x.mean() if x.size else 0.0
        np.subtract(x, mean, out=x)
        np.multiply(x, contrast, out=x)
        np.add(x, mean, out=x)
        np.clip(x, 0.0, 255.0, out=x)

    for apply in (apply_brightness, apply_contrast) if brightness_first else (apply_contrast, apply_brightness):
        apply()
    return (x + 0.5).astype(np.uint8)


def rotate(img: np.ndarray, angle_deg: float) -> np.ndarray:
    """Rotate counter-clockwise (y axis down) about (w // 2, h // 2), same
    size, bilinear sampling, black outside the source."""
    if angle_deg == 0:
        return img.copy()
    h, w = img.shape
    t = math.radians(angle_deg)
    cos_t, sin_t = math.cos(t), math.sin(t)
    cy, cx = h // 2, w // 2
    a2 = (np.arange(w, dtype=np.float64) - cx)[None, :]
    # A black border of two pixels: places clipped into it read 0, and so do their neighbours.
    padded = np.zeros((h + 4, w + 4), dtype=np.float64)
    padded[2:-2, 2:-2] = img
    flat, line = padded.reshape(-1), w + 4
    out = np.empty((h, w), dtype=np.uint8)
    for top in range(0, h, ROTATED_LINES):
        b2 = (np.arange(top, min(top + ROTATED_LINES, h), dtype=np.float64) - cy)[:, None]
        # Inverse of x' = a cos + b sin, y' = -a sin + b cos.
        sx = a2 * cos_t - b2 * sin_t + cx
        sy = a2 * sin_t + b2 * cos_t + cy
        x0, y0 = np.floor(sx), np.floor(sy)
        fx, fy = sx - x0, sy - y0
        gx, gy = 1.0 - fx, 1.0 - fy
        at = ((np.clip(y0, -2, h) + 2) * line + (np.clip(x0, -2, w) + 2)).astype(np.int64)
        value = flat.take(at) * gx * gy
        value += flat[1:].take(at) * fx * gy
        value += flat[line:].take(at) * gx * fy
        value += flat[line + 1 :].take(at) * fx * fy
        out[top : top + ROTATED_LINES] = value + 0.5
    return out
