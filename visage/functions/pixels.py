"""Pixel rules as Spark column expressions, for small images kept in the JVM.

The same rules run as NumPy inside Arrow-batched tasks in :mod:`visage.operators.images`
(the form for full-size photos); both give the same values. An image here is its
``height``, ``width`` and ``channels`` columns plus ``pixels``: the bytes as unsigned
values, row-major with channels interleaved (BGR or BGRA, or one gray value).

* gray = ``(299 R + 587 G + 114 B + 500) div 1000``; alpha is ignored; one channel is kept;
* crop = rows ``[y, y + h)`` and columns ``[x, x + w)``, clipped at the image edge;
* resize samples the source at ``(i + 0.5) * (src / dst) - 0.5``, clamped, blending the
  four neighbours bilinearly and rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once per row.

    A column captured inside an array lambda is evaluated again for every element; an
    image-sized value is therefore bound first, as the single element of an array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def unsigned_bytes(data) -> Column:
    """A binary column as ``array<int>`` of its bytes, 0 to 255."""
    pairs = F.regexp_extract_all(F.hex(_col(data)), F.lit("(..)"), 1)
    return F.transform(pairs, lambda byte: F.conv(byte, 16, 10).cast("int"))


def crop_pixels(pixels, height, width, channels, x, y, w, h) -> Column:
    """The pixels of rows ``[y, min(y + h, height))`` and columns ``[x, min(x + w, width))``;
    an empty array when the box lies outside the image."""
    height, width, channels = _col(height), _col(width), _col(channels)
    x, y, w, h = _col(x), _col(y), _col(w), _col(h)
    bottom = F.least(y + h, height)
    right = F.least(x + w, width)

    def cut(px):
        rows = F.transform(
            F.sequence(y, bottom - 1),
            lambda r: F.slice(px, (r * width + x) * channels + 1, (right - x) * channels),
        )
        return F.when((bottom > y) & (right > x), F.flatten(rows)).otherwise(F.array().cast("array<int>"))

    return _let(_col(pixels), cut)


def crop_size(height, width, x, y, w, h):
    """``(rows, columns)`` of the crop, 0 when empty."""
    rows = F.greatest(F.least(_col(y) + _col(h), _col(height)) - _col(y), F.lit(0))
    cols = F.greatest(F.least(_col(x) + _col(w), _col(width)) - _col(x), F.lit(0))
    return rows, cols


def gray_pixels(pixels, channels) -> Column:
    """One gray value per pixel from B, G, R bytes (alpha ignored); one channel as is."""
    channels = _col(channels)

    def convert(px):
        count = (F.size(px) / channels).cast("int")

        def weigh(i):
            base = i * channels
            blue = F.element_at(px, base + 1)
            green = F.element_at(px, base + 2)
            red = F.element_at(px, base + 3)
            # whole numbers below 2**53, so the division and floor are exact
            return F.floor((red * 299 + green * 587 + blue * 114 + 500) / 1000).cast("int")

        weighted = F.transform(F.sequence(F.lit(0), count - 1), weigh)
        return F.when(channels == 1, px).when(count > 0, weighted).otherwise(F.array().cast("array<int>"))

    return _let(_col(pixels), convert)


def _axis(i, src, dst: int):
    """Sample position along one axis: ``(lo, hi, fraction)`` for output index ``i``."""
    pos = (i + F.lit(0.5)) * (src.cast("double") / F.lit(float(dst))) - F.lit(0.5)
    pos = F.least(F.greatest(pos, F.lit(0.0)), (src - 1).cast("double"))
    lo = F.floor(pos).cast("int")
    return lo, F.least(lo + 1, src - 1), pos - lo


def resize_gray(gray, height, width, out_h: int = 30, out_w: int = 30) -> Column:
    """A gray image resampled to ``out_h x out_w`` (bilinear, no antialiasing, rounded
    half up), ignoring the aspect ratio; null for an empty image."""
    height, width = _col(height), _col(width)

    def sample(g):
        def cell(k):
            r0, r1, fr = _axis(F.floor(k / out_w).cast("int"), height, out_h)
            c0, c1, fc = _axis(k % out_w, width, out_w)
            at = lambda r, c: F.element_at(g, r * width + c + 1).cast("double")
            top = at(r0, c0) * (F.lit(1.0) - fc) + at(r0, c1) * fc
            bottom = at(r1, c0) * (F.lit(1.0) - fc) + at(r1, c1) * fc
            blended = top * (F.lit(1.0) - fr) + bottom * fr
            return F.floor(blended + F.lit(0.5)).cast("int")

        return F.transform(F.sequence(F.lit(0), F.lit(out_h * out_w - 1)), cell)

    return F.when((height > 0) & (width > 0), _let(_col(gray), sample))


def flatten_pixels(pixels) -> Column:
    """The row-major pixel values as ``array<double>``, a sample vector."""
    return _col(pixels).cast("array<double>")


def face_pixels(pixels, height, width, channels, x, y, w, h, side: int = 30) -> Column:
    """One box's face: crop, gray, resize to ``side x side`` and flatten, in that order;
    null for an empty crop."""
    rows, cols = crop_size(height, width, x, y, w, h)
    region = crop_pixels(pixels, height, width, channels, x, y, w, h)
    return flatten_pixels(resize_gray(gray_pixels(region, channels), rows, cols, side, side))
