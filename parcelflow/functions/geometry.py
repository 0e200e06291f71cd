"""Planar polygon geometry as Spark array expressions (no UDF, no projection).

A ring is ``array<array<double>>``: points of ordinates in raw coordinate
units. Zones are cut in two at the middle of the longer side of their
bounding box by one pass of Sutherland and Hodgman's polygon clipping
("Reentrant Polygon Clipping", CACM 17(1), 1974) against an axis-parallel
line. Everything is built from higher-order array functions, so a whole
table of polygons is clipped inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions import json as J

RING = "array<array<double>>"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    The optimizer inlines a projected expression into every place that uses
    it; inside array lambdas that turns one decode of a 3,000-point ring into
    one decode per point. Binding the value as a lambda variable keeps it a
    single evaluation.
    """
    return F.get(F.transform(F.array(value), body), 0)


def decode_rings(coordinates: Column) -> Column:
    """GeoJSON polygon ``coordinates`` (a variant) to rings of numeric points.

    Rings and points that are not arrays are skipped, and so are ordinates
    that are not JSON numbers (the rest of the point stays).
    """
    rings = F.filter(J.as_array(coordinates), lambda r: J.as_array(r).isNotNull())
    return F.transform(rings, lambda r: F.transform(
        F.filter(J.as_array(r), lambda p: J.as_array(p).isNotNull()),
        lambda p: F.transform(F.filter(J.as_array(p), lambda x: J.is_number(x)),
                              lambda x: J.as_number(x))))


def ordinate(p: Column, i: int) -> Column:
    return F.get(p, i)


def all_2d(ring: Column) -> Column:
    return F.forall(ring, lambda p: F.size(p) == 2)


def all_at_least_2d(ring: Column) -> Column:
    return F.forall(ring, lambda p: F.size(p) >= 2)


def bbox(ring: Column) -> tuple[Column, Column, Column, Column]:
    """True (min_x, max_x, min_y, max_y) over all points, closed or not.

    Callers inside lambdas should pass a bound ring (see ``let``).
    """
    xs = F.transform(ring, lambda p: ordinate(p, 0))
    ys = F.transform(ring, lambda p: ordinate(p, 1))
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def is_closed(ring: Column) -> Column:
    return F.coalesce((F.size(ring) > 0) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1)),
                      F.lit(False))


def clip(ring: Column, axis: Column, cut: Column, low: Column) -> Column:
    """See ``_clip``; the ring and cut are evaluated once."""
    return let(F.struct(ring.alias("r"), cut.alias("c")),
               lambda b: _clip(b["r"], axis, b["c"], low))


def _clip(ring: Column, axis: Column, cut: Column, low: Column) -> Column:
    """One clipping pass against the line ``axis = cut``, keeping the low or high side.

    A point is inside when its ordinate is ``<= cut`` (low) or ``>= cut``
    (high), so points on the line belong to both halves. For each vertex,
    with its predecessor (the first vertex follows the last), the crossing is
    emitted when exactly one of the two is inside, then the vertex if it is
    inside. The result is closed by repeating its first point when needed.
    """
    n = F.size(ring)
    k = F.when(axis == "x", F.lit(0)).otherwise(F.lit(1))

    def inside(p: Column) -> Column:
        v = F.get(p, k)
        return F.when(low, v <= cut).otherwise(v >= cut)

    def crossing(s: Column, p: Column) -> Column:
        sx, sy, px, py = ordinate(s, 0), ordinate(s, 1), ordinate(p, 0), ordinate(p, 1)
        tx = (cut - sx) / (px - sx)
        ty = (cut - sy) / (py - sy)
        return F.when(axis == "x", F.array(cut, sy + tx * (py - sy))).otherwise(
            F.array(sx + ty * (px - sx), cut))

    def step(p: Column, i: Column) -> Column:
        s = F.get(ring, F.when(i == 0, n - 1).otherwise(i - 1))
        cross = F.when(inside(s) != inside(p), F.array(crossing(s, p))).otherwise(
            F.array().cast(RING))
        keep = F.when(inside(p), F.array(p)).otherwise(F.array().cast(RING))
        return F.concat(cross, keep)

    def close(out: Column) -> Column:
        first, last = F.get(out, 0), F.get(out, F.size(out) - 1)
        return F.when((F.size(out) > 0) & (first != last), F.array_append(out, first)).otherwise(out)

    return let(F.flatten(F.transform(ring, step)), close)


def split_axis(ring: Column) -> tuple[Column, Column]:
    """Axis and cut of a bisection: x when the bbox is wider than high, else y."""
    min_x, max_x, min_y, max_y = bbox(ring)
    wide = (max_x - min_x) > (max_y - min_y)
    axis = F.when(wide, F.lit("x")).otherwise(F.lit("y"))
    cut = F.when(wide, (min_x + max_x) / 2).otherwise((min_y + max_y) / 2)
    return axis, cut


def valid_half(ring: Column) -> Column:
    return F.size(ring) >= 4


def bisect_halves(ring: Column) -> Column:
    """Both halves of a ring as ``array(low, high)``, NULL when the bisection fails.

    A bisection fails when the ring is empty or NULL, a point is not exactly
    2-D, or either half has fewer than four points.
    """
    def halves(r: Column) -> Column:
        def with_cut(b: Column) -> Column:
            lo = _clip(r, b["axis"], b["cut"], F.lit(True))
            hi = _clip(r, b["axis"], b["cut"], F.lit(False))
            return let(F.array(lo, hi), lambda h: F.when(
                valid_half(F.get(h, 0)) & valid_half(F.get(h, 1)), h))

        axis, cut = split_axis(r)
        ok = r.isNotNull() & (F.size(r) > 0) & all_2d(r)
        return F.when(ok, let(F.struct(axis.alias("axis"), cut.alias("cut")), with_cut))

    return let(ring, halves)


def bisect_step(ring: Column, bit: Column) -> Column:
    """The ``bit`` ('0' low, '1' high) half of a ring, NULL when the bisection fails."""
    return let(bisect_halves(ring), lambda h: F.get(h, F.when(bit == "0", 0).otherwise(1)))


def ring_at_path(ring: Column, tile_path: Column) -> Column:
    """The ring of a tile: the zone ring bisected once per character of its path.

    Folding over the path keeps each tile independent: no join between
    levels and no loop on the driver. A failure stays NULL for the rest of
    the path.
    """
    bits = F.when(tile_path == "", F.array().cast("array<string>")).otherwise(
        F.split(tile_path, ""))
    return F.aggregate(bits, ring, lambda acc, b: F.when(acc.isNotNull(), bisect_step(acc, b)))


def signed_area(ring: Column) -> Column:
    """Shoelace area treating the ring as closed; positive when counter-clockwise."""
    return let(ring, _signed_area)


def _signed_area(ring: Column) -> Column:
    n = F.size(ring)

    def term(p: Column, i: Column) -> Column:
        q = F.get(ring, F.when(i == n - 1, 0).otherwise(i + 1))
        return ordinate(p, 0) * ordinate(q, 1) - ordinate(q, 0) * ordinate(p, 1)

    terms = F.transform(ring, term)
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def perimeter(ring: Column) -> Column:
    return let(ring, _perimeter)


def _perimeter(ring: Column) -> Column:
    n = F.size(ring)

    def edge(p: Column, i: Column) -> Column:
        q = F.get(ring, F.when(i == n - 1, 0).otherwise(i + 1))
        return F.sqrt(F.pow(ordinate(q, 0) - ordinate(p, 0), 2)
                      + F.pow(ordinate(q, 1) - ordinate(p, 1), 2))

    return F.aggregate(F.transform(ring, edge), F.lit(0.0), lambda acc, t: acc + t)
