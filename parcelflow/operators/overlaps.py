"""Zones that overlap: ground an extraction would ask for and stage twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.operators.geometry import zone_rings

LEAST_AREA = 1e-9


def ring_edges(ring) -> np.ndarray:
    """Edges (x1, y1, x2, y2) of a closed ring from left to right, without vertical ones."""
    points = np.array([list(p) for p in ring], dtype=float)
    edges = np.hstack([points, np.roll(points, -1, axis=0)])
    edges = np.where((edges[:, 0] > edges[:, 2])[:, None], edges[:, [2, 3, 0, 1]], edges)
    return edges[edges[:, 0] < edges[:, 2]]


def height_at(edges: np.ndarray, x) -> np.ndarray:
    x1, y1, x2, y2 = edges.T
    return y1 + (y2 - y1) * ((x - x1) / (x2 - x1))


def crossings(edges: np.ndarray) -> np.ndarray:
    """The x of all points where two edges cross."""
    found = []
    for i in range(len(edges) - 1):
        one, rest = edges[i:i + 1], edges[i + 1:]
        left, right = np.maximum(one[0, 0], rest[:, 0]), np.minimum(one[0, 2], rest[:, 2])
        near = left < right
        rest, left, right = rest[near], left[near], right[near]
        before = height_at(one, left) - height_at(rest, left)
        after = height_at(one, right) - height_at(rest, right)
        cross = before * after < 0
        before, after = before[cross], after[cross]
        found.append(left[cross] + (right - left)[cross] * before / (before - after))
    return np.concatenate(found) if found else np.empty(0)


def shared_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area inside both rings, each given by its edges; inside means an odd number of crossings.

    Between neighbouring corners and crossings the shared height changes
    evenly with x, so the height in the middle times the width is exact.
    """
    if not len(a) or not len(b):
        return 0.0
    low, high = max(a[:, 0].min(), b[:, 0].min()), min(a[:, 2].max(), b[:, 2].max())
    edges = np.vstack([a, b])
    of_a = np.arange(len(edges)) < len(a)
    near = (edges[:, 0] < high) & (edges[:, 2] > low)
    edges, of_a = edges[near], of_a[near]
    xs = np.concatenate([edges[:, 0], edges[:, 2], crossings(edges), [low, high]])
    xs = np.unique(xs[(xs >= low) & (xs <= high)])
    total = 0.0
    for left, right in zip(xs[:-1], xs[1:]):
        middle = (left + right) / 2
        met = (edges[:, 0] < middle) & (edges[:, 2] > middle)
        heights = height_at(edges[met], middle)
        order = np.argsort(heights)
        from_a = of_a[met][order]
        inside = (np.cumsum(from_a) % 2 == 1) & (np.cumsum(~from_a) % 2 == 1)
        total += (right - left) * float(np.diff(heights[order]) @ inside[:-1])
    return total


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        rows = []
        for p in pairs.itertuples():
            a, b = ring_edges(p.ring_a), ring_edges(p.ring_b)
            overlap = shared_area(a, b)
            if overlap > LEAST_AREA:
                rows.append((p.zone_a, p.zone_b, overlap, overlap / shared_area(a, a), overlap / shared_area(b, b)))
        yield pd.DataFrame(rows, columns=["zone_a", "zone_b", "overlap", "share_a", "share_b"])


def zone_overlaps(zone_files: DataFrame) -> DataFrame:
    """Pairs of zones that share ground: the area shared and its share of each zone.

    Zones meet in the cells of a grid. A zone's own grid has cells as large as
    its bounding box, so it lies in four of them at most; it is also placed in
    the coarser grids, where it meets the larger zones. A pair counts only in
    the cell holding the lower left corner of what the two boxes share.
    """
    rings = zone_rings(zone_files).where("dims_ok AND n_points > 2").select("zone_id", "ring")
    box = G.let(F.col("ring"), lambda r: F.struct(
        *[c.alias(n) for c, n in zip(G.bbox(r), ("min_x", "max_x", "min_y", "max_y"))]))
    zones = rings.select("zone_id", "ring", box.alias("b")).select("zone_id", "ring", "b.*")
    side = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    # Saved, so that the polygons are read once for the coarsest grid and both sides of the join.
    zones = zones.where(side > 0).withColumn("level", F.ceil(F.log2(side)).cast("int")).checkpoint()
    coarsest = zones.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]

    def cell(value, level):
        return F.floor(value / F.pow(F.lit(2.0), level))

    def placed(levels, mark: str) -> DataFrame:
        rows = zones.drop("ring").withColumn("grid", levels)
        for axis in ("x", "y"):
            rows = rows.withColumn(f"cell_{axis}", F.explode(F.sequence(
                cell(F.col(f"min_{axis}"), F.col("grid")), cell(F.col(f"max_{axis}"), F.col("grid")))))
        return rows.select("grid", "cell_x", "cell_y", *[F.col(c).alias(f"{c}_{mark}") for c in (
            "zone_id", "level", "min_x", "max_x", "min_y", "max_y")])

    small = placed(F.explode(F.sequence("level", F.greatest("level", F.lit(coarsest)))), "s")
    large = placed(F.col("level"), "l")
    left, low = F.greatest("min_x_s", "min_x_l"), F.greatest("min_y_s", "min_y_l")
    pairs = (small.join(large, ["grid", "cell_x", "cell_y"])
             .where((F.col("level_s") < F.col("level_l"))
                    | ((F.col("level_s") == F.col("level_l")) & (F.col("zone_id_s") < F.col("zone_id_l"))))
             .where((left < F.least("max_x_s", "max_x_l")) & (low < F.least("max_y_s", "max_y_l")))
             .where((F.col("cell_x") == cell(left, F.col("grid"))) & (F.col("cell_y") == cell(low, F.col("grid"))))
             .select(F.least("zone_id_s", "zone_id_l").alias("zone_a"),
                     F.greatest("zone_id_s", "zone_id_l").alias("zone_b")))
    shapes = zones.select("zone_id", "ring")
    return (pairs.join(shapes.toDF("zone_a", "ring_a"), "zone_a").join(shapes.toDF("zone_b", "ring_b"), "zone_b")
            .mapInPandas(_measure, "zone_a string, zone_b string, overlap double, share_a double, share_b double"))
