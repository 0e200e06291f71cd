import json

import numpy as np
import pytest
from parcelflow.operators import overlaps


def box(x, y, w, h):
    return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]


def files(spark, rings):
    features = [{"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [r]}} for r in rings]
    return spark.createDataFrame([("f", json.dumps({"features": features}))], "file_name string, content string")


def test_pairs_with_known_areas(spark):
    rings = [box(0, 0, 4, 4), box(2, 2, 4, 4), box(4, 0, 1, 1), box(-100, -100, 1000, 1000),
             box(0, 0, 4, 4)[::-1][1:], [[0, 10], [4, 14], [4, 10], [0, 14]], box(0, 10, 2, 4), [[7, 7], [8, 8]]]
    got = {(r.zone_a[-1], r.zone_b[-1]): (r.overlap, r.share_a, r.share_b)
           for r in overlaps.zone_overlaps(files(spark, rings)).collect()}
    want = {("0", "1"): (4, .25, .25), ("0", "4"): (16, 1, 1), ("1", "4"): (4, .25, .25), ("1", "2"): None,
            ("5", "6"): (4, .5, .5), ("0", "3"): (16, 1, 16e-6), ("1", "3"): (16, 1, 16e-6), ("2", "3"): (1, 1, 1e-6),
            ("3", "4"): (16, 16e-6, 1), ("3", "5"): (8, 8e-6, 1), ("3", "6"): (8, 8e-6, 1)}
    want = {k: v for k, v in want.items() if v}
    assert set(got) == set(want)
    for pair, values in want.items():
        assert got[pair] == pytest.approx(values)


def test_area_matches_random_points():
    rng = np.random.default_rng(2)

    def inside(ring, points):
        odd = np.zeros(len(points), bool)
        for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, -1, axis=0)):
            cuts = (y1 > points[:, 1]) != (y2 > points[:, 1])
            with np.errstate(divide="ignore", invalid="ignore"):
                odd ^= cuts & (points[:, 0] < x1 + (points[:, 1] - y1) * (x2 - x1) / (y2 - y1))
        return odd

    points = rng.random((200_000, 2))
    for _ in range(5):
        a, b = rng.random((7, 2)), rng.random((9, 2))
        area = overlaps.shared_area(overlaps.ring_edges(a), overlaps.ring_edges(b))
        assert area == pytest.approx((inside(a, points) & inside(b, points)).mean(), abs=0.006)
