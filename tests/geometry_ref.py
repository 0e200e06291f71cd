"""Plain-Python polygon clipping and areas, written from the geometry rules."""

from __future__ import annotations

import json


def decode_ring(geometry_text):
    g = json.loads(geometry_text)
    if g.get("type") != "Polygon":
        return None
    rings = []
    for r in g.get("coordinates") or [] if isinstance(g.get("coordinates"), list) else []:
        if not isinstance(r, list):
            continue
        pts = []
        for p in r:
            if not isinstance(p, list):
                continue
            pts.append([float(x) for x in p if isinstance(x, (int, float)) and not isinstance(x, bool)])
        rings.append(pts)
    return rings[0] if rings else None


def bbox(ring):
    xs = [p[0] for p in ring]
    ys = [p[1] for p in ring]
    return min(xs), max(xs), min(ys), max(ys)


def clip(ring, axis, cut, low):
    k = 0 if axis == "x" else 1

    def inside(p):
        return p[k] <= cut if low else p[k] >= cut

    def cross(s, p):
        if axis == "x":
            t = (cut - s[0]) / (p[0] - s[0])
            return [cut, s[1] + t * (p[1] - s[1])]
        t = (cut - s[1]) / (p[1] - s[1])
        return [s[0] + t * (p[0] - s[0]), cut]

    out = []
    for i, p in enumerate(ring):
        s = ring[i - 1]
        if inside(s) != inside(p):
            out.append(cross(s, p))
        if inside(p):
            out.append(list(p))
    if out and out[0] != out[-1]:
        out.append(out[0])
    return out


def bisect(ring):
    if not ring or any(len(p) != 2 for p in ring):
        return None
    min_x, max_x, min_y, max_y = bbox(ring)
    if max_x - min_x > max_y - min_y:
        axis, cut = "x", (min_x + max_x) / 2
    else:
        axis, cut = "y", (min_y + max_y) / 2
    lo, hi = clip(ring, axis, cut, True), clip(ring, axis, cut, False)
    if len(lo) < 4 or len(hi) < 4:
        return None
    return axis, cut, lo, hi


def signed_area(ring):
    n = len(ring)
    return sum(ring[i][0] * ring[(i + 1) % n][1] - ring[(i + 1) % n][0] * ring[i][1]
               for i in range(n)) / 2
