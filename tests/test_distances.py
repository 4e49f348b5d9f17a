"""Partners near ZIPs against all distances, at the poles and the date line too."""

import math
import random

import pytest

from foodlens.operators.distances import nearest_partners, zip_partner_access
from foodlens.sources.schemas import PARTNER_LOCATIONS, PARTNER_ORGS, ZIP_INDICATORS


def km(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, v)) for v in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, h))), 3)


def is_place(v):
    return None not in v and abs(v[0]) <= 90 and abs(v[1]) <= 180


def feeds(spark, zips, partners):
    zip_rows = [(code, "A", *place, 10.0, 5.0, 3.0, 20.0, 1, 1) for code, place in zips.items()]
    orgs = [(i, f"p{i}", "B", None, 1, 10 * i if i % 5 else None, 1, 0.5, 2000, 1, None) for i in partners]
    return (spark.createDataFrame(zip_rows * 2, ZIP_INDICATORS), spark.createDataFrame(orgs, PARTNER_ORGS),
            spark.createDataFrame([(i, *place) for i, place in partners.items()], PARTNER_LOCATIONS))


@pytest.mark.parametrize("count", [2, 150])
def test_equals_all_distances(spark, count):
    rng = random.Random(count)
    ends = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -179.99), (40.0, -100.0), (95.0, 0.0), (None, 1.0), (-40.0, 80.0)]
    zips = {f"{i:05}": place for i, place in enumerate(ends)}
    spots = [(40 + rng.gauss(0, 0.2), -100 + rng.gauss(0, 0.2)) for _ in range(count)] + [(40.0, -100.0)] * 5
    spots += [(89.9, 170.0), (0.0, 179.95), (0.0, -179.9), (None, 0.0), (0.0, 200.0)]
    partners = dict(enumerate(spots[:count] if count < 3 else spots, start=1))
    inputs = feeds(spark, zips, partners)
    located = {i: v for i, v in partners.items() if is_place(v)}
    want = {(code, n): (i, d) for code, place in zips.items() if is_place(place)
            for n, (d, i) in enumerate(sorted((km(place, v), i) for i, v in located.items())[:3], start=1)}
    got = {(r.zip_code, r.position): (r.partner_id, r.distance_km) for r in nearest_partners(*inputs).collect()}
    assert got.keys() == want.keys()
    for key, (partner, distance) in want.items():
        assert got[key] == (partner, pytest.approx(distance, abs=1.1e-3))

    for r in zip_partner_access(*inputs).collect():
        place = zips[r.zip_code]
        near = [i for i, v in located.items() if km(place, v) <= 16] if is_place(place) else None
        assert r.partners_in_reach == (None if near is None else len(near))
        assert r.meals_in_reach == (None if near is None else sum(10 * i for i in near if i % 5))
