"""New partner places against placing one by one over all distances."""

import itertools
import random

import pytest

from foodlens.operators.coverage import partner_coverage_gaps, unclear_cubes, without_reach
from foodlens.sources.schemas import CENSUS_BLOCKS, PARTNER_LOCATIONS, ZIP_INDICATORS
from tests.test_distances import is_place, km


def one_by_one(people, sites):
    """``people``: place to number; ``sites``: block id to place. The chosen blocks with their gains."""
    people, found = dict(people), []
    reach = {b: [p for p in people if km(p, place) <= 16] for b, place in sites.items()}
    while people:
        gain, block = max((sum(people.get(p, 0) for p in near), -b) for b, near in reach.items())
        found.append((-block, gain))
        for p in reach[-block]:
            people.pop(p, None)
    return found


def feeds(spark, seed, count):
    """Invented ZIPs (the first two are the riskiest), blocks around a few towns, and two partners."""
    rng = random.Random(seed)
    zips = [(f"{z:05}", "A", 0.0, 0.0, 90.0 if z < 2 else 5.0, 5.0, 3.0, 20.0, 1, 1) for z in range(8)]
    towns = [(40.0, -100.0), (40.2, -100.1), (40.5, -99.0), (89.99, 10.0), (0.0, 179.95)]
    blocks = []
    for b in range(count):
        lat, lon = rng.choice(towns)
        place = (round(lat + rng.gauss(0, 0.1), 2), round(lon + rng.gauss(0, 0.1), 2))
        blocks.append((b, rng.choice(("00000", "00001", "00005", None)), *rng.choice([place] * 20 + [(None, 1.0)]), rng.choice((0, 5, 5, 10, 40, -3, None))))
    partners = [(1, 40.0, -100.0), (2, None, 3.0)]
    people, sites = {}, {}
    for b, code, lat, lon, number in blocks:
        if is_place((lat, lon)):
            sites[b] = lat, lon
            if code in ("00000", "00001") and (number or 0) > 0 and km((lat, lon), (40.0, -100.0)) > 16:
                people[lat, lon] = people.get((lat, lon), 0) + number
    frames = (spark.createDataFrame(zips * 2, ZIP_INDICATORS), spark.createDataFrame(partners, PARTNER_LOCATIONS),
              spark.createDataFrame(blocks, CENSUS_BLOCKS))
    return frames, people, sites


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_placing_one_by_one(spark, seed):
    frames, people, sites = feeds(spark, seed, 160)
    got = partner_coverage_gaps(*frames).collect()
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    assert [(r["block_id"], r["people_gained"]) for r in got] == one_by_one(people, sites)
    left = sum(people.values()) - sum(r["people_gained"] for r in got)
    assert left == 0 == got[-1]["people_left"]
    # The first two reach at least 1 - 1/e of what any two could.
    best = max(sum(n for p, n in people.items() if min(km(p, sites[a]), km(p, sites[b])) <= 16) for a, b in itertools.combinations(sites, 2))
    assert got[0]["people_gained"] + got[1]["people_gained"] >= 0.63 * best


def test_nobody_left_out(spark):
    frames, _, _ = feeds(spark, 3, 30)
    assert partner_coverage_gaps(*frames[:2], frames[2].limit(0)).collect() == []


def test_crowds_are_compared_as_a_whole(spark):
    """Two crowds whose members lie 15 to 17 km apart, and one at the partners' own place."""
    rng = random.Random(5)
    people = [(round(40 + rng.random() * 0.01, 4), round(-100 + rng.random() * 0.01, 4)) for _ in range(600)]
    people += [(round(40.149 + rng.random() * 0.01, 4), round(-100 + rng.random() * 0.01, 4)) for _ in range(600)]
    partners = [(round(40.149 + rng.random() * 0.01, 4), round(-100 + rng.random() * 0.01, 4)) for _ in range(600)]
    here, there = (spark.createDataFrame(sorted(set(p)), "latitude double, longitude double") for p in (people, partners))
    _, _, unclear, _ = unclear_cubes(here, there, 16.0)
    assert sum(r["tests"] for r in unclear.collect()) <= here.count() + there.count()
    want = {p for p in people if all(km(p, q) > 16 for q in partners)}
    assert 0 < len(want) < 600
    assert {tuple(r) for r in without_reach(here, there, 16.0).collect()} == want
