"""Where new partners would reach the most people of high-risk ZIPs that no partner reaches."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodlens.functions.ranking import running_total
from foodlens.operators.distances import EARTH_RADIUS_KM, cube, distance_km, is_located, with_cubes_around
from foodlens.operators.zips import zip_risk
from foodlens.session import checkpoint_root

_PLACE = ["latitude", "longitude"]
_THERE = {"latitude": "to_latitude", "longitude": "to_longitude"}
_TO = {axis: f"to_{axis}" for axis in "xyz"}
# How often a cube can be halved; of 16 km, some 16 m are left.
_SPLITS = 10


def unclear_cubes(places: DataFrame, partners: DataFrame, reach_km: float) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """What comparing whole cubes leaves open of which ``places`` have a partner within ``reach_km``.

    If even the farthest corners of two cubes are in reach, all places of the
    one are reached; if the nearest are not, the two are done with. Only pairs
    between are split into smaller cubes, until they hold no more pairs of
    places than there are places. So crowded places cost no more than sparse
    ones.

    Returns the places not reached so far and the partners that may still
    reach some, both with ``x, y, z`` of their smallest cube (``to_`` for
    partners); the pairs of cubes to measure, with the number of ``tests``
    in each; and how many doublings larger than the smallest these cubes are.
    """
    size = reach_km + 0.001
    # Distances are rounded to the metre, so a metre either way is left to measuring.
    surely, maybe = (2 * EARTH_RADIUS_KM * math.sin(min((reach_km + metre) / 2 / EARTH_RADIUS_KM, math.pi / 2)) for metre in (-0.001, 0.001))
    smallest = cube(F.lit(size / 2 ** _SPLITS))
    left = places.select("*", *smallest).checkpoint()
    there = partners.select(*_PLACE).distinct().select("*", *smallest).withColumnsRenamed(_THERE | _TO).checkpoint()
    enough = left.count() + there.count()
    unclear = None
    for up in range(_SPLITS, -1, -1):
        cubes = left.groupBy(*[F.shiftright(a, up).alias(a) for a in _TO]).agg(F.count(F.lit(1)).alias("n"))
        others = there.groupBy(*[F.shiftright(a, up).alias(a) for a in _TO.values()]).agg(F.count(F.lit(1)).alias("to_n"))
        if unclear is None:
            around = with_cubes_around(cubes.select("*", *[F.col(a).alias(f"own_{a}") for a in _TO])).withColumnsRenamed(_TO)
            pairs = around.withColumnsRenamed({f"own_{a}": a for a in _TO}).join(others, list(_TO.values()))
        else:
            halved = _whole(unclear)
            pairs = cubes.join(halved, _inside(_TO, 1)).join(others, _inside(_TO.values(), 1))
        steps = [F.abs(F.col(a) - F.col(b)).cast("double") for a, b in _TO.items()]
        nearest, farthest = (F.sqrt(sum(F.pow(F.greatest(s + by, F.lit(0.0)), 2) for s in steps)) * (size / 2 ** (_SPLITS - up)) for by in (-1, 1))
        pairs = (pairs.where(nearest <= maybe)
                 .select(*_TO, *_TO.values(), (F.col("n") * F.col("to_n")).alias("tests"), (farthest <= surely).alias("sure")).checkpoint())
        reached = pairs.where("sure").select(*_TO).distinct()
        unclear = pairs.drop("sure").join(reached, list(_TO), "left_anti").checkpoint()
        left = left.join(_whole(reached), _inside(_TO, up), "left_anti").checkpoint()
        there = there.join(_whole(unclear.select(*_TO.values()).distinct()), _inside(_TO.values(), up), "left_semi").checkpoint()
        if (unclear.agg(F.sum("tests")).first()[0] or 0) <= enough:
            break
    return left, there, unclear, up


def _whole(cubes: DataFrame) -> DataFrame:
    return cubes.drop("tests").withColumnsRenamed({a: f"whole_{a}" for a in (*_TO, *_TO.values())})


def _inside(axes: Iterable[str], up: int) -> list[Column]:
    """Whether a cube lies in the whole one that is ``up`` doublings larger."""
    return [F.shiftright(a, up) == F.col(f"whole_{a}") for a in axes]


def without_reach(places: DataFrame, partners: DataFrame, reach_km: float) -> DataFrame:
    """The rows of ``places`` that have none of ``partners`` within ``reach_km``."""
    checkpoint_root(places.sparkSession)
    left, there, unclear, up = unclear_cubes(places, partners, reach_km)
    near = distance_km("latitude", "longitude", "to_latitude", "to_longitude") <= reach_km
    reached = (left.join(_whole(unclear), _inside(_TO, up)).join(there, [*_inside(_TO.values(), up), near])
               .select(*_PLACE).distinct())
    return left.drop(*_TO).join(reached, _PLACE, "left_anti")


def unreached_people(zips: DataFrame, locations: DataFrame, blocks: DataFrame, reach_km: float = 16.0) -> DataFrame:
    """``latitude, longitude, people`` of inhabited places in the riskiest quarter of ZIPs without a partner in reach."""
    risky = zip_risk(zips).where("risk_quartile = 1").select("zip_code")
    people = (blocks.where(is_located() & (F.col("population") > 0)).join(risky, "zip_code", "left_semi")
              .groupBy(*_PLACE).agg(F.sum("population").alias("people")))
    return without_reach(people, locations.where(is_located()), reach_km)


def partner_coverage_gaps(zips: DataFrame, locations: DataFrame, blocks: DataFrame, reach_km: float = 16.0) -> DataFrame:
    """New partners, placed at census blocks one by one where each brings the most people within reach.

    Ties go to the smallest block id, and placing ends when nobody is left.
    ``blocks`` has ``block_id, zip_code, latitude, longitude, population``.

    Two places only affect each other if they reach the same people. So each
    round takes every place that is the best choice of all the people it
    reaches, which are those that placing one by one would take too, and the
    order follows from the gains. The number of rounds depends on how far
    choices depend on each other, not on the number of places.
    """
    checkpoint_root(blocks.sparkSession)
    size = F.lit(reach_km + 0.001)
    # Of blocks at one place only the first is ever chosen.
    sites = (blocks.where(is_located()).groupBy(*_PLACE).agg(F.min(F.struct("block_id", "zip_code")).alias("block"))
             .select(*_PLACE, "block.*"))
    people = with_cubes_around(unreached_people(zips, locations, blocks, reach_km).select("*", *cube(size))).withColumnsRenamed(_THERE)
    near = distance_km("latitude", "longitude", "to_latitude", "to_longitude") <= reach_km
    left = (sites.select("block_id", *_PLACE, *cube(size)).join(people, list("xyz")).where(near)
            .select("block_id", *_THERE.values(), "people").checkpoint())
    there = list(_THERE.values())
    rounds = []
    while not left.isEmpty():
        gains = left.groupBy("block_id").agg(F.sum("people").alias("people_gained"))
        offers = left.join(gains, "block_id")
        best = offers.groupBy(*there).agg(F.max(F.struct("people_gained", -F.col("block_id"))).alias("best"))
        chosen = (offers.join(best, there).groupBy("block_id", "people_gained")
                  .agg(F.min(F.col("best.col2") == -F.col("block_id")).alias("agreed")).where("agreed").drop("agreed").checkpoint())
        rounds.append(chosen)
        reached = left.join(chosen, "block_id", "left_semi").select(*there).distinct()
        left = left.join(reached, there, "left_anti").checkpoint()
    if not rounds:
        rounds = [left.select("block_id", F.col("people").alias("people_gained"))]
    placed = reduce(DataFrame.unionByName, rounds).join(sites, "block_id")
    order = [F.col("people_gained").desc(), F.col("block_id").asc()]
    totals, everyone = running_total(placed, order, "people_gained", "_reached", "position")
    return totals.select("position", "block_id", "zip_code", *_PLACE, "people_gained",
                         (F.lit(everyone) - F.col("_reached")).cast("long").alias("people_left")).orderBy("position")
