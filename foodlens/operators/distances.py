"""Partners near a ZIP by distance, across county lines.

Places are points on a sphere, and a cube of some size holds the points that
are close to each other, at the poles and the date line too. ZIPs meet only
the partners in their own and the 26 cubes around it, in an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodlens.functions.current import current_partners, distinct_zips
from foodlens.functions.numeric import round_half_up
from foodlens.functions.scoring import with_risk_score

EARTH_RADIUS_KM = 6371.0
# Cubes of 1, 2, 4, ... km; the largest holds the whole sphere.
_LEVELS = 15


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance by the haversine formula, in km to the metre."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.radians(F.col(lon_b) - F.col(lon_a))
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return round_half_up(F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def is_located() -> Column:
    """Whether a row has a valid latitude and longitude."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def cube(size: Column) -> list[Column]:
    """Numbers of the cube of ``size`` km that holds a row's place."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor((axis + 1) * EARTH_RADIUS_KM / size).alias(name) for axis, name in zip(axes, "xyz")]


def with_cubes_around(places: DataFrame) -> DataFrame:
    """Every row once for each of the 27 cubes in and around ``x, y, z``."""
    for axis in "xyz":
        places = places.withColumn(axis, F.explode(F.array(*[F.col(axis) + F.lit(step) for step in (-1, 0, 1)])))
    return places


def located_partners(partners: DataFrame, locations: DataFrame) -> DataFrame:
    """Current partners that have a valid place."""
    return current_partners(partners).join(locations.where(is_located()), "partner_id")


def nearest_partners(zips: DataFrame, partners: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` partners nearest to each ZIP, ties by partner id; no distance limit.

    A ZIP looks for the smallest cube around it with ``k`` partners. The
    nearest are then no farther than that cube's diagonal, so the cubes of
    twice the size around it hold them all. Of partners at one place only the
    ``k`` first can be among the nearest to anything.
    """
    same_place = Window.partitionBy("latitude", "longitude").orderBy("partner_id")
    found = (located_partners(partners, locations)
             .select("partner_id", "partner_name", "county", "annual_meals_delivered", "latitude", "longitude")
             .withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= k).drop("_n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    size = F.pow(F.lit(2.0), F.col("level"))

    def in_cubes(places: DataFrame, *columns: str) -> DataFrame:
        return places.select(*columns, "latitude", "longitude", level).select("*", *cube(size))

    crowded = (in_cubes(found, "partner_id").groupBy("level", "x", "y", "z").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= k).drop("n"))
    places = distinct_zips(zips).where(is_located()).select("zip_code", "latitude", "longitude")
    reach = (in_cubes(places, "zip_code").join(crowded, ["level", "x", "y", "z"], "left_semi")
             .groupBy("zip_code").agg(F.min("level").alias("level")))
    top = F.lit(_LEVELS - 1)
    asked = (places.join(reach, "zip_code", "left")
             .withColumn("level", F.least(F.coalesce(F.col("level") + 1, top), top)).select("*", *cube(size)))
    asked = with_cubes_around(asked).withColumnsRenamed({"latitude": "zip_latitude", "longitude": "zip_longitude"})
    # Partners go only into cubes of sizes that some ZIP asks for.
    sizes = F.broadcast(asked.select("level").distinct())
    near = (asked.join(in_cubes(found, "partner_id").join(sizes, "level", "left_semi"), ["level", "x", "y", "z"])
            .select("zip_code", "partner_id", distance_km("zip_latitude", "zip_longitude", "latitude", "longitude").alias("distance_km")))
    first = Window.partitionBy("zip_code").orderBy("distance_km", "partner_id")
    near = near.withColumn("position", F.row_number().over(first)).where(F.col("position") <= k)
    return near.join(found, "partner_id").select("zip_code", F.col("position").cast("int").alias("position"), "partner_id", "partner_name",
                                                 "county", "annual_meals_delivered", "distance_km")


def zip_partner_access(zips: DataFrame, partners: DataFrame, locations: DataFrame, reach_km: float = 16.0) -> DataFrame:
    """Each ZIP's risk score beside the partners and meals within ``reach_km``.

    Partners at one place are added up before they meet the ZIPs. A ZIP
    without a valid place has neither figure.
    """
    size = F.lit(reach_km + 0.001)
    places = (located_partners(partners, locations).groupBy("latitude", "longitude")
              .agg(F.count(F.lit(1)).alias("partners"), F.sum("annual_meals_delivered").alias("meals")).select("*", *cube(size)))
    scored = with_risk_score(distinct_zips(zips)).withColumn("located", is_located())
    asked = with_cubes_around(scored.where("located").select("zip_code", "latitude", "longitude", *cube(size)))
    asked = asked.withColumnsRenamed({"latitude": "zip_latitude", "longitude": "zip_longitude"})
    reached = (asked.join(places, ["x", "y", "z"])
               .where(distance_km("zip_latitude", "zip_longitude", "latitude", "longitude") <= reach_km)
               .groupBy("zip_code").agg(F.sum("partners").alias("partners"), F.sum("meals").alias("meals")))
    return scored.join(reached, "zip_code", "left").select(
        "zip_code", "county", "raw_risk_score",
        *[F.when(F.col("located"), F.coalesce(c, F.lit(0))).cast("long").alias(f"{c}_in_reach") for c in ("partners", "meals")])
