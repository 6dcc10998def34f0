"""Positions inside circular areas, found through a grid instead of by comparing all pairs.

The sphere is cut into square cells of 360 / 2^level degrees, on even levels. An
area takes the deepest level whose cells are at least as wide as itself, so it
touches at most a few of them whatever its size. A position looks up its own cell
on each level in use; with every other level left out, there are half as many
lookups to shuffle. Only pairs that share a cell are measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetyard.operators.telemetry import EARTH_RADIUS_M, haversine

DEEPEST = 20
# Degrees added around each area (about a metre), far above any rounding of the formulas below.
MARGIN = 1e-5


def _cell(level: Column, column: Column, row: Column) -> Column:
    """One number per cell. Columns wrap around at the date line."""
    column = F.pmod(column.cast("long"), F.pow(F.lit(2), level).cast("long"))
    return F.shiftleft(level.cast("long"), 48) + F.shiftleft(column, 24) + row.cast("long")


def _on_sphere(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same place with latitude 0 to 180 and longitude 0 to 360. Latitudes past a pole come down on its far side."""
    past = F.abs(lat) > 90
    turned = F.when(past & (F.cos(F.radians(lat)) < 0), lon + 180).otherwise(lon)
    return F.when(past, F.degrees(F.asin(F.sin(F.radians(lat))))).otherwise(lat) + 90, F.pmod(turned + 180, F.lit(360.0))


def _placed(areas: DataFrame) -> DataFrame:
    """Areas with ``__level`` and, one row for each, every ``__cell`` that they touch."""
    north, east = _on_sphere(F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    reach = F.least(F.degrees(F.col("radius_m") / EARTH_RADIUS_M) + MARGIN, F.lit(180.0))
    spot = areas.filter("radius_m >= 0").select("*", north.alias("__north"), east.alias("__east"), reach.alias("__reach"))
    to_pole = F.least(F.col("__north"), 180 - F.col("__north"))
    # Around a pole an area meets every longitude; elsewhere it gets wider in degrees the farther it lies from the equator.
    side = F.when(F.col("__reach") >= to_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians("__reach")) / F.sin(F.radians(to_pole))))) + MARGIN)
    sized = spot.withColumn("__side", side)
    level = 2 * F.floor(F.log2(F.lit(180.0) / F.greatest("__side", "__reach")) / 2)
    sized = sized.withColumn("__level", F.greatest(F.lit(0), F.least(F.lit(DEEPEST), level)).cast("int"))
    width = F.lit(360.0) / F.pow(F.lit(2), F.col("__level"))

    def touched(middle: str, half: str) -> Column:
        return F.sequence(F.floor((F.col(middle) - F.col(half)) / width), F.floor((F.col(middle) + F.col(half)) / width))

    cells = F.flatten(F.transform(touched("__east", "__side"), lambda column: F.transform(
        touched("__north", "__reach"), lambda row: _cell(F.col("__level"), column, row))))
    return sized.withColumn("__cell", F.explode(F.array_distinct(cells))).drop("__north", "__east", "__reach", "__side")


def within(points: DataFrame, areas: DataFrame, on: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Each point (``lat``, ``lon``) with each area (``latitude``, ``longitude``, ``radius_m``) that holds it.

    Columns named in ``on`` must be equal too. The result has the points' columns
    and the areas' further ones. With ``how="left"``, points outside all areas stay,
    and a point may also have rows without an area beside those with one. Areas
    with a negative radius hold nothing.
    """
    placed = _placed(areas)
    # At most DEEPEST / 2 + 1 numbers, however many areas there are.
    levels = sorted(r[0] for r in placed.select("__level").distinct().collect()) or [0]
    north, east = _on_sphere(F.col("lat"), F.col("lon"))
    own = [_cell(F.lit(level), F.floor(east / (360.0 / 2 ** level)), F.floor(north / (360.0 / 2 ** level))) for level in levels]
    looked_up = points.withColumn("__at", F.explode(F.array(*own)))
    further = [c for c in areas.columns if c not in (*on, "latitude", "longitude", "radius_m")]
    known = placed.select("__cell", *further, *[F.col(c).alias(f"__area_{c}") for c in (*on, "latitude", "longitude", "radius_m")])
    meets = (F.col("__at") == F.col("__cell")) & (
        haversine(F.col("lat"), F.col("lon"), F.col("__area_latitude"), F.col("__area_longitude"), EARTH_RADIUS_M) <= F.col("__area_radius_m"))
    for c in on:
        meets &= F.col(c) == F.col(f"__area_{c}")
    found = looked_up.join(known, meets, how)
    if how == "left":  # a point outside all areas stays for one level, not for each; without a place it has no level
        found = found.filter(F.col("__cell").isNotNull() | F.col("__at").isNull() | (F.shiftright("__at", 48) == levels[0]))
    return found.select(*points.columns, *further)
