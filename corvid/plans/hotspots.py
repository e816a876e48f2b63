"""Places where incidents crowd together, whatever their shape.

An incident is crowded if enough incidents lie within a radius of it, and crowded incidents within the
radius of each other belong to one hot spot.  Places are points in space, cut into cubes whose diagonal is
the radius, so poles and the date line need no special care and:

* incidents of one cube are all within the radius of each other, so a full cube is crowded throughout and
  is one piece of a hot spot, without comparing its incidents;
* only incidents of sparse cubes, a handful each, are compared with those of neighbouring cubes;
* whether two crowded cubes touch is settled from one place of each where possible.  Cubes that this leaves
  open are split into smaller ones, again and again, of which only those near the radius go on.

So the work grows with the number of incidents, also where a large part of them is in one cube.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.components import connected_components
from corvid.sources.stored import stored
from corvid.sources.tables import read_table

EARTH_RADIUS = 6_371_000.0
#: Parts into which the edge of a cube is cut when it is split.
PARTS = 8
_AXES = ("x", "y", "z")


def _places(docs: DataFrame) -> DataFrame:
    """Each place with its number of documents ``n``, their smallest id ``first`` and the sums of their coordinates."""
    usable = [F.col(c).isNotNull() & (F.abs(c) < math.inf) for c in ("latitude", "longitude")]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.struct((EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"))
    once = docs.select("doc_id", "latitude", "longitude").dropDuplicates(["doc_id"]).where(usable[0] & usable[1])
    sums = [F.count("*").alias("n"), F.min("doc_id").alias("first"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")]
    return once.groupBy(point.alias("point")).agg(*sums)


def _cube(edge: float) -> Column:
    return F.struct(*[F.floor(F.col(f"point.{a}") / edge).alias(a) for a in _AXES])


def _distance(one: str, other: str) -> Column:
    """Straight distance of two points."""
    return F.sqrt(sum(((F.col(f"{one}.{a}") - F.col(f"{other}.{a}")) ** 2 for a in _AXES), F.lit(0.0)))


def _neighbours(cubes: DataFrame) -> DataFrame:
    """``cube`` and ``other``: occupied cubes that may hold places within the radius; each is its own neighbour."""
    steps = F.array(*[F.lit(k).cast("long") for k in range(-2, 3)])
    around = cubes
    for a in _AXES:
        around = around.withColumn(f"d{a}", F.explode(steps))
    other = F.struct(*[(F.col(f"cube.{a}") + F.col(f"d{a}")).alias(a) for a in _AXES])
    return around.select("cube", other.alias("other")).join(cubes.select(F.col("cube").alias("other")), "other", "left_semi")


def _touching(crowded: DataFrame, pairs: DataFrame, reach: float, edge: float) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of pieces that hold places within ``reach`` of each other.

    ``crowded`` has the ``piece`` of each ``point``.  Every part of a piece is known by one of its places,
    and no other is further from that than the part's diagonal.
    """
    found, whole = None, F.struct(*[F.lit(0).cast("long").alias(a) for a in _AXES])
    open_pairs, outer = pairs.select("a", whole.alias("in_a"), "b", whole.alias("in_b")), whole
    while True:
        inner = _cube(edge) if found is not None else whole
        spread = F.when(F.count("*") > 1, edge * math.sqrt(3)).otherwise(0.0)
        parts = crowded.groupBy("piece", outer.alias("outer"), inner.alias("part")).agg(F.min("point").alias("at"), spread.alias("spread"))
        ends = [parts.toDF(end, f"in_{end}", f"part_{end}", f"at_{end}", f"spread_{end}") for end in "ab"]
        near = open_pairs.join(ends[0], ["a", "in_a"]).join(ends[1], ["b", "in_b"]).withColumn("distance", _distance("at_a", "at_b"))
        # A hair is added for rounding; pairs of single places are always settled.
        unsure = (F.col("spread_a") + F.col("spread_b") > 0) & (F.col("distance") <= reach + (F.col("spread_a") + F.col("spread_b")) * 1.001)
        near = stored(near.where((F.col("distance") <= reach) | unsure).select("a", "part_a", "b", "part_b", (F.col("distance") <= reach).alias("touch")), "cube-pairs")
        links = near.where("touch").select("a", "b").distinct()
        found = links if found is None else found.union(links)
        open_pairs = near.where("not touch").join(links, ["a", "b"], "left_anti").select("a", F.col("part_a").alias("in_a"), "b", F.col("part_b").alias("in_b"))
        if open_pairs.isEmpty():
            return found
        outer, edge = inner, edge / PARTS


def hot_spots(docs: DataFrame, radius: float = 250.0, least: int = 5) -> DataFrame:
    """``spot``, ``n_crowded``, ``N``, ``latitude``, ``longitude`` of each hot spot of incident documents.

    A document is crowded if ``least`` documents, itself included, lie within ``radius`` metres of it along
    the earth's surface.  ``spot`` is the smallest id of the hot spot's crowded documents, ``n_crowded`` their
    number, and the coordinates are their means.  ``N`` also counts the documents that are not crowded but within
    the radius of a crowded one, which may be so in several hot spots.

    Rows that repeat an id are copies.  Documents without usable coordinates are left out.
    """
    reach = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    edge = reach / math.sqrt(3) * (1 - 1e-9)
    places = stored(_places(docs).withColumn("cube", _cube(edge)), "places")
    cubes = stored(places.groupBy("cube").agg((F.sum("n") >= least).alias("full")), "cubes")
    neighbours = stored(_neighbours(cubes.select("cube")), "neighbouring-cubes")

    # Documents of sparse cubes, with everything within their reach.
    sparse = places.join(cubes.where("not full"), "cube", "left_semi")
    others = places.select(F.col("cube").alias("other"), F.col("point").alias("near_point"), F.col("n").alias("near_n"))
    close = sparse.select("cube", "point", "n").join(neighbours, "cube").join(others, "other").where(_distance("point", "near_point") <= reach)
    close = stored(close.select("point", "n", "near_point", "near_n", F.col("other").alias("near_cube")), "close-places")
    joined = close.groupBy("point").agg((F.sum("near_n") >= least).alias("crowded"))
    crowded = places.join(cubes.where("full"), "cube", "left_semi").unionByName(places.join(joined.where("crowded"), "point", "left_semi"))
    # A piece of a hot spot is named by its smallest id, so the smallest piece names the hot spot.
    pieces = stored(crowded.groupBy("cube").agg(F.min("first").alias("piece"), *[F.sum(c).alias(c) for c in ("n", "latitude", "longitude")]), "pieces")
    crowded = stored(crowded.join(pieces.select("cube", "piece"), "cube").select("piece", "point"), "crowded-places")

    a, b = pieces.select("cube", F.col("piece").alias("a")), pieces.select(F.col("cube").alias("other"), F.col("piece").alias("b"))
    links = _touching(crowded, neighbours.join(a, "cube").join(b, "other").where("a < b"), reach, edge)
    spots = pieces.join(connected_components(links).toDF("piece", "component"), "piece", "left")
    spots = stored(spots.withColumn("spot", F.coalesce("component", "piece")).drop("component"), "hot-spot-pieces")

    fringe = close.join(joined.where("not crowded"), "point", "left_semi").join(crowded.select(F.col("point").alias("near_point")), "near_point", "left_semi")
    fringe = fringe.join(spots.select(F.col("cube").alias("near_cube"), "spot"), "near_cube").select("spot", "point", "n").distinct()
    both = spots.select("spot", F.col("n").alias("n_crowded"), "n", "latitude", "longitude").unionByName(fringe.select("spot", "n"), allowMissingColumns=True)
    counted = both.groupBy("spot").agg(F.sum("n_crowded").alias("n_crowded"), F.sum("n").alias("N"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    return counted.select("spot", "n_crowded", "N", (F.col("lat") / F.col("n_crowded")).alias("latitude"), (F.col("lon") / F.col("n_crowded")).alias("longitude"))


def incident_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot spots of all incident documents."""
    return hot_spots(read_table(spark, tables_dir, "incident_docs"))
