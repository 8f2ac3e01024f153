"""Exact nearest-neighbor search and radius counts on the sphere, without comparing all pairs.

Sites are indexed in a tree of cubic grid cells, and a cell is subdivided only if it holds too many positions. Each
place traverses the tree with one join per level. A cell is expanded only if it could contain the nearest site or
crosses the radius boundary; a cell entirely within the radius is counted without being expanded. Dense regions
therefore cost little more than sparse ones, and an isolated place still finds its nearest site at any distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asin,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from cartlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, to_unit_vector
from cartlake.operators.joins import lookup_join
from cartlake.workspace import pin_as_table

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 8
_MAX_DEPTH = 7
# Pads a cell's distance bounds to absorb floating-point error. The deepest cells are 3 m wide.
_TOLERANCE_KM = 0.001


def nearest_sites(
    places: DataFrame, sites: DataFrame, radius_km: float, crowded: int = 48
) -> DataFrame:
    """Return each `place` with its `nearest_site`, the distance `nearest_km` and the total `weight_within` the radius.

    Both DataFrames have `latitude` and `longitude`; sites also have a `site` name and a `weight`. Ties are broken
    by the smallest name. A cell with more than `crowded` distinct positions is subdivided. If there are no sites,
    the result is empty.
    """
    tree = pin_as_table(_build_site_tree(sites, crowded))
    depth = tree.agg(F.max("parent.level")).first()[0] or 0

    octants = array(
        *(
            _grid_cell(0, *map(lit, (x, y, z)))
            for x in (-1, 1)
            for y in (-1, 1)
            for z in (-1, 1)
        )
    )
    frontier = places.withColumns(
        dict(zip(_AXES, to_unit_vector("latitude", "longitude")))
    ).select(
        "place",
        "latitude",
        "longitude",
        *_AXES,
        explode(octants).alias("parent"),
        lit(None).cast(tree.schema["child"].dataType).alias("node"),
        lit(False).alias("counted"),
        lit(0).cast("long").alias("within"),
    )
    for _ in range(depth + 1):
        frontier = _search_next_level(frontier, tree, radius_km)
    nearest = F.min(struct("km", "node.site"))
    return frontier.groupBy("place").agg(
        nearest["site"].alias("nearest_site"),
        nearest["km"].alias("nearest_km"),
        F.max("within").alias("weight_within"),
    )


def _grid_cell(level: int, *coordinates: Column) -> Column:
    """Return the grid cell that contains a point on the unit sphere. Level 0 consists of the eight octants."""
    resolution = _SPLITS_PER_AXIS**level
    indices = (
        least(floor(value * resolution), lit(resolution - 1)).alias(axis)
        for axis, value in zip(_AXES, coordinates)
    )
    return struct(lit(level).alias("level"), *indices)


def _build_site_tree(sites: DataFrame, crowded: int) -> DataFrame:
    """Build the spatial index as (`parent`, `child`) rows. A child is a subcell, or a position if the parent is a leaf."""
    positions = sites.groupBy("latitude", "longitude").agg(
        F.min("site").alias("site"), F.sum("weight").alias("weight")
    )
    positions = pin_as_table(
        positions.withColumns(dict(zip(_AXES, to_unit_vector("latitude", "longitude"))))
    )

    cells = [_grid_cell(level, *map(col, _AXES)) for level in range(_MAX_DEPTH + 1)]
    hierarchy = arrays_zip(
        array(*cells).alias("parent"), array(*cells[1:]).alias("inner")
    )
    indexed = positions.select("*", inline(hierarchy))
    should_split = (count("*") > crowded) & (col("parent.level") < _MAX_DEPTH)
    indexed = lookup_join(
        indexed,
        indexed.groupBy("parent").agg(should_split.alias("divided")),
        "parent",
        "inner",
    )

    level_window = Window.partitionBy("latitude", "longitude").orderBy("parent.level")
    reachable = indexed.withColumn(
        "reached", lag("divided", default=True).over(level_window)
    ).where("reached")
    representative = F.min(struct("site", "latitude", "longitude"))
    child = struct(
        "cube",
        F.sum("weight").alias("weight"),
        *(
            representative[name].alias(name)
            for name in ("site", "latitude", "longitude")
        ),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    with_child_keys = reachable.withColumns(
        {
            "cube": when(col("divided"), col("inner")),
            "position": when(~col("divided"), struct("latitude", "longitude")),
        }
    )
    return (
        with_child_keys.groupBy("parent", "cube", "position")
        .agg(child.alias("child"))
        .select("parent", "child")
    )


def _search_next_level(
    frontier: DataFrame, tree: DataFrame, radius_km: float
) -> DataFrame:
    """Expand the frontier one level, accumulate weight within the radius and prune nodes that cannot affect the result."""
    node = col("node")
    expanded = frontier.join(tree, "parent", "left").withColumn(
        "node", coalesce("child", "node")
    )
    with_distance = expanded.where(node.isNotNull()).withColumn(
        "km",
        great_circle_km("latitude", "longitude", node["latitude"], node["longitude"]),
    )
    low_gaps = [node[f"low_{axis}"] - col(axis) for axis in _AXES]
    high_gaps = [col(axis) - node[f"high_{axis}"] for axis in _AXES]
    min_km = (
        _chord_to_arc_km(
            [greatest(*gaps, lit(0.0)) for gaps in zip(low_gaps, high_gaps)]
        )
        - _TOLERANCE_KM
    )
    max_km = (
        _chord_to_arc_km([least(*gaps) for gaps in zip(low_gaps, high_gaps)])
        + _TOLERANCE_KM
    )
    is_position = node["cube"].isNull()
    with_bounds = with_distance.drop("child", "parent").withColumns(
        {
            "near_km": when(is_position, col("km")).otherwise(min_km),
            "inside": when(is_position, col("km")).otherwise(max_km) <= radius_km,
        }
    )

    place_window = Window.partitionBy("place")
    added_weight = F.sum(
        when(col("inside") & ~col("counted"), node["weight"]).otherwise(0)
    ).over(place_window)
    candidates = with_bounds.withColumns(
        {
            "parent": node["cube"],
            "within": col("within") + added_weight,
            "counted": col("counted") | col("inside"),
            "best_km": F.min("km").over(place_window),
        }
    )
    crosses_boundary = ~col("counted") & (col("near_km") <= radius_km)
    return candidates.where((col("near_km") <= col("best_km")) | crosses_boundary)


def _chord_to_arc_km(offsets: list[Column]) -> Column:
    """Convert a chord of the unit sphere, given as per-axis offsets, to a great-circle distance in km."""
    chord = sqrt(sum(offset**2 for offset in offsets))
    return 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))
