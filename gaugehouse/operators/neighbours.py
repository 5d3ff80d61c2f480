"""Exact k-nearest-neighbour search by great-circle distance, without a cross join.

1. Co-located stations share one search, and only the k + 1 with the lowest ids are candidates.
2. A location's neighbours on a Z-order curve give a radius guaranteed to contain enough candidates.
3. Each location probes at most eight cells of the 3D grid whose cell size matches that radius.

Dense areas therefore use fine grids and remote locations coarse ones, with no limit on distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.geo import (
    cartesian_km,
    great_circle_km,
    has_coordinates,
    z_order,
)
from gaugehouse.operators.joins import (
    join_dimension,
    join_aggregates,
    hint_shuffle_join,
)
from gaugehouse.operators.numbering import number_rows
from gaugehouse.sources.workspace import materialize

# Added to every search radius to absorb floating-point rounding error.
_MARGIN_KM = 1e-7


def find_nearest_neighbours(stations_df: DataFrame, k: int) -> DataFrame:
    """Rank the ``k`` nearest neighbours of each station with coordinates; ties go to the lower id."""
    k_with_self = k + 1
    located_df = stations_df.filter(has_coordinates()).select(
        "station_id", F.struct("latitude", "longitude").alias("spot")
    )
    rank_at_location = F.row_number().over(
        Window.partitionBy("spot").orderBy("station_id")
    )
    eligible_df = located_df.withColumn("seat", rank_at_location).filter(
        F.col("seat") <= k_with_self
    )
    z_ordered_df = number_rows(
        eligible_df.withColumn("z", z_order(F.col("spot"))), ["z", "station_id"]
    )
    candidates_df = z_ordered_df.select(
        "position",
        F.col("station_id").alias("neighbour_id"),
        F.col("spot").alias("other_spot"),
    )
    queries_df = materialize(
        _compute_search_radii(
            z_ordered_df.filter("seat = 1"), candidates_df, k_with_self
        ),
        "searches",
    )

    distance_order = [F.round("distance_km", 9), F.col("neighbour_id")]
    nearest_df = (
        _join_within_radius(queries_df, candidates_df)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("spot").orderBy(distance_order)),
        )
        .filter(F.col("rank") <= k_with_self)
        .groupBy("spot")
        .agg(
            F.collect_list(F.struct("rank", "neighbour_id", "distance_km")).alias(
                "closest"
            )
        )
    )
    nearest_without_self = F.filter(
        F.sort_array("closest"),
        lambda neighbour: neighbour.neighbour_id != F.col("station_id"),
    )
    return (
        join_aggregates(located_df, nearest_df, ["spot"])
        .select(
            "station_id",
            F.posexplode(F.slice(nearest_without_self, 1, k)).alias("index", "found"),
        )
        .select(
            "station_id",
            (F.col("index") + 1).alias("neighbour_rank"),
            "found.neighbour_id",
            "found.distance_km",
        )
    )


def _compute_search_radii(
    locations_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Return each location's ``radius`` covering ``k`` candidates (all, if fewer) and ``grid`` level."""
    position = F.col("position")
    distances = F.col("distances")
    nearby_position = F.explode(F.sequence(position - 2 * k, position + 2 * k))
    kth_distance = F.element_at(distances, F.least(F.size(distances), F.lit(k)))
    return (
        locations_df.select("spot", nearby_position.alias("position"))
        .join(hint_shuffle_join(candidates_df), "position")
        .groupBy("spot")
        .agg(F.sort_array(F.collect_list(_distance_km())).alias("distances"))
        .select("spot", (kth_distance + _MARGIN_KM).alias("radius"))
        .withColumn("grid", F.ceil(F.log2(2 * F.col("radius"))))
    )


def _join_within_radius(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Join locations to the candidates within their radius. Grid level ``g`` has cells of side 2^g km.

    One cell of a remote location's grid can contain nearly every station, so hot cells are salted.
    """
    grid_levels = queries_df.agg(F.collect_set("grid")).first()[0]
    cell_size = F.pow(2.0, "grid")
    radius = F.col("radius")
    coords = cartesian_km(F.col("spot"))
    for axis, coord in coords.items():
        cell_range = F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        queries_df = queries_df.withColumn(axis, F.explode(cell_range))
    queries_df = queries_df.select(
        "spot", "radius", F.concat_ws(",", "grid", *coords).alias("cube")
    )
    candidate_cell = [
        F.floor(coord / cell_size)
        for coord in cartesian_km(F.col("other_spot")).values()
    ]
    indexed_df = candidates_df.withColumn(
        "grid", F.explode(F.lit(grid_levels).cast("array<bigint>"))
    )
    indexed_df = indexed_df.withColumn(
        "cube", F.concat_ws(",", "grid", *candidate_cell)
    )
    query_cells_df = materialize(queries_df, "searched-cubes")
    return (
        join_dimension(
            indexed_df,
            query_cells_df,
            "cube",
            spread_by="neighbour_id",
            traffic=indexed_df,
        )
        .withColumn("distance_km", _distance_km())
        .filter(F.col("distance_km") <= radius)
    )


def _distance_km() -> Column:
    return great_circle_km(F.col("spot"), F.col("other_spot"))
