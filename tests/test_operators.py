"""Tests for the general-purpose operators on edge-case and adversarial inputs."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugehouse.operators.components import connected_components
from gaugehouse.operators.joins import (
    BROADCAST_LIMIT_KEY,
    find_hot_keys,
    join_dimension,
)
from gaugehouse.operators.rules import resolve_rule_overlaps
from gaugehouse.plans.integrity import diagnostics
from gaugehouse.plans.network.neighbours import nearest_stations
from gaugehouse.plans.rain.series import antecedent_rain_index
from gaugehouse.plans.river.sensors import datum_mismatch_runs, level_clipped_baseline
from gaugehouse.sources.schemas import STATION_RULE
from gaugehouse.sources.tables import Tables
from tests.builders import at, level, rain, rule, station
from tests.compare import assert_matches_statement, values


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so shuffle partitions stay separate, as on large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_hot_keys_are_salted_proportionally_to_avoid_skew(
    spark, configure, many_partitions
):
    configure(BROADCAST_LIMIT_KEY, "0")
    configure("spark.sql.shuffle.partitions", "60")
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id"))
    fact_df = spark.range(6000).withColumn("key", key)
    assert find_hot_keys(fact_df, "key") == {0: 20, None: 10}
    assert find_hot_keys(fact_df.filter("key = 0"), "key") == {0: 60}
    assert find_hot_keys(fact_df.filter("id < 0"), "key") == {}

    dim_df = spark.range(3000).selectExpr("id AS key", "-id AS name")
    joined_df = join_dimension(
        fact_df, dim_df, "key", "left", spread_by="id", traffic=fact_df
    )
    columns = "id", "key", "name"
    assert values(joined_df, *columns) == values(
        fact_df.join(dim_df, "key", "left"), *columns
    )
    assert max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 600


def test_join_fanout_raises_on_bigint_overflow(spark, monkeypatch):
    def run_join_fanout(count: int) -> int:
        wide_df = spark.createDataFrame([(Decimal(count),)], "row_count decimal(38,0)")
        monkeypatch.setattr(diagnostics, "wide_join_fanout", lambda *_: wide_df)
        return diagnostics.join_fanout(spark, "unused").collect()[0].row_count

    assert run_join_fanout(2**63 - 1) == 2**63 - 1
    with pytest.raises(Exception, match="use wide_join_fanout"):
        run_join_fanout(2**63)


def test_overlaps_resolve_to_latest_starting_rule_at_every_hour(spark, network):
    rng = Random(11)
    rules = [
        rule(
            station_id,
            at(start),
            length and at(start + length),
            rule_version=str(start),
        )
        for station_id in range(150)
        for start in rng.sample(range(20), rng.randint(1, 7))
        for length in [rng.choice([None, -1, 1, 1, 2, 2, 3, 5, 9, 15])]
    ]

    def expand_by_hour(rows: list[dict]) -> list[tuple]:
        return [
            ((row["station_id"], hour), row["rule_version"])
            for row in sorted(rows, key=lambda row: row["effective_from"])
            for hour in range(40)
            if row["effective_from"] <= at(hour) < (row["effective_to"] or at(99))
        ]

    periods_df = resolve_rule_overlaps(
        Tables(spark, network(station_rule=rules * 2))[STATION_RULE]
    )
    assert sorted(expand_by_hour(periods_df.toArrow().to_pylist())) == sorted(
        dict(expand_by_hour(rules)).items()
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = Random(3).sample(range(-10_000, 10_000), 500)
    chain = nodes[:300]
    star = nodes[300:450]
    ring = nodes[450:]
    pairs = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring),
    ]
    edges = [(src, dst, index % 7) for index, (src, dst) in enumerate(pairs)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long, tile int")
    )
    assert dict(components_df.collect()) == {
        node: min(component) for component in (chain, star, ring) for node in component
    }


@pytest.mark.parametrize("broadcast_bytes", ["0", "8000000"])
def test_nearest_stations_with_dense_clusters_ties_poles_and_antimeridian(
    spark, network, many_partitions, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    rng = Random(5)
    coordinates = [
        *[(13, 100)] * 120,
        *[
            (14 + rng.randrange(40) / 1e6, 101 + rng.randrange(40) / 1e6)
            for _ in range(120)
        ],
        *[(y / 10, 60 + x / 10) for y in range(-3, 4) for x in range(6)],
        *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)],
        *[
            (1, 179.999),
            (1, -179.999),
            (1.1, 180),
            (89.9, 0),
            (89.9, 170),
            (90, 5),
            (0, 0),
            (0, 1),
        ],
    ]
    rng.shuffle(coordinates)
    folder = network(
        station=[
            station(n, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(coordinates)
        ]
    )
    assert_matches_statement(
        nearest_stations(spark, folder), "nearest_stations", folder
    )


@pytest.mark.parametrize("degrees", [0, 10])
def test_single_station_has_no_neighbours(spark, network, degrees):
    folder = network(station=[station(latitude=degrees, longitude=2 * degrees)])
    assert nearest_stations(spark, folder).collect() == []


def test_nearest_stations_with_too_few_candidates(spark, network):
    coordinates = [(10, 20), (-10, -160), (0, 0)]
    folder = network(
        station=[
            station(n, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(coordinates)
        ]
    )
    assert_matches_statement(
        nearest_stations(spark, folder), "nearest_stations", folder
    )


def test_level_at_exactly_three_standard_deviations_is_not_clipped(spark, network):
    levels = [
        level(at(hour), value) for hour, value in enumerate(["0.1"] * 9 + ["0.4", 900])
    ]
    (baseline,) = level_clipped_baseline(
        spark, network(water_level_hourly=levels)
    ).collect()
    assert (baseline.round_count, baseline.removed_count, baseline.max_level) == (
        1,
        1,
        Decimal("0.4"),
    )


def test_wetness_carries_across_arrow_batches_and_resets_per_station(
    spark, network, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rain_rows = [rain(at(0), 150), rain(at(3), 1), rain(at(0), 2, station_id=2)]
    index_df = antecedent_rain_index(spark, network(rainfall_15min=rain_rows))
    wetness = [
        row[-1] for row in values(index_df, "station_id", "report_hour", "wetness_mm")
    ]
    assert wetness == pytest.approx([100, 98, 96.04, 95.1192, 2])


def test_datum_runs_are_merged_across_days_but_not_across_other_runs(spark, network):
    datums_by_day = ["XXAX", "X", "", "XYXAX", "AYAY", "Y"]
    levels = [
        level(at(24 * day + hour), vertical_datum="VD1968" if datum == "A" else datum)
        for day, datums in enumerate(datums_by_day)
        for hour, datum in enumerate(datums)
    ]
    runs_df = datum_mismatch_runs(spark, network(water_level_hourly=levels))
    actual = values(runs_df, "first_observed_at", "reported_datum", "reading_count")
    assert [datum * count for _, datum, count in actual] == [
        "XX",
        "XXX",
        "Y",
        "X",
        "X",
        "Y",
        "YY",
    ]
