"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.jobs import JOBS
from gaugehouse.operators.joins import (
    BROADCAST_LIMIT_KEY,
    SINGLE_TASK_LIMIT_KEY,
    join_dimension,
)
from gaugehouse.operators.report import build_situation_report
from gaugehouse.operators.versions import get_latest_readings
from gaugehouse.plans.lab import formulas
from gaugehouse.sources.schemas import RAINFALL, STATION, WAREHOUSE, WATER_LEVEL
from gaugehouse.sources.tables import Tables, write_table
from tests.builders import at, level


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def test_report_shuffles_each_fact_table_once_and_prunes_unused_columns(
    spark, configure, sample
):
    configure("spark.sql.autoBroadcastJoinThreshold", "50000")
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(build_situation_report(Tables(spark, sample)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan
    assert "received_at" not in plan and "latitude" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "hourly_situation_started_rules",
        "over_bank_episodes",
        "report_as_received",
        "rolling_rain_totals",
        "storm_level_response",
        "arrival_delay_profile",
        "lab_rainfall_fill",
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_single_partition(
    spark, sample, name
):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_reading_versions_are_partially_deduplicated_before_shuffle(spark, sample):
    plan = get_physical_plan(
        get_latest_readings(Tables(spark, sample)[RAINFALL], RAINFALL)
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*, 1, Partial", plan
    )


def test_oversized_dimension_is_not_broadcast_after_salting(spark, configure, sample):
    configure(BROADCAST_LIMIT_KEY, "100")
    tables = Tables(spark, sample)
    assert "Broadcast" not in get_physical_plan(
        join_dimension(tables[RAINFALL], tables[STATION])
    )


@pytest.fixture
def tiny_limits(configure) -> None:
    """Lower the thresholds so test tables are not broadcast and their hot keys count as skewed."""
    settings = {
        BROADCAST_LIMIT_KEY: "0",
        SINGLE_TASK_LIMIT_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    }
    for name, value in settings.items():
        configure(name, value)


def test_hot_key_with_a_third_of_levels_triggers_skew_split_in_both_large_joins(
    spark, tiny_limits
):
    lab_tables = formulas.generate_lab_tables(
        formulas.build_sample_lookups(spark), formulas.LabProfile(hours=200)
    )
    levels_df = lab_tables[WATER_LEVEL]
    hot_key_df = levels_df.filter("water_level_id % 2 = 0").withColumns(
        {
            "station_id": F.lit(1).cast("bigint"),
            "observed_at": to_timestamp_ntz(formulas.LabProfile.start),
        }
    )
    report_df = build_situation_report(
        lab_tables.replacing({WATER_LEVEL: levels_df.union(hot_key_df)})
    )
    assert report_df.toArrow().num_rows == 36_000
    skew_join_keys = re.findall(
        r"Join\(skew=true\) \[([^\]]*)\]", get_physical_plan(report_df)
    )
    assert any("_route" in keys for keys in skew_join_keys)
    assert any("_salt" in keys for keys in skew_join_keys)
