"""Tests that the lab dataset matches hand-calculated values and passes the acceptance checks."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from gaugehouse.operators.constraints import IntegrityError
from gaugehouse.operators.report import build_situation_report
from gaugehouse.plans.integrity import acceptance, diagnostics, violations
from gaugehouse.plans.lab import formulas
from gaugehouse.plans.lab.build import build_lab
from gaugehouse.plans.reporting import certified
from gaugehouse.sources.schemas import RAINFALL, STATION, WATER_LEVEL
from tests.compare import values

START = datetime(2026, 7, 21)
END = datetime(2026, 7, 24, 12)


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory) -> str:
    """Build a lab dataset with 120 stations and 84 hours of readings, and return its directory."""
    lab_dir = str(tmp_path_factory.mktemp("lab"))
    build_lab(spark, lab_dir, stations=120, hours=84)
    return lab_dir


def test_row_counts(spark, lab):
    assert dict(acceptance.row_counts(spark, lab).collect()) == {
        "agency": 4,
        "basin": 6,
        "province": 12,
        "quality_flag": 4,
        "station": 120,
        "station_rule": 120,
        "rainfall_15min": 40_320,
        "water_level_hourly": 10_080,
        "vw_hourly_situation": 10_080,
    }


def test_catalog_tables_have_expected_quality_and_situation_counts(spark, lab):
    def count_by(table: str, column: str) -> dict:
        return dict(
            spark.sql(f"SELECT {column}, count(*) FROM {table} GROUP BY 1").collect()
        )

    assert count_by("fact.rainfall_15min", "quality_code") == dict(
        V=37_813, P=2_363, S=103, M=41
    )
    assert count_by("fact.water_level_hourly", "quality_code") == dict(
        V=9_523, P=529, S=20, M=8
    )
    assert count_by("rpt.vw_hourly_situation", "water_situation") == dict(
        HIGH=7_298, NORMAL=2_154, OVER_BANK=598, NO_DATA=28, DATUM_MISMATCH=2
    )


def test_certified_queries(spark, lab):
    assert dict(certified.completeness_summary(spark, lab).collect()) == {
        True: 9_907,
        False: 173,
    }
    distribution = certified.situation_distribution(spark, lab).collect()
    assert distribution == [("HIGH", 7_194), ("NORMAL", 2_124), ("OVER_BANK", 589)]
    peaks = [
        str(peak) for _, peak in certified.top_provinces_by_rain(spark, lab).collect()
    ]
    assert peaks == ["17.90"] * 4 + ["17.50"] * 4 + ["17.10"] * 2


def test_first_report_rows_match_expected_values(spark, lab):
    report_df = certified.hourly_situation(spark, lab).orderBy(
        "report_hour", "station_code"
    )
    assert [row[6:] for row in report_df.take(2)] == [
        (0, None, None, None, "NO_DATA", False),
        (
            Decimal("1.5"),
            Decimal("6.7"),
            Decimal("22.7"),
            Decimal("62.5"),
            "NORMAL",
            True,
        ),
    ]


def test_every_acceptance_check_passes(spark, lab):
    assert (
        values(acceptance.acceptance_suite(spark, lab, START, END), "passed")
        == [True] * 18
    )
    assert violations.grain_violations(spark, lab).isEmpty()


def test_raw_rainfall_join_has_fanout_of_four(spark, lab):
    assert values(
        diagnostics.join_fanout(spark, lab), "join_method", "row_count", "fanout"
    ) == [
        ("hourly_rain", 10_080, 1),
        ("raw_rain", 40_320, 4),
        ("report", 10_080, 1),
        ("station_only", 3_386_880, 336),
    ]


def test_default_lab_covers_two_weeks(spark):
    tables = formulas.generate_lab_tables(
        formulas.build_sample_lookups(spark), formulas.LabProfile()
    )
    assert tables[RAINFALL].count() == 161_280
    assert (
        tables[WATER_LEVEL].count() == build_situation_report(tables).count() == 40_320
    )


def test_station_codes_are_not_truncated_beyond_three_digits(spark):
    tables = formulas.generate_lab_tables(
        formulas.build_sample_lookups(spark), formulas.LabProfile(stations=1001)
    )
    assert values(tables[STATION].filter("station_id % 1000 = 1"), "station_code") == [
        "ST001",
        "ST1001",
    ]


def test_lab_is_not_published_on_constraint_violation(spark, network, target):
    lookups = network(basin=[{"basin_code": "001", "basin_name_th": "ยาว"}])
    with pytest.raises(IntegrityError, match="domain_violations"):
        build_lab(spark, target, stations=2, hours=1, lookups=lookups)
    assert not list(Path(target).glob("*.parquet"))
