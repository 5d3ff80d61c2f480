"""Checks for violations of the declared constraints. An empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import constraints
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.report import build_situation_report
from gaugehouse.session import map_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.schemas import WAREHOUSE
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize


@sized_to_input
def primary_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate primary keys in all eight tables."""
    tables = Tables(spark, source)
    violations = {
        spec.name: constraints.find_primary_key_violations(tables[spec], spec)
        for spec in WAREHOUSE
    }
    return materialize(union_with_label(violations), "bad-keys")


@sized_to_input
def unique_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate station codes and multiple readings for the same station and timestamp."""
    tables = Tables(spark, source)
    unique_key_specs = [spec for spec in WAREHOUSE if spec.unique_key]
    violations = {
        spec.name: constraints.find_unique_key_violations(tables[spec], spec)
        for spec in unique_key_specs
    }
    key_columns = dict.fromkeys(
        name for spec in unique_key_specs for name in spec.unique_key
    )
    duplicate_keys = union_with_label(violations).select(
        "table_name", *key_columns, "row_count", "id_count"
    )
    return materialize(duplicate_keys, "shared-keys")


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find the foreign key values that have no parent row."""
    tables = Tables(spark, source)
    return union_with_label(
        {
            spec.name: union_by_name(
                constraints.find_foreign_key_violations(
                    tables[spec], tables[parent], parent.id_column
                )
                for parent in spec.parents
            )
            for spec in WAREHOUSE
            if spec.parents
        }
    )


def null_violations(spark: SparkSession, source: str, strict: bool = True) -> DataFrame:
    """Find NOT NULL violations under the strict schema, or the standard one if not ``strict``."""
    tables = Tables(spark, source)
    return union_with_label(
        {
            spec.name: constraints.find_not_null_violations(tables[spec], spec, strict)
            for spec in WAREHOUSE
        }
    )


def check_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find CHECK violations: riverbed at or above bank level, empty rule periods, negative rain."""
    tables = Tables(spark, source)
    violations = {
        check: constraints.find_check_violations(tables[spec], spec, check)
        for spec in WAREHOUSE
        for check in spec.checks
    }
    return union_with_label(violations, "check_name")


def domain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find string values that exceed their column's declared length."""
    tables = Tables(spark, source)
    return union_with_label(
        {
            spec.name: constraints.find_length_violations(tables[spec], spec)
            for spec in WAREHOUSE
        }
    )


def grain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate station-hours in the report."""
    report = build_situation_report(Tables(spark, source))
    return constraints.find_duplicate_keys(report, ["station_code", "report_hour"])


def require_integrity(spark: SparkSession, source: str) -> None:
    """Raise ``IntegrityError`` on any constraint violation, with one example per failed check."""
    checks = (
        primary_key_violations,
        unique_violations,
        orphan_references,
        null_violations,
        check_violations,
        domain_violations,
    )
    violation_dfs = [check(spark, source).drop("id_count") for check in checks]
    examples = map_concurrently(
        spark, lambda violations: violations.first(), violation_dfs
    )
    errors = [f"{check.__name__}: {row}" for check, row in zip(checks, examples) if row]
    if errors:
        raise constraints.IntegrityError("; ".join(errors))
