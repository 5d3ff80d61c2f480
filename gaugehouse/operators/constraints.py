"""Row-level predicates and violation queries for declared table constraints.

SQL semantics apply: a check that evaluates to null passes, a null foreign key passes, and strings
are compared exactly.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import format_iso_timestamp
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.joins import is_hot_key, join_dimension
from gaugehouse.sources.schemas import TIMESTAMP_TYPE, TableSpec
from gaugehouse.sources.tables import Tables


class IntegrityError(Exception):
    """Raised when data violates a constraint and is therefore not published."""


def has_missing_required_value(spec: TableSpec, strict: bool = True) -> Column:
    """Return a predicate for rows with a null in any required column."""
    return _any_of(F.col(name).isNull() for name in spec.required_columns(strict))


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return a predicate for rows with a string that exceeds its column's maximum length."""
    return _any_of(
        F.length(field.name) > field.max_length
        for field in spec.fields
        if field.max_length
    )


def violates_check(spec: TableSpec) -> Column:
    """Return a predicate for rows that violate any of the table's check constraints."""
    return _any_of(~F.expr(condition) for condition in spec.checks.values())


def is_orphan(*parents: TableSpec) -> Column:
    """Return a predicate for rows with an unmatched foreign key to any of ``parents``.

    For use with :func:`with_reason`.
    """
    return _any_of(
        F.col(parent.id_column).isNotNull() & F.col(_match_flag_name(parent)).isNull()
        for parent in parents
    )


def with_reason(
    rows: DataFrame, spec: TableSpec, parents: Tables, faults: Mapping[str, Column]
) -> DataFrame:
    """Add a ``reason`` column naming the first matching entry in ``faults``, or null if none match."""
    joined_df = rows
    for parent in spec.parents:
        parent_keys_df = parents[parent].select(
            parent.id_column, F.lit(True).alias(_match_flag_name(parent))
        )
        joined_df = join_dimension(
            joined_df,
            parent_keys_df,
            parent.id_column,
            "left",
            spread_by=spec.primary_key[-1],
        )
    return joined_df.select(*rows.columns, first_matching_label(faults).alias("reason"))


def format_primary_key(spec: TableSpec) -> Column:
    """Format a row's primary key as a ``|``-delimited string."""
    parts = [
        (
            format_iso_timestamp(field.name)
            if field.data_type == TIMESTAMP_TYPE
            else F.col(field.name).cast("string")
        )
        for field in spec.fields
        if field.name in spec.primary_key
    ]
    return F.concat_ws("|", *parts).alias("key_text")


def find_duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find duplicate key values, with their ``row_count``."""
    return _count_by(rows, *key_columns).filter("row_count > 1")


def find_primary_key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find primary key values that are duplicated or contain a null."""
    has_null_key = _any_of(F.col(name).isNull() for name in spec.primary_key)
    violations_df = _count_by(rows, *spec.primary_key).filter(
        (F.col("row_count") > 1) | has_null_key
    )
    return violations_df.select(format_primary_key(spec), "row_count")


def find_unique_key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate unique key values. An ``id_count`` of 1 means the duplicates share one id.

    Both counts use a single shuffle by key. Only the rows of hot keys are pre-aggregated by id.
    """
    is_hot = is_hot_key(rows, spec.unique_key)
    count_exprs = F.count("*").alias("row_count"), F.count_distinct(
        spec.id_column
    ).alias("id_count")
    split_dfs = rows.filter(~is_hot).repartition(*spec.unique_key), rows.filter(is_hot)
    counts_df = union_by_name(
        df.groupBy(*spec.unique_key).agg(*count_exprs) for df in split_dfs
    )
    return counts_df.filter("row_count > 1")


def find_foreign_key_violations(
    rows: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Find foreign key values with no parent row. Aggregating first keeps the join small."""
    key_counts_df = _count_by(rows.filter(F.col(column).isNotNull()), column)
    return key_counts_df.join(parent_df, column, "left_anti").select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("missing_value"),
        "row_count",
    )


def find_not_null_violations(
    rows: DataFrame, spec: TableSpec, strict: bool = True
) -> DataFrame:
    """Find rows with nulls in required columns, and list those columns."""
    null_column_names = [
        F.when(F.col(name).isNull(), name) for name in spec.required_columns(strict)
    ]
    null_columns = F.concat_ws(",", *null_column_names).alias("null_columns")
    return _count_by(
        rows.filter(has_missing_required_value(spec, strict)),
        format_primary_key(spec),
        null_columns,
    )


def find_check_violations(
    rows: DataFrame, spec: TableSpec, check_name: str
) -> DataFrame:
    """Find rows that violate the named check constraint."""
    return _count_by(
        rows.filter(~F.expr(spec.checks[check_name])),
        format_primary_key(spec),
        "station_id",
    )


def find_length_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find string values that exceed their column's maximum length."""
    length_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.length(field.name).alias("actual_length"),
            F.lit(field.max_length).alias("allowed_length"),
        )
        for field in spec.fields
        if field.max_length
    ]
    return (
        rows.filter(exceeds_max_length(spec))
        .select(format_primary_key(spec), F.inline(F.array(*length_structs)))
        .filter("actual_length > allowed_length")
        .distinct()
    )


def _count_by(rows: DataFrame, *group_columns: Column | str) -> DataFrame:
    return rows.groupBy(*group_columns).agg(F.count("*").alias("row_count"))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _match_flag_name(parent: TableSpec) -> str:
    return f"_found_{parent.name}"
