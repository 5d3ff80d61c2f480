"""Join water levels to their station's effective-dated threshold rules."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.runs import station_time_window
from gaugehouse.operators.versions import last_per_key

RuleMatch = Literal["interval", "started"]


def is_effective_at(time: str) -> Column:
    """Check whether ``time`` is in ``[effective_from, effective_to)``; a null end is unbounded."""
    not_ended = F.col("effective_to").isNull() | (F.col(time) < F.col("effective_to"))
    return (F.col("effective_from") <= F.col(time)) & not_ended


def join_rules(
    levels: DataFrame,
    rules: DataFrame,
    match: RuleMatch = "interval",
    how: str = "inner",
    time: str = "observed_at",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join levels to their station's rules, producing one row per matching rule.

    ``interval`` matches the rules effective at the level's time. ``started`` matches every rule
    that has started by then, even if it has expired. See :func:`join_dimension` for ``traffic``.
    """
    conditions = {
        "interval": is_effective_at(time),
        "started": F.col("effective_from") <= F.col(time),
    }
    return join_dimension(
        levels,
        rules,
        how=how,
        condition=conditions[match],
        spread_by=time,
        traffic=traffic,
    )


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Drop duplicate rules and rules with an empty or inverted effective period."""
    return rules.filter(is_effective_at("effective_from")).distinct()


def resolve_rule_overlaps(rules: DataFrame) -> DataFrame:
    """Split rules into non-overlapping periods, giving precedence to the latest-starting rule.

    A rule becomes effective again when a later, shorter one ends. Resolving overlaps on the small
    rules table means each level matches at most one period, so the fact table needs no ranking.
    """
    rules = filter_valid_rules(rules)
    starts = rules.withColumn("moment", F.col("effective_from"))
    ends = rules.select("station_id", F.col("effective_to").alias("moment")).dropna()
    active_at_ends = join_rules(
        ends, _filter_overlapping_rules(rules), how="left", time="moment"
    )
    candidates = union_by_name([starts, active_at_ends]).repartition("station_id")
    return (
        last_per_key(candidates, ["station_id", "moment"], ["effective_from"])
        .withColumn(
            "effective_to", F.lead("moment").over(station_time_window("moment"))
        )
        .filter(F.col("effective_from").isNotNull())
        .withColumn("effective_from", F.col("moment"))
        .select(rules.columns)
    )


def _filter_overlapping_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules that overlap another, as only these can remain effective when a rule ends.

    This avoids pairwise comparisons for a rule history without overlaps, however long it is.
    """
    window = station_time_window("effective_from")
    end = F.coalesce("effective_to", to_timestamp_ntz(datetime.max))
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end > F.col("effective_from")) | (
        end > F.lead("effective_from").over(window)
    )
    return rules.withColumn("overlaps", overlaps).filter("overlaps").drop("overlaps")
