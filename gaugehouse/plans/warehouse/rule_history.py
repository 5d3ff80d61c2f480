"""Merging amendments into the effective-dated threshold rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import first_matching_label, is_true
from gaugehouse.operators.constraints import is_orphan, with_reason
from gaugehouse.operators.versions import get_arrival_order, last_per_key
from gaugehouse.sources.quarantine import append_to_quarantine
from gaugehouse.sources.schemas import RULE_CHANGE, STATION, STATION_RULE
from gaugehouse.sources.tables import Tables, publish_table
from gaugehouse.sources.workspace import new_work_folder

RULE_KEY = list(STATION_RULE.primary_key)
THRESHOLD_COLUMNS = ("riverbed_level_m_msl", "bank_level_m_msl", "rule_version")


def rule_history_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the pending amendments and withdrawals, then publish and return the resulting rules.

    Changes with a missing key, an unknown station or invalid thresholds are quarantined.
    """
    tables = Tables(spark, source)
    target = target or new_work_folder(spark, "rules")
    is_bed_below_bank = is_true(F.expr(STATION_RULE.checks["bed_below_bank"]))
    reject_conditions = {
        "missing_key": F.col("station_id").isNull() | F.col("effective_from").isNull(),
        "unknown_station": is_orphan(STATION),
        "bad_thresholds": ~is_true(F.col("withdrawn")) & ~is_bed_below_bank,
    }
    changes = with_reason(tables[RULE_CHANGE], RULE_CHANGE, tables, reject_conditions)
    append_to_quarantine(changes.filter("reason IS NOT NULL"), target, RULE_CHANGE)
    merged_rules = apply_rule_changes(
        tables[STATION_RULE], changes.filter("reason IS NULL")
    )
    return publish_table(merged_rules, target, STATION_RULE.name)


def apply_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each rule's last received change, and record the outcome in ``merge_action``.

    For amended stations, each rule's ``effective_to`` is reset to the next rule's start, so there
    are no gaps or overlaps. Other stations' periods are unchanged.
    """
    thresholds = F.struct(*THRESHOLD_COLUMNS)
    existing_rules = rules.distinct().select(
        *RULE_KEY, "effective_to", thresholds.alias("old")
    )
    latest_changes = last_per_key(
        changes, RULE_KEY, get_arrival_order(RULE_CHANGE)
    ).select(*RULE_KEY, "withdrawn", thresholds.alias("new"))
    station_window = Window.partitionBy("station_id")
    next_start = F.lead("effective_from").over(station_window.orderBy("effective_from"))
    merge_action = first_matching_label(
        {"kept": F.col("new").isNull(), "inserted": F.col("old").isNull()},
        otherwise="updated",
    )
    return (
        existing_rules.join(latest_changes, RULE_KEY, "full")
        .withColumn("is_amended", F.count("new").over(station_window) > 0)
        .filter(~is_true(F.col("withdrawn")))
        .withColumns(
            {
                "effective_to": F.when(F.col("is_amended"), next_start).otherwise(
                    F.col("effective_to")
                ),
                "thresholds": F.coalesce("new", "old"),
            }
        )
        .select(
            *RULE_KEY,
            "effective_to",
            "thresholds.*",
            merge_action.alias("merge_action")
        )
    )
