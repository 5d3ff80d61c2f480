"""Gap-filled rain data: a regular time grid, an antecedent rain index and a daily map."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import (
    QUARTER_HOUR,
    add_steps,
    count_slots,
    steps_between,
)
from gaugehouse.functions.geo import grid_cell_columns
from gaugehouse.functions.scalars import first_matching_label, is_true
from gaugehouse.functions.situation import null_if_unusable
from gaugehouse.operators import kernels
from gaugehouse.operators.frames import spread
from gaugehouse.operators.readings import (
    full_rain_days,
    get_valid_rain,
    aggregate_rain_by_hour,
    join_quality_flags,
)
from gaugehouse.operators.runs import forward_fill_hours
from gaugehouse.operators.versions import get_arrival_order
from gaugehouse.sources.schemas import QUALITY_FLAG, RAINFALL, STATION
from gaugehouse.sources.tables import Tables

# Map extent as grid cell indices, in tenths of a degree north and east.
MAP_ROWS = range(90, 170)
MAP_COLUMNS = range(985, 1045)


def rainfall_regular_grid(
    spark: SparkSession,
    source: str,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Return one row per registered station and 15-minute slot in the period.

    Each slot is ``measured``, ``missing`` or ``unusable`` based on its last received reading, or
    ``absent`` if it has none. Rainfall is null unless measured, so gaps are not mistaken for zero.
    """
    tables = Tables(spark, source).observed_between(start, end)
    latest = F.max(
        F.struct(*get_arrival_order(RAINFALL), "quality_code", "rainfall_mm")
    )
    slot_readings = (
        tables[RAINFALL]
        .distinct()
        .groupBy(
            "station_id",
            steps_between(start, "observed_at", QUARTER_HOUR).alias("slot"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            latest.quality_code.alias("quality_code"),
            latest.rainfall_mm.alias("rainfall_mm"),
        )
    )
    slot_indices = F.sequence(
        F.lit(0), F.lit(count_slots(start, end, QUARTER_HOUR) - 1)
    )
    stations = spread(tables[STATION], "station_id")
    grid = stations.select("station_id", F.explode(slot_indices).alias("slot"))
    is_usable = F.col("usable_for_report")
    rain = F.col("rainfall_mm")
    state_conditions = {
        "absent": F.col("reading_count").isNull(),
        "unusable": ~is_true(is_usable),
        "missing": rain.isNull(),
    }
    slots = grid.join(slot_readings, ["station_id", "slot"], "left")
    return join_quality_flags(slots, tables[QUALITY_FLAG], "left").select(
        "station_id",
        add_steps(start, F.col("slot"), QUARTER_HOUR).alias("slot_start"),
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
        first_matching_label(state_conditions, otherwise="measured").alias(
            "slot_state"
        ),
        null_if_unusable(rain, is_usable).alias("rainfall_mm"),
    )


def antecedent_rain_index(
    spark: SparkSession, source: str, decay: float = 0.98, ceiling_mm: float = 100.0
) -> DataFrame:
    """Compute an hourly antecedent rain (ground wetness) index for each gauge.

    Each step decays the index, adds the hour's rain and caps it at ``ceiling_mm``. The cap makes
    the recurrence nonlinear, so Spark sorts the hours and an Arrow kernel scans them in order.
    """
    hours = forward_fill_hours(
        aggregate_rain_by_hour(get_valid_rain(Tables(spark, source))), "report_hour"
    )
    observed_rain = F.when(F.col("hours_since") == 0, F.col("rainfall_1h_mm"))
    series = hours.select(
        "station_id",
        "report_hour",
        observed_rain.alias("rainfall_1h_mm"),
        F.coalesce(observed_rain.cast("double"), F.lit(0.0)).alias("rain"),
    )
    return (
        series.sortWithinPartitions("station_id", "report_hour")
        .mapInArrow(
            lambda batches: kernels.accumulate_wetness(decay, ceiling_mm, batches),
            f"{series.schema.toDDL()}, wetness_mm double",
        )
        .drop("rain")
    )


def rain_map_fill(spark: SparkSession, source: str) -> DataFrame:
    """Build a daily rain map, iteratively filling ungauged cells from their neighbours.

    Spark aggregates the readings to one value per cell and day. Each day's map has a fixed size
    and is filled in one task. ``fill_round`` is a cell's grid distance from the nearest gauge.
    """
    tables = Tables(spark, source)
    height = len(MAP_ROWS)
    width = len(MAP_COLUMNS)
    row, column = F.col("row"), F.col("column")
    cell_y, cell_x = grid_cell_columns()
    stations_in_bounds = (
        tables[STATION]
        .withColumns(
            {"row": cell_y - MAP_ROWS.start, "column": cell_x - MAP_COLUMNS.start}
        )
        .filter(row.between(0, height - 1) & column.between(0, width - 1))
    )
    return (
        full_rain_days(get_valid_rain(tables))
        .join(stations_in_bounds, "station_id")
        .groupBy("rain_date", "row", "column")
        .agg((F.sum("rainfall_mm").cast("double") / F.count("*")).alias("rain_mm"))
        .groupBy("rain_date")
        .applyInArrow(
            lambda gauged_cells: kernels.fill_grid_from_neighbours(
                height, width, gauged_cells
            ),
            "rain_date date, row int, column int, fill_round int, rain_mm double",
        )
        .select(
            "rain_date",
            (row + MAP_ROWS.start).alias("cell_y"),
            (column + MAP_COLUMNS.start).alias("cell_x"),
            "fill_round",
            "rain_mm",
        )
    )
