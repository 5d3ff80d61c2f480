"""Parse raw source files into typed readings, as configured in ``feed_mapping``.

Staging keeps one file-level row per file, as line 1, alongside its data lines. A single pass over
the raw bytes therefore also reports the status of files that produced no data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.charsets import try_decode
from gaugehouse.functions.clock import MINUTE, add_steps
from gaugehouse.functions.feed_fields import (
    parse_time,
    parse_scaled_decimal,
    compile_time_format,
)
from gaugehouse.functions.scalars import ascii_upper, first_matching_label, is_true
from gaugehouse.operators.frames import spread
from gaugehouse.operators.joins import broadcast_if_small, join_dimension
from gaugehouse.operators.readings import join_quality_flags
from gaugehouse.sources.schemas import FEED_MAPPING, QUALITY_FLAG, READINGS, STATION
from gaugehouse.sources.tables import Tables

FIELD_ROLES = ("station", "time", "value", "quality")
TEXT_COLUMNS = tuple(f"{role}_text" for role in FIELD_ROLES)
FILE_COLUMNS = ("dataset_id", "feed_code", "file_state", "byte_count")
OBSERVATION_COLUMNS = (
    "dataset_id",
    "line_no",
    "reading_kind",
    "station_id",
    "observed_at",
    "reading_value",
    "quality_code",
)
LINES_PER_BLOCK = 2000


def split_files_into_lines(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decode files and extract the four fields mapped by the feed from each non-empty line.

    Lines are repartitioned in blocks so that one very large file does not cause task skew.
    """
    lines = F.col("lines")
    line = F.col("line")
    fields = F.col("fields")
    blocks = F.transform(
        F.sequence(F.lit(1), F.size(lines), F.lit(LINES_PER_BLOCK)),
        lambda start: F.slice(lines, start, LINES_PER_BLOCK),
    )
    staged_blocks = F.when(F.col("file_state") == "staged", blocks)
    line_no = F.col("block_no").cast("bigint") * LINES_PER_BLOCK + F.col("offset") + 1
    trimmed_fields = [
        F.trim(F.get(fields, F.col("places")[index]))
        for index in range(len(FIELD_ROLES))
    ]
    field_values = [
        F.when(F.col("well_formed"), F.nullif(text, F.lit("")))
        for text in trimmed_fields
    ]
    return (
        _decode_files(files, feeds)
        .select(
            *FILE_COLUMNS,
            "separator",
            "width",
            "places",
            F.posexplode_outer(staged_blocks).alias("block_no", "block"),
        )
        .transform(spread, "dataset_id", "block_no")
        .select("*", F.posexplode_outer("block").alias("offset", "line"))
        .withColumn("line_no", F.coalesce(line_no, F.lit(1)))
        .filter(~is_data_line() | (line != ""))
        .withColumn("fields", F.split(line, F.col("separator")))
        .withColumn("well_formed", F.size(fields) == F.col("width"))
        .withColumns(dict(zip(TEXT_COLUMNS, field_values)))
        .select(*FILE_COLUMNS, "line_no", "line", "well_formed", *TEXT_COLUMNS)
    )


def parse_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Parse split lines into readings, normalized to the warehouse's units and time zone.

    Invalid lines get a ``reject_reason`` and keep their raw text in ``rejected_line``.
    """
    feeds = tables[FEED_MAPPING].withColumn(
        "time_layout", compile_time_format(F.col("time_pattern"))
    )
    stations = (
        tables[STATION]
        .groupBy("station_code")
        .agg(F.min("station_id").alias("station_id"))
    )
    value_text = F.col("value_text")
    is_missing = F.col("is_missing")
    reject_reason = F.col("reject_reason")
    source_time = parse_time(F.col("time_text"), F.col("time_layout"))
    tz_shift_minutes = defaults.UTC_OFFSET_MINUTES - F.col("utc_offset_minutes")
    parsed_lines = (
        lines.join(broadcast_if_small(feeds), "feed_code", "left")
        .withColumns(
            {
                "station_code": ascii_upper(F.col("station_text")),
                "quality_code": ascii_upper(F.col("quality_text")),
                "observed_at": add_steps(source_time, tz_shift_minutes, MINUTE),
                "is_missing": value_text.isNull()
                | is_true(F.array_contains("missing_markers", value_text)),
            }
        )
        .withColumn(
            "amount",
            F.when(~is_missing, parse_scaled_decimal(value_text, F.col("unit_factor"))),
        )
        .withColumn("reading_value", _round_to_table_precision(F.col("amount")))
    )
    with_station_id = join_dimension(
        parsed_lines, stations, "station_code", "left", spread_by="line_no"
    )
    reject_conditions = {
        "malformed": ~F.col("well_formed"),
        "bad_time": F.col("observed_at").isNull(),
        "bad_value": ~is_missing & F.col("reading_value").isNull(),
        "unknown_station": F.col("station_id").isNull(),
        "unknown_quality": F.col("usable_for_report").isNull(),
    }
    return (
        join_quality_flags(with_station_id, tables[QUALITY_FLAG], "left")
        .withColumn(
            "reject_reason",
            F.when(is_data_line(), first_matching_label(reject_conditions)),
        )
        .select(
            *dict.fromkeys([*FILE_COLUMNS, *OBSERVATION_COLUMNS]),
            "vertical_datum",
            "reject_reason",
            F.when(reject_reason.isNotNull(), F.col("line")).alias("rejected_line"),
        )
    )


def is_data_line() -> Column:
    """Check whether a row is a data line rather than the file-level row."""
    return F.col("line_no") > 1


def is_accepted() -> Column:
    """Check whether a parsed line is a data line that passed validation."""
    return is_data_line() & F.col("reject_reason").isNull()


def accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Keep the parsed data lines that passed validation."""
    return parsed_lines.filter(is_accepted()).select(
        *OBSERVATION_COLUMNS, "vertical_datum"
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Keep the rejected lines, with their reject reason and raw text."""
    rejected = parsed_lines.filter(F.col("reject_reason").isNotNull())
    return rejected.select(*OBSERVATION_COLUMNS, "reject_reason", "rejected_line")


def list_unreadable_files(lines: DataFrame) -> DataFrame:
    """List the files that could not be split into lines, with the ``reason``."""
    unreadable = lines.filter("file_state != 'staged'")
    return unreadable.select("dataset_id", F.col("file_state").alias("reason"))


def _decode_files(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each file's decoded lines, the header positions of the four fields, and its state."""
    lines, header = F.col("lines"), F.col("header")
    text = try_decode(F.col("file_bytes"), F.col("file_encoding"))
    first_line = F.regexp_replace(F.get(lines, 0), r"\A\x{FEFF}", "")
    header_names = F.transform(
        F.split(first_line, F.col("separator")), lambda name: ascii_upper(F.trim(name))
    )
    field_positions = [
        F.array_position(header, ascii_upper(F.col(f"{role}_field"))).cast("int") - 1
        for role in FIELD_ROLES
    ]
    error_conditions = {
        "unknown_feed": F.col("file_encoding").isNull(),
        "undecodable": lines.isNull(),
        "bad_header": F.array_min("places") < 0,
    }
    return (
        files.join(broadcast_if_small(feeds), "feed_code", "left")
        .withColumns(
            {
                "byte_count": F.octet_length("file_bytes").cast("bigint"),
                "lines": F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"),
                "separator": F.regexp_replace("field_separator", r"\p{Punct}", r"\\$0"),
            }
        )
        .withColumn("header", header_names)
        .withColumns({"width": F.size(header), "places": F.array(*field_positions)})
        .withColumn(
            "file_state", first_matching_label(error_conditions, otherwise="staged")
        )
    )


def _round_to_table_precision(value: Column) -> Column:
    """Round to the precision of the reading's target table, returning null on overflow."""
    casts_by_kind = [
        F.when(
            F.col("reading_kind") == spec.kind,
            value.try_cast(spec.type_of(spec.measure)),
        )
        for spec in READINGS
    ]
    return F.coalesce(*casts_by_kind)
