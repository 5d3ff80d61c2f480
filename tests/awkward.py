"""Synthetic edge-case data for a small gauge network, with far more bad records than real data.

Readings run from 2024-03-07 to 2024-03-10, spanning the default cutoff, a rolling-total block
boundary and a daylight saving transition. Values are drawn from short lists so that ties and
exact boundary values are common.
"""

import hashlib
from datetime import date, timedelta
from random import Random

from tests.builders import (
    make_rule_change,
    at,
    feed,
    make_station_change,
    level,
    quality_flag,
    rain,
    rule,
    station,
)

HOUR_OFFSETS = range(-76, 12)
# Synthetic adversarial names that exercise quoting and escaping.
EDGE_CASE_NAMES = [
    "O'Hara's ''weir''",
    "back\\slash\\",
    "two\r\nlines",
    "NULL",
    "",
    "');\nINSERT dbo.station (station_id) VALUES\n(99);\nGO\n",
    "(1,'a'),\n(2,N'b');\n",
    "🌊" * 200,
    "น้ำ" * 70,
]
FEEDS = [
    feed(),
    feed(
        "thai",
        reading_kind="level",
        file_encoding="TIS-620",
        field_separator="|",
        station_field="จุดวัด",
        value_field="ระดับ ซม.",
        time_pattern="dd/MM/yyyy HH:mm",
        unit_factor="0.01",
        missing_markers=["ขาด", "-999"],
        vertical_datum="VD1968",
    ),
    feed(
        "wide",
        file_encoding="UTF-16LE",
        field_separator="\t",
        value_field="Rain (in)",
        time_pattern="yyyyMMddHHmm",
        utc_offset_minutes=0,
        unit_factor="25.4",
        missing_markers=[],
    ),
    feed(
        "feet",
        reading_kind="level",
        field_separator="\\",
        utc_offset_minutes=-210,
        unit_factor="0.3048",
        vertical_datum="VD2003",
    ),
]
TIME_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "dd/MM/yyyy HH:mm": "%d/%m/%Y %H:%M",
    "yyyyMMddHHmm": "%Y%m%d%H%M",
}
# Synthetic raw values: valid numbers, rounding ties, boundary and overflow values, malformed input.
VALUE_TEXTS = [
    *["0", "1", "2.5", "600", "-0.005", "0.005", "0.05", "-0", "0" * 50 + "7", " 3 "],
    *["0.004" + "9" * 50, "0.000196850393700787401574803149606299212598425196851"],
    *["999999.994", "999999.995", "999999.94", "999999.95", "9" * 19, "9" * 60],
    *[
        "",
        "NA",
        "na",
        "-999",
        "+1",
        "1e3",
        ".5",
        "5.",
        "1.2.3",
        "--1",
        "1 2",
        "๕",
        "1\r",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table except the lookup tables, keyed by table name."""
    rng = Random(seed)
    files = _files(rng)
    retractions = [level(at(hour), flag=None, received_at=at(0)) for hour in (-70, -69)]
    return {
        "station": _generate_stations(),
        "station_rule": _add_duplicates(rng, _generate_rules(rng), share=0.1),
        "rule_change": _add_duplicates(rng, _generate_rule_changes(rng), share=0.2),
        "rainfall_15min": _inject_anomalies(
            rng, _generate_rain(rng), rain, "rainfall_mm"
        ),
        "water_level_hourly": _inject_anomalies(
            rng, _generate_levels(rng), level, "water_level_m_msl"
        )
        + retractions,
        "feed_mapping": FEEDS,
        "raw_file": files,
        "dataset_manifest": _add_duplicates(
            rng, _generate_manifest(rng, files), share=0.2
        ),
        "station_change": [
            make_station_change(77, cancelled=True, received_at=None),
            make_station_change(77),
            make_station_change(None),
        ]
        * 2,
        "quality_flag_change": [quality_flag("v"), quality_flag("P", usable=False)],
    }


def _generate_stations() -> list[dict]:
    station_overrides = [
        {},
        {"province_code": "20", "latitude": "13.8"},
        {"province_code": "30", "basin_code": "02", "latitude": "13.7"},
        {"station_code": "G1", "agency_code": "B", "longitude": "100.699999"},
        {"vertical_datum": "VD2003", "latitude": 0, "longitude": 0},
        {"latitude": "-0.05", "longitude": "-179.99"},
        {"latitude": "16.999999", "longitude": "98.5"},
        {"basin_code": None},
        {"province_code": "10 "},
        {"agency_code": "ag"},
        {"station_code": "x" * 21},
        {"station_code": "g12", "basin_code": None, "agency_code": None},
    ]
    return [
        station(
            station_id,
            station_name_th=EDGE_CASE_NAMES[station_id % len(EDGE_CASE_NAMES)],
        )
        | overrides
        for station_id, overrides in enumerate(station_overrides, start=1)
    ]


def _generate_rules(rng: Random) -> list[dict]:
    thresholds = [(4, 8)] * 6 + [
        (4, 6),
        (8, 4),
        (6, 6),
        (None, 7),
        (4, None),
        ("6.999", 7),
    ]
    rules = [rule(station_id) for station_id in (1, 2, 3, 4, 8, 9)]
    for station_id in [*range(1, 11), 77]:
        for start in rng.sample(range(-80, 12, 8), rng.randint(1, 4)):
            duration = rng.choice([None, None, -8, 0, 8, 8, 16, 20])
            riverbed, bank = rng.choice(thresholds)
            rules.append(
                rule(
                    station_id,
                    at(start),
                    None if duration is None else at(start + duration),
                    riverbed_level_m_msl=riverbed,
                    bank_level_m_msl=bank,
                    rule_version=rng.choice(["a", "b", "c", "d", None, "v" * 41]),
                )
            )
    return rules


def _generate_rule_changes(rng: Random) -> list[dict]:
    return [
        make_rule_change(
            rng.choice([1, 2, 3, 4, 5, 6, 12, 77, None]),
            rng.choice([None, *[at(start) for start in range(-80, 12, 8)]]),
            bank_level_m_msl=rng.choice([7, 9, 10, 4, None]),
            withdrawn=rng.choice([False, False, None, True]),
            received_at=rng.choice([None, at(0), at(0), at(1)]),
        )
        for _ in range(90)
    ]


def _generate_rain(rng: Random) -> list[dict]:
    rows = []
    for station_id in [*range(1, 10), 77]:
        for hour in HOUR_OFFSETS:
            is_wet = station_id != 3 and (hour + station_id % 3) % 16 < 9
            amounts = [0, "0.5", "1.25", "1.25", 5, 10] if is_wet else [0]
            minutes = [] if rng.random() < 0.03 else [0, 15, 30, 45]
            rows += [
                rain(at(hour, m), rng.choice(amounts), station_id=station_id)
                for m in minutes
            ]
    burst_times = [
        at(rng.randrange(-30, -20), seconds=rng.randrange(0, 3600, 20))
        for _ in range(400)
    ]
    return rows + [
        rain(time, rng.choice([0, "0.01", "999999.99"])) for time in burst_times
    ]


def _generate_levels(rng: Random) -> list[dict]:
    heights = [
        "-0.001",
        "3.9",
        "4.4",
        "4.401",
        "5.2",
        "5.7",
        "6.8",
        "6.801",
        "7.8",
        8,
        "8.001",
        9,
    ]
    rows = []
    for station_id in [*range(1, 12), 77]:
        height, datum = 6, "VD1968"
        for hour in HOUR_OFFSETS:
            if rng.random() < 0.5:
                height = rng.choice(heights)
            if rng.random() < (0.04 if datum == "VD1968" else 0.3):
                datum = rng.choice(
                    ["VD1968", "VD1968", "VD2003", "vd1968", None, "d" * 21]
                )
            if (hour + station_id) % 50 >= station_id % 8:
                discharge = (
                    rng.choice([0, 5, 5, "12.34", 80, -1, None])
                    if station_id != 2
                    else 7
                )
                overrides = {
                    "station_id": station_id,
                    "vertical_datum": datum,
                    "discharge_cms": discharge,
                }
                rows.append(level(at(hour), height, **overrides))
    return rows


def _inject_anomalies(
    rng: Random, rows: list[dict], make_row, value_column: str
) -> list[dict]:
    """Add late arrivals, corrections, invalid values and duplicates, then shuffle the rows."""
    anomalies = [
        *[
            {name: None}
            for name in ("station_id", "observed_at", "received_at", value_column)
        ],
        *[
            {"quality_code": code}
            for code in ("P", "P", "E", "S", "M", None, "", "v", "V ")
        ],
        {"station_id": None, "observed_at": None},
        {value_column: -999},
        {value_column: "9999.99"},
    ]
    id_column = next(iter(rows[0]))
    for _ in range(len(rows) // 8):
        new_id = make_row(None)[id_column] * rng.choice([1, 1, -1])
        rows.append(
            rng.choice(rows) | {id_column: new_id, value_column: rng.choice([0, 5, 9])}
        )
    for row in rows:
        if rng.random() < 0.2:
            delay_minutes = rng.choice([-30, 20, 21, 35, 36, 80, 81, 95, 600, 3000])
            row["received_at"] = row["observed_at"] + timedelta(minutes=delay_minutes)
        if rng.random() < 0.01:
            row["observed_at"] += timedelta(seconds=rng.choice([1, 60, 899]))
        if rng.random() < 0.09:
            row |= rng.choice(anomalies)
    return _add_duplicates(rng, rows, share=0.03)


def _add_duplicates(rng: Random, rows: list[dict], share: float) -> list[dict]:
    rows = rows + rng.choices(rows, k=round(share * len(rows))) + rows[:1] * 2
    return rng.sample(rows, len(rows))


def _files(rng: Random) -> list[dict]:
    contents = [
        (feed_config["feed_code"], _generate_file_bytes(rng, feed_config))
        for feed_config in FEEDS * 4
    ]
    valid_bytes = contents[0][1]
    # Synthetic files that are deliberately corrupt or otherwise edge cases.
    contents += [
        ("plain", valid_bytes),
        ("unheard-of", valid_bytes),
        (None, valid_bytes),
        ("plain", b""),
        ("wide", b""),
        ("plain", b"site,time,value,flag\r\n"),
        ("plain", b"\nsite,time,value,flag\nG1,x,1,V"),
        ("plain", b"site,time,amount,flag\nG1,x,1,V"),
        ("plain", valid_bytes + b"\xff"),
        ("plain", valid_bytes + b"\xed\xa0\x80"),
        ("thai", contents[1][1] + b"\xdb"),
        ("wide", contents[2][1] + b"x"),
        ("wide", contents[2][1] + b"\x00\xd8a\x00"),
        ("wide", contents[2][1] + "\n🌊\t\t\t\t".encode("UTF-16LE")),
    ]
    return [
        {"dataset_id": f"file-{index}", "feed_code": feed_code, "file_bytes": content}
        for index, (feed_code, content) in enumerate(contents)
    ]


def _generate_file_bytes(rng: Random, feed_config: dict) -> bytes:
    roles = rng.sample(["station", "time", "value", "quality"], 4) + ["value"]
    field_names = [feed_config[f"{role}_field"] for role in roles]
    header = [rng.choice([name, name.upper(), f" {name}  "]) for name in field_names]
    lines = [header]
    for _ in range(120):
        time = at(rng.randrange(-3, 14)).strftime(
            TIME_FORMATS[feed_config["time_pattern"]]
        )
        invalid_times = [
            time[:-2] + "60",
            time.replace("03", "13"),
            time[1:],
            time.replace("2", "๒"),
            "",
        ]
        choices = {
            "station": ["G1", "G1", "g2", " G3", "G11", "G12", "G99", ""],
            "time": [time] * 25 + invalid_times,
            "value": VALUE_TEXTS,
            "quality": ["V", "V", "V", "p", "S", "X", ""],
        }
        fields = [rng.choice(choices[role]) for role in roles]
        lines.append(
            rng.choice([fields] * 25 + [[], [" "], fields[1:], [*fields, ""], header])
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(feed_config["field_separator"].join(line) for line in lines)
    bom = (
        "" if feed_config["file_encoding"] == "TIS-620" else rng.choice(["", "\N{BOM}"])
    )
    return (bom + text + rng.choice(["", line_ending])).encode(
        feed_config["file_encoding"]
    )


def _generate_manifest(rng: Random, files: list[dict]) -> list[dict]:
    entries = [{"dataset_id": "lost", "sha256": "00"}, {"sha256": "00"}, {}]
    for file in files:
        digest = hashlib.sha256(file["file_bytes"]).hexdigest()
        entries += [
            {
                "dataset_id": file["dataset_id"],
                "sha256": rng.choice([digest, digest.upper(), None, "", "0" * 64]),
                "retrieved_at": rng.choice([None, date(2024, 3, 9), date(2024, 3, 10)]),
                "source_url": rng.choice([None, "https://gauges.example/a,b"]),
                "license": rng.choice([None, "", ' "open" ', *EDGE_CASE_NAMES]),
                "data_owner": rng.choice([None, "AG", "กรม"]),
                "status": rng.choice([None, "", "null", "#draft"]),
            }
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]
    return entries
