"""Edge-case input tables that have valid keys but violate every other data quality expectation.

All data is synthetic, including the corrupted values and error pages.
"""

import random
from datetime import datetime, timedelta

from gridlume.functions.clock import BLOCK_HOURS, EPOCH
from gridlume.schema import HEADERS
from tests.rows import DAY, HOUR, INF, NAN

BLOCK_BOUNDARY = EPOCH + 200 * BLOCK_HOURS * HOUR

# Starts of three-day periods covering the Gregorian calendar cutover, the far future, the Unix epoch, the DST gap in
# the test session's time zone, a block boundary and two year boundaries.
_PERIOD_STARTS = [
    datetime(1582, 10, 3),
    datetime(9999, 10, 1),
    datetime(1969, 12, 31),
    datetime(2021, 3, 13),
    BLOCK_BOUNDARY - 2 * DAY,
    datetime(2023, 12, 30),
    datetime(2024, 12, 30),
]
_COUNTRY_BY_ZONE = {
    "IT-1": "Italy",
    "IT-2": "Italy",
    "it-1": "Italy",
    "SE-1": "Sweden",
    "": "São Tó",
    "Ž/😀": "A, b/c",
    " ": "X",
}
_COUNTRY_VARIANTS = [
    None,
    "",
    " ",
    "italy",
    " Italy",
    "Italy ",
    "Itlay",
    "Swede",
    "SA\u0303O  TO\u0301",
    "007",
    "\\N",
    "Y",
]
_COUNTRY_VARIANTS += [
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "__HIVE_DEFAULT_PARTITION__",
    "long" * 100,
]
_EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -35.5,
    1500.0,
    1500.5,
    100.0,
    80.0,
    400.0,
    1e-30,
    9000.0,
]
_RAW_TIMESTAMPS = [
    None,
    "",
    " ",
    "2021-02-30 00:00:00",
    "2021-01-01 25:00:00",
    "2021-01-01 24:00:00",
    "01/02/2021 03:00",
]
_RAW_TIMESTAMPS += [
    "2021-01-01",
    "2021-1-1 1:00:00",
    "2021-01-01 00:00:60",
    "2021-01-01 00:00:00\n",
    "2021-01-01t00:00:00",
]
_RAW_TIMESTAMPS += [
    "2021-01-01 00:00:00+01:00",
    " 2024-02-29T23:59:59Z ",
    "2021-03-14 02:30:00Z",
    HEADERS["ts"],
]
_RAW_NUMBERS = [
    None,
    "",
    " ",
    "12,5",
    "55.1 %",
    "n/a",
    "-",
    "NaN",
    "Infinity",
    "1e39",
    "1f",
    "0x10",
    "١٢",
    "\t5",
    ".",
]
_RAW_NUMBERS += [
    "5\n",
    "1_0",
    " +5 ",
    ".5",
    "5.",
    "-0",
    "1E+2",
    "1e-50",
    "1500",
    "1500.01",
    "100",
    "-1",
    "9" * 19,
]
_DATASETS = [
    "italy",
    "italy",
    "sweden",
    "007",
    "no_country",
    "Italy",
    "",
    "a b/é😀",
    "_x.%41",
]


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, injection_rate: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < injection_rate else value


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for start in _PERIOD_STARTS:
        shared_profile = [round(rng.uniform(100, 500), 2) for _ in range(24)]
        shared_profile_zones = rng.sample(sorted(_COUNTRY_BY_ZONE), 2)
        for zone, country in _COUNTRY_BY_ZONE.items():
            carbon = rng.uniform(200, 450)
            cfe = rng.uniform(60, 95)
            is_cfe_missing = start.year == 2021 and country == "Italy"
            for hour in range(72):
                is_flatline = 44 <= hour < 52 and zone.startswith("IT")
                if not is_flatline:
                    carbon = round(carbon + rng.gauss(0, 12), 2)
                    cfe = round(min(cfe + rng.gauss(0, 2), 100), 2)
                is_clean = hour < 24 or is_flatline
                injection_rate = 0 if is_clean else 0.06
                ts = start + hour * HOUR
                for _ in range(1 if is_clean else rng.choice([0, 1, 1, 1, 1, 2])):
                    uses_shared_profile = hour < 24 and zone in shared_profile_zones
                    rows.append(
                        {
                            "record_id": len(rows),
                            "ts": _maybe_inject_edge_case(
                                rng,
                                ts,
                                [None, ts + timedelta(minutes=59, seconds=59.5)],
                                injection_rate,
                            ),
                            "country": _maybe_inject_edge_case(
                                rng, country, _COUNTRY_VARIANTS
                            ),
                            "zone_id": _maybe_inject_edge_case(
                                rng, zone, [None], injection_rate / 3
                            ),
                            "carbon": (
                                shared_profile[hour]
                                if uses_shared_profile
                                else _maybe_inject_edge_case(
                                    rng, carbon, _EDGE_CASE_VALUES, injection_rate
                                )
                            ),
                            "cfe": (
                                None
                                if is_cfe_missing
                                else _maybe_inject_edge_case(
                                    rng, cfe, _EDGE_CASE_VALUES, injection_rate
                                )
                            ),
                            "data_estimated": rng.choice([True, False, False, None]),
                        }
                    )
    extra_fields_rng = random.Random(0)
    for row in rows:
        row["renewable_percentage"] = _maybe_inject_edge_case(
            extra_fields_rng, extra_fields_rng.uniform(30, 80), _EDGE_CASE_VALUES
        )
        row["data_source"] = _maybe_inject_edge_case(
            extra_fields_rng, "Grid desk", _COUNTRY_VARIANTS, 0.3
        )
    rows.append({"record_id": len(rows), "zone_id": "no times"})
    rows.append({"record_id": len(rows)})
    rows += rng.sample(rows, 60) + rows[30:31] * 500
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    delays = [
        -HOUR,
        0 * HOUR,
        HOUR,
        HOUR,
        48 * HOUR,
        49 * HOUR,
        49 * HOUR + timedelta(microseconds=1),
        30 * DAY,
    ]
    rows = []
    for message_id in range(1500):
        zone, country = rng.choice(list(_COUNTRY_BY_ZONE.items()))
        is_hot_key = message_id % 5 == 0
        ts = (
            _PERIOD_STARTS[-1]
            if is_hot_key
            else rng.choice(_PERIOD_STARTS) + rng.randrange(20, 56) * HOUR
        )
        rows.append(
            {
                "message_id": message_id,
                "published_at": ts + rng.choice(delays),
                "withdrawn": rng.random() < 0.12,
                "ts": _maybe_inject_edge_case(rng, ts, [None, ts + HOUR / 2]),
                "country": _maybe_inject_edge_case(rng, country, _COUNTRY_VARIANTS),
                "zone_id": (
                    "IT-1"
                    if is_hot_key
                    else _maybe_inject_edge_case(rng, zone, [None, "only in the feed"])
                ),
                "carbon": _maybe_inject_edge_case(
                    rng, rng.choice([250.0, 420.5, 700.0]), _EDGE_CASE_VALUES, 0.2
                ),
                "cfe": _maybe_inject_edge_case(rng, 50.0, _EDGE_CASE_VALUES, 0.2),
                "data_estimated": rng.choice([True, False, False, None]),
            }
        )
    rows += rng.sample(rows, 150)
    rng.shuffle(rows)
    return rows


def _generate_raw_fields(rng: random.Random) -> dict:
    return {
        "ts": _maybe_inject_edge_case(
            rng,
            str(rng.choice(_PERIOD_STARTS) + rng.randrange(72) * HOUR),
            _RAW_TIMESTAMPS,
            0.15,
        ),
        "country": _maybe_inject_edge_case(rng, "Italy", _COUNTRY_VARIANTS, 0.2),
        "zone_id": rng.choice([None, *_COUNTRY_BY_ZONE]),
        "carbon": _maybe_inject_edge_case(
            rng, f"{rng.uniform(0, 900):.2f}", _RAW_NUMBERS, 0.25
        ),
        "cfe": _maybe_inject_edge_case(
            rng, f"{rng.uniform(0, 100):.0f}", _RAW_NUMBERS, 0.25
        ),
        "renewable_percentage": None,
        "data_source": rng.choice(_COUNTRY_VARIANTS),
        "data_estimated": rng.choice(["true", "false", "TRUE", " true", "", None]),
    }


def _generate_csv_body(rng: random.Random) -> str:
    def format_field(text: str) -> str:
        is_quoted = set(text) & set(',"') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def format_line(values: list[str | None]) -> str:
        return ",".join(format_field(value or "") for value in values)

    columns = rng.sample(
        list(HEADERS), _maybe_inject_edge_case(rng, len(HEADERS), [5], 0.15)
    )
    columns += _maybe_inject_edge_case(
        rng, [], [["country"], ["Data-source"], ["", "Révision, 😀"]], 0.3
    )
    convert_case = rng.choice([str, str, str.upper])
    lines = [format_line([convert_case(HEADERS.get(name, name)) for name in columns])]
    for _ in range(rng.choice([0, 1, 2, 3, 12])):
        fields = _generate_raw_fields(rng)
        line = format_line([fields.get(name, "7") for name in columns])
        lines.append(
            _maybe_inject_edge_case(
                rng, line, [line + ",", line + '"', "", " ", "\r"], 0.2
            )
        )
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff", "\ufeff\r\n\n"])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_source_files(rng: random.Random) -> list[dict]:
    invalid_bodies = [None, None, "", "", "\ufeff", "\n\r\n", "\r"]
    invalid_bodies += ["<html>busy</html>", '{"status":"queued"}', 'a,"b,c\n1,2']
    rows = [
        {
            "file_id": file_id,
            "dataset": rng.choice(_DATASETS),
            "file_name": f"{rng.randrange(14)}"
            + _maybe_inject_edge_case(rng, ".csv", [".CSV", ".csv.tmp", ""], 0.15),
            "fetched_at": datetime(2023, 1, 1) + rng.randrange(-3, 3) * HOUR,
            "body": _maybe_inject_edge_case(
                rng, _generate_csv_body(rng), invalid_bodies, 0.25
            ),
        }
        for file_id in range(200)
    ]
    rows += [
        {
            **row,
            "file_id": 1000 + row["file_id"],
            "fetched_at": row["fetched_at"] + HOUR,
        }
        for row in rows[:30]
    ]
    common_fields = {"fetched_at": datetime(2022, 1, 1), "file_name": "x.csv"}
    rows += [
        {**common_fields, "file_id": -1, "dataset": "failed"},
        {**common_fields, "file_id": -2, "dataset": "junk", "body": "?"},
    ]
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_readings = [
        {
            "line_id": line_id,
            "dataset": rng.choice(_DATASETS),
            **_generate_raw_fields(rng),
        }
        for line_id in range(1200)
    ]
    raw_readings += [
        {"line_id": -1, "dataset": "italy"},
        {"line_id": -2, "dataset": "all_null"},
    ]
    countries = [
        ("Italy", "italy", "South", 60),
        ("ITALY", "italy", "South", 0),
        ("Sweden", "sweden", None, -210),
        ("São Tó", "sao_to", "South", 345),
        ("A, b/c", "007", None, None),
        ("X", "x", "", -1),
        ("Nowhere", "nowhere", "North", 0),
    ]
    timings = [
        (1, "df", "csv", 0.1, 1e-7),
        (1, "", ' a,"b" ', 1 / 3, 2.0),
        (2, "rdd", "two\nlines", 0.0, 0.0),
    ] * 2
    return {
        "readings": _generate_readings(rng),
        "raw_readings": raw_readings,
        "source_files": _generate_source_files(rng),
        "reading_feed": _generate_feed(rng),
        "run_times": [
            dict(zip(("query_no", "tipo", "formato", "load_time", "exec_time"), row))
            for row in timings
        ],
        "countries": [
            dict(zip(("country", "dataset", "grid_region", "utc_offset_minutes"), row))
            for row in countries
        ],
    }
