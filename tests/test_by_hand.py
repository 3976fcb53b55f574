"""Query tests with hand-computed results, covering ties, nulls and boundary values. All test data is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from gridlume.plans.catalogue import discover_queries
from tests.rows import (
    DAY,
    HOUR,
    INF,
    NAN,
    make_message,
    make_reading,
    make_series,
    to_sorted_tuples,
    write_tables,
)

MONDAY = datetime(2024, 1, 1)
NEW_YEAR = datetime(2025, 1, 1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
ID_COLUMNS = {
    "readings": "record_id",
    "raw_readings": "line_id",
    "source_files": "file_id",
}


class QueryCase(NamedTuple):
    """Input tables and the expected sorted rows for selected columns. Input IDs default to the zero-based row index."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_country(
    country: str, region: str | None = None, offset: int | None = 0
) -> dict:
    return {
        "country": country,
        "dataset": country.lower(),
        "grid_region": region,
        "utc_offset_minutes": offset,
    }


def make_raw_reading(ts: object = MONDAY, carbon: str = "1", **overrides) -> dict:
    return {
        "dataset": "italy",
        "ts": str(ts),
        "zone_id": "A",
        "carbon": carbon,
        "cfe": "100",
        **overrides,
    }


def make_source_file(body: str, file_name: str = "a.csv", day: int = 0) -> dict:
    return {
        "dataset": "italy",
        "file_name": file_name,
        "fetched_at": MONDAY + day * DAY,
        "body": body,
    }


def make_run_time(
    variant: str, load_time: float, exec_time: float, query_no: int = 1
) -> dict:
    return {
        "query_no": query_no,
        "tipo": variant,
        "formato": "csv",
        "load_time": load_time,
        "exec_time": exec_time,
    }


def make_zone_readings(ts: datetime, **carbon_by_zone: float) -> list[dict]:
    return [
        make_reading(ts, value, zone_id=zone) for zone, value in carbon_by_zone.items()
    ]


def countries(year: int, **carbon_by_country: float) -> list[dict]:
    return [
        make_reading(datetime(year, 1, 1), value, country=country)
        for country, value in carbon_by_country.items()
    ]


CASES = {
    "column_profile": QueryCase(
        {
            "raw_readings": [
                make_raw_reading(country=text)
                for text in (None, "", "  ", "b", "b", "a", "a", "😀é😀")
            ]
        },
        "column_name n_rows n_null n_blank n_distinct max_length top_value top_count",
        [
            ("country", 8, 1, 2, 5, 3, "a", 2),
            ("data_source", 8, 8, 0, 0, None, None, None),
        ],
        "column_name IN ('country', 'data_source')",
    ),
    "hourly_completeness": QueryCase(
        {
            "readings": [
                make_reading(datetime(2024, 2, 29, 23)),
                make_reading(datetime(2024, 2, 29, 23, 59), NAN),
                make_reading(datetime(2024, 2, 1), cfe=None),
                make_reading(NEW_YEAR),
                make_reading(None, zone_id="B"),
            ]
        },
        "zone_id expected_hours present_hours usable_hours extra_rows completeness",
        [("A", 696, 2, 1, 1, 1 / 696), ("B", 696, 0, 0, 0, 0)],
        "(year = 2024 AND month = 2) OR present_hours > 0",
    ),
    "carbon_outliers": QueryCase(
        {
            "readings": make_series(MONDAY, [5, 9, 10, 10, 10, 11, 16, INF])
            + make_series(MONDAY, [1, 1, 900], zone_id="flat")
        },
        "zone_id hour carbon median_carbon mad score",
        [("A", MONDAY + 6 * HOUR, 16, 10, 1, 6)],
    ),
    "reconcile_feed": QueryCase(
        {
            "readings": make_series(MONDAY, [1, NAN, 10, 10, 1]),
            "reading_feed": [
                make_message(1, MONDAY + HOUR, None),
                make_message(2, MONDAY + 2 * HOUR, 900),
                make_message(3, MONDAY + 2 * HOUR + MINUTE, 7),
                make_message(4, MONDAY + 3 * HOUR, INF),
                make_message(5, MONDAY + 4 * HOUR, withdrawn=True),
                make_message(6, MONDAY + 5 * HOUR, withdrawn=True),
                make_message(7, MONDAY + 6 * HOUR),
            ],
        },
        "n_withdrawn n_store_only n_feed_only n_equal n_different max_carbon_gap",
        [(2, 1, 1, 1, 2, 3)],
    ),
    "cleaned_yearly_stats": QueryCase(
        {
            "countries": [make_country("Italy"), make_country("ITALY")],
            "raw_readings": [
                make_raw_reading(MONDAY, "7"),
                make_raw_reading(MONDAY + MINUTE, "1500", data_estimated="true"),
                make_raw_reading(MONDAY, "1500.5"),
                make_raw_reading(MONDAY + HOUR, " 0 ", data_estimated="TRUE"),
                make_raw_reading(MONDAY + DAY, zone_id=""),
                make_raw_reading(MONDAY, "3", dataset="unlisted"),
            ],
        },
        "country n_readings estimated_share min_carbon_intensity avg_carbon_intensity",
        [(None, 1, 0, 3, 3), ("ITALY", 2, 0.5, 0, 750)],
    ),
    "dedupe_readings": QueryCase(
        {
            "readings": [
                make_reading(MONDAY, 5),
                *[make_reading(MONDAY + 59 * MINUTE, None, record_id=9)] * 2,
                make_reading(None),
            ]
        },
        "hour record_id carbon n_rows n_versions",
        [(MONDAY, 9, None, 3, 2)],
    ),
    "revision_history": QueryCase(
        {
            "reading_feed": [
                make_message(1, MONDAY, withdrawn=True),
                *[make_message(2, MONDAY, NAN)] * 2,
                make_message(4, MONDAY, None, published_at=MONDAY + HOUR),
                make_message(3, MONDAY, 5, published_at=MONDAY + DAY),
            ]
        },
        "version message_id carbon cfe valid_from valid_to",
        [
            (1, 1, None, None, MONDAY, MONDAY),
            (2, 2, None, 50, MONDAY, MONDAY + DAY),
            (3, 3, 5, 50, MONDAY + DAY, None),
        ],
    ),
    "monthly_means_as_of": QueryCase(
        {
            "reading_feed": [
                make_message(1, MONDAY, 10, published_at=NEW_YEAR),
                make_message(
                    2, MONDAY, NAN, country=None, published_at=NEW_YEAR + SECOND
                ),
                make_message(3, MONDAY + HOUR, 20),
                make_message(
                    4, MONDAY + HOUR, withdrawn=True, published_at=NEW_YEAR + DAY
                ),
            ]
        },
        "country n_then avg_carbon_then n_final avg_carbon_final",
        [(None, 0, None, 1, None), ("Italy", 2, 15, 0, None)],
    ),
    "partials_rollup": QueryCase(
        {
            "readings": [
                *make_series(MONDAY, [1, 2]),
                *make_series(MONDAY + DAY, [9, NAN], step=DAY),
                make_reading(None),
            ]
        },
        "grain period_start n_carbon n_cfe avg_carbon_intensity",
        [
            ("all", None, 3, 4, 4),
            ("day", date(2024, 1, 1), 2, 2, 1.5),
            ("day", date(2024, 1, 2), 1, 1, 9),
            ("day", date(2024, 1, 3), 0, 1, None),
            ("month", date(2024, 1, 1), 3, 4, 4),
            ("year", date(2024, 1, 1), 3, 4, 4),
        ],
    ),
    "yearly_extreme_hours": QueryCase(
        {
            "readings": [
                make_reading(MONDAY + HOUR, 0, None),
                make_reading(MONDAY, 0, None, zone_id=None),
                make_reading(MONDAY, INF, None),
                make_reading(MONDAY, 8, None),
                *[make_reading(MONDAY, 0, None, record_id=9)] * 2,
            ]
        },
        "extreme value record_id zone_id n_reached",
        [("max_carbon", 8, 3, "A", 1), ("min_carbon", 0, 1, None, 3)],
    ),
    "yearly_percentiles": QueryCase(
        {
            "readings": [
                *make_series(MONDAY, [0, 0, 4, NAN], cfe=None),
                make_reading(MONDAY, 8, 60),
            ]
        },
        "measure n_values p25 p50 p75 p95 std_dev",
        [
            ("carbon", 4, 0, 2, 5, 7.4, math.sqrt(44 / 3)),
            ("cfe", 1, 60, 60, 60, 60, None),
        ],
    ),
    "carbon_duration_curve": QueryCase(
        {
            "readings": make_series(
                MONDAY, [-900, -0.5, 0, 24.5, 25, 1499, 1500, 1e30, NAN]
            )
        },
        "band n_values share_at_or_above",
        [(-1, 2, 1), (0, 2, 6 / 8), (1, 1, 4 / 8), (59, 1, 3 / 8), (60, 2, 2 / 8)],
    ),
    "carbon_cfe_fit": QueryCase(
        {
            "readings": [
                *(
                    make_reading(MONDAY, carbon, cfe)
                    for carbon, cfe in [(6, 0), (0, 1), (0, 2), (NAN, 3)]
                ),
                *make_series(MONDAY, [1, 2], "cfe", country="one carbon"),
                *make_series(MONDAY, [1, 2], country="one cfe"),
            ]
        },
        "country n_readings slope intercept r_squared",
        [
            ("Italy", 3, -3, 5, 0.75),
            ("one carbon", 2, 0, 100, None),
            ("one cfe", 2, None, None, None),
        ],
    ),
    "year_over_year": QueryCase(
        {
            "readings": [
                make_reading(datetime(year, month, 1), carbon)
                for year, month, carbon in [
                    (2021, 1, 7),
                    (2023, 1, 0),
                    (2023, 2, 4),
                    (2024, 1, 1),
                    (2024, 1, 3),
                    (2024, 2, 8),
                ]
            ]
        },
        "year month prior_avg ratio ytd_avg",
        [
            (2021, 1, None, None, 7),
            (2023, 1, None, None, 0),
            (2023, 2, None, None, 2),
            (2024, 1, 0, None, 2),
            (2024, 2, 4, 2, 4),
        ],
    ),
    "country_league_table": QueryCase(
        {
            "countries": [make_country(name) for name in "ABC"],
            "readings": countries(2022, B=1)
            + countries(2023, A=9, C=1)
            + countries(2024, A=2, B=2, C=3, D=0),
        },
        "country place prior_place places_gained",
        [("A", 1, 2, 1), ("B", 1, None, None), ("C", 3, 1, -2)],
        "year = 2024",
    ),
    "seasonal_decomposition": QueryCase(
        {
            "readings": [
                make_reading(
                    datetime(2023 + month // 12, month % 12 + 1, 1),
                    {0: 24, 6: 12, 18: 30}.get(month, 0),
                )
                for month in [*range(13), 18]
            ]
        },
        "year month trend seasonal adjusted",
        [(2023, 7, 2, 10, 2), (2023, 8, None, None, None), (2024, 7, None, 10, 20)],
        "month IN (7, 8)",
    ),
    "region_rollup": QueryCase(
        {
            "countries": [make_country("Italy", "south"), make_country("Malta")],
            "readings": [
                *make_series(MONDAY, [1, 2]),
                make_reading(MONDAY, 9, country="Malta", zone_id=None),
                make_reading(MONDAY, country="unlisted"),
            ],
        },
        "level grid_region country zone_id n_rows n_zones avg_carbon_intensity",
        [
            ("country", None, "Malta", None, 1, 0, 9),
            ("country", "south", "Italy", None, 2, 1, 1.5),
            ("region", None, None, None, 1, 0, 9),
            ("region", "south", None, None, 2, 1, 1.5),
            ("world", None, None, None, 3, 1, 4),
            ("zone", None, "Malta", None, 1, 0, 9),
            ("zone", "south", "Italy", "A", 2, 1, 1.5),
        ],
    ),
    "local_hour_profile": QueryCase(
        {
            "countries": [
                make_country("Italy", offset=-30),
                make_country("Malta", offset=None),
            ],
            "readings": [
                *make_series(MONDAY + 29 * MINUTE, [NAN, 5], step=MINUTE),
                make_reading(MONDAY, country="Malta"),
            ],
        },
        "country weekend local_hour n_rows avg_carbon_intensity",
        [("Italy", False, 0, 1, 5), ("Italy", True, 23, 1, None)],
    ),
    "country_pair_gap": QueryCase(
        {
            "readings": [
                *make_series(MONDAY, [10, 2, 900]),
                make_reading(MONDAY + MINUTE, 30),
                *make_series(MONDAY, [5, 7, NAN], country="Sweden"),
            ]
        },
        "n_hours avg_first avg_second min_gap max_gap avg_gap",
        [(2, 11, 6, -5, 15, 5)],
    ),
    "largest_ramps": QueryCase(
        {
            "readings": [
                make_reading(MONDAY, 900),
                *make_series(MONDAY - HOUR, [0, 5, 0, NAN, 70]),
                make_reading(MONDAY + 5 * HOUR, 500),
                *make_series(MONDAY - HOUR, [9, 4], zone_id="B"),
                make_reading(MONDAY + HOUR, 800, zone_id="B", country=None),
            ]
        },
        "year position zone_id hour ramp",
        [
            (2024, 1, "A", MONDAY, 5),
            (2024, 2, "B", MONDAY, -5),
            (2024, 3, "A", MONDAY + HOUR, -5),
        ],
    ),
    "rolling_means": QueryCase(
        {
            "readings": [
                make_reading(MONDAY + hour * HOUR, carbon)
                for hour, carbon in {0: 2, 23: 4, 24: 12, 167: NAN, 168: None}.items()
            ]
        },
        "hour n_day avg_day n_week avg_week",
        [
            (MONDAY, 1, 2, 1, 2),
            (MONDAY + 23 * HOUR, 2, 3, 2, 3),
            (MONDAY + 24 * HOUR, 2, 8, 3, 6),
            (MONDAY + 167 * HOUR, 0, None, 3, 6),
            (MONDAY + 168 * HOUR, 0, None, 2, 8),
        ],
    ),
    "zone_vs_country": QueryCase(
        {
            "readings": [
                *make_zone_readings(MONDAY, A=3e38, B=2e6, C=100),
                *make_zone_readings(MONDAY + HOUR, D=0, E=5, F=7, G=NAN),
                *make_zone_readings(NEW_YEAR, D=1),
            ]
        },
        "zone_id year avg_peers",
        [
            ("A", 2024, 1_000_050),
            ("B", 2024, 1.5e38),
            ("C", 2024, 1.5e38),
            ("D", 2024, 6),
            ("E", 2024, 3.5),
            ("F", 2024, 2.5),
        ],
    ),
    "infer_csv_types": QueryCase(
        {
            "source_files": [
                make_source_file(
                    f"a,b,c,d,e,f\n -1 ,1,{MONDAY},TRUE,1, \n{'9' * 18},{'9' * 19},,false,NaN,\nbroken,line"
                ),
                make_source_file("a\n1", "b.CSV"),
            ]
        },
        "column_name n_values inferred_type",
        [
            ("a", 2, "integer"),
            ("b", 2, "decimal"),
            ("c", 1, "timestamp"),
            ("d", 2, "boolean"),
            ("e", 2, "string"),
            ("f", 0, "empty"),
        ],
    ),
    "sanitize_headers": QueryCase(
        {
            "source_files": [
                make_source_file("\ufeffa b,A😀b\r\n1,2"),
                make_source_file("a b", day=1),
                make_source_file("other", "a.json"),
            ]
        },
        "header sanitized n_files last_seen n_collisions",
        [("A😀b", "A_b", 1, MONDAY, 1), ("a b", "a_b", 2, MONDAY + DAY, 1)],
    ),
    "resolve_country_names": QueryCase(
        {
            "countries": [
                make_country("Mali"),
                make_country("Bali"),
                make_country("Per\N{LATIN SMALL LETTER U WITH ACUTE}"),
            ],
            "readings": [
                make_reading(MONDAY, country=name)
                for name in (
                    " PERU\N{COMBINING ACUTE ACCENT} ",
                    "Kali",
                    "Kali",
                    "Malixx",
                    "Malixxx",
                    None,
                )
            ],
        },
        "country n_rows distance",
        [
            (None, 1, None),
            ("Bali", 2, 1),
            ("Mali", 1, 2),
            ("Per\N{LATIN SMALL LETTER U WITH ACUTE}", 1, 0),
        ],
    ),
    "run_time_summary": QueryCase(
        {
            "run_times": [
                make_run_time("df", 1, 1),
                make_run_time("df", 3, 3),
                make_run_time("rdd", 2, 8),
                make_run_time("df", 0, 0, query_no=2),
            ]
        },
        "query_no tipo n_runs min_exec_time std_exec_time slowdown",
        [
            (1, "df", 2, 1, math.sqrt(2), 1),
            (1, "rdd", 1, 8, None, 2.5),
            (2, "df", 1, 0, None, None),
        ],
    ),
    "stream_sliding_means": QueryCase(
        {
            "reading_feed": [
                make_message(1, MONDAY - SECOND, 2),
                *[make_message(2, MONDAY, 4)] * 2,
                make_message(3, MONDAY, withdrawn=True),
            ]
        },
        "window_start n_messages avg_carbon_intensity max_carbon_intensity",
        [
            (MONDAY - DAY, 1, 2, 2),
            *((MONDAY - hours_before * HOUR, 2, 3, 4) for hours_before in (18, 12, 6)),
            (MONDAY, 1, 4, 4),
        ],
    ),
    "stream_zone_status": QueryCase(
        {
            "reading_feed": [
                make_message(1, MONDAY, 1),
                make_message(2, MONDAY, None),
                make_message(3, MONDAY - DAY),
                make_message(4, MONDAY - 6 * HOUR, zone_id="B"),
                make_message(5, MONDAY - 6 * HOUR - SECOND, zone_id="C"),
                make_message(6, NEW_YEAR, zone_id="C", withdrawn=True),
            ]
        },
        "zone_id message_id carbon silent",
        [("A", 2, None, False), ("B", 4, 100, False), ("C", 5, 100, True)],
    ),
    "stream_estimate_errors": QueryCase(
        {
            "reading_feed": [
                make_message(
                    message_id,
                    MONDAY,
                    carbon,
                    data_estimated=is_estimate,
                    published_at=MONDAY + delay,
                )
                for message_id, carbon, is_estimate, delay in [
                    (1, 1, False, -SECOND),
                    (2, 2, None, HOUR),
                    (3, 3, False, 2 * DAY),
                    (4, 4, False, HOUR),
                    (5, 10, True, 0 * DAY),
                    (6, 20, True, 2 * DAY),
                    (7, 30, True, 2 * DAY + SECOND),
                ]
            ]
        },
        "estimate_id metered_id carbon_error",
        [(5, 3, 7), (6, 3, 17), (7, None, None)],
    ),
}


@pytest.fixture(scope="module")
def worked_out(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and return their futures, keyed by query name."""

    def run_query(name: str, data_dir: str) -> list[tuple]:
        return to_sorted_tuples(
            discover_queries()[name](spark, data_dir).where(CASES[name].where),
            *CASES[name].columns.split(),
        )

    def write_input_tables(name: str) -> str:
        tables_with_ids = {
            table: [
                {ID_COLUMNS.get(table, "unused"): row_id, **row}
                for row_id, row in enumerate(rows)
            ]
            for table, rows in CASES[name].tables.items()
        }
        return write_tables(tmp_path_factory.mktemp(name), **tables_with_ids)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "worked_out" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, write_input_tables(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(worked_out, name):
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in worked_out[name].result()
    ]
    assert approx_rows == CASES[name].expected
