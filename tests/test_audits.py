"""Audit tests on small inputs with hand-computed results. The downloads are synthetic."""

from datetime import date, datetime

from gridlume.plans import audits, countries, zones
from gridlume.schema import HEADERS, REQUIRED_COLUMNS
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    make_message,
    make_reading,
    make_series,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2024, 6, 1, 12)


def write_readings(tmp_path, rows: list[dict]) -> str:
    return write_tables(
        tmp_path,
        readings=[{**row, "record_id": index} for index, row in enumerate(rows)],
    )


def test_source_scorecard_reports_rate_per_quality_issue(spark, tmp_path):
    rows = [
        make_reading(NOON, data_estimated=True),
        make_reading(NOON + HOUR / 2, zone_id="B"),
        make_reading(None, NAN),
        make_reading(NOON, -1),
    ]
    data_dir = write_readings(
        tmp_path, [{**row, "data_source": "desk"} for row in rows]
    )
    assert to_sorted_tuples(audits.source_scorecard(spark, data_dir)) == [
        ("desk", 4, 2, *[0.25] * 5)
    ]


def test_feed_latency_is_measured_from_hour_end_to_first_value(spark, tmp_path):
    feed = [
        make_message(1, NOON, published_at=NOON - HOUR, withdrawn=True),
        make_message(2, NOON, published_at=NOON + HOUR / 2, data_estimated=True),
        make_message(3, NOON, published_at=NOON + 4 * HOUR, data_estimated=False),
        make_message(4, NOON, published_at=NOON + DAY, data_estimated=False),
        make_message(5, NOON, published_at=NOON + 2.5 * HOUR, zone_id="never metered"),
    ]
    latency_df = audits.feed_latency(spark, write_tables(tmp_path, reading_feed=feed))
    assert to_sorted_tuples(latency_df) == [
        ("Italy", date(2024, 6, 1), 2, 0.5, 1, 3, 3)
    ]


def test_download_overlaps_ignore_duplicates_within_same_file(spark, tmp_path):
    def make_download(file_id: int, carbon_by_hour: list[tuple[int, int]]) -> dict:
        header = ",".join(HEADERS[name] for name in (*REQUIRED_COLUMNS, "zone_id"))
        lines = [
            f"{NOON + hour * HOUR},Italy,{carbon},50,A"
            for hour, carbon in carbon_by_hour
        ]
        metadata = {
            "dataset": "italy",
            "file_name": f"{file_id}.csv",
            "fetched_at": NOON,
        }
        return {"file_id": file_id, **metadata, "body": "\n".join([header, *lines])}

    files = [
        make_download(1, [(0, 1), (0, 99), (1, 5), (2, 5)]),
        make_download(2, [(1, 5), (2, 8)]),
    ]
    overlaps_df = audits.download_overlaps(
        spark, write_tables(tmp_path, source_files=files)
    )
    assert to_sorted_tuples(overlaps_df) == [("italy", "A", 3, 2, 1, 3)]


def test_corrected_value_changes_top_ranked_month(spark, tmp_path):
    may = datetime(2024, 5, 1)
    july = datetime(2024, 7, 1)
    rows = [
        make_reading(NOON, 1000),
        make_reading(NOON, 100),
        make_reading(may, 200),
        make_reading(july, -5),
    ]
    carbon_ranking_df = audits.ranking_sensitivity(
        spark, write_readings(tmp_path, rows)
    ).where("ranking = 'cd'")
    assert to_sorted_tuples(
        carbon_ranking_df, "month", "published_position", "cleaned_position"
    ) == [(5, 2, 1), (6, 1, 2), (7, 3, None)]


def test_carbon_free_mix_sums_to_100_and_excludes_inconsistent_readings(
    spark, tmp_path
):
    rows = [
        make_reading(NOON, cfe=90, renewable_percentage=percentage)
        for percentage in (40, 60, 95, None)
    ]
    mix_df = countries.carbon_free_mix(spark, write_readings(tmp_path, rows))
    assert to_sorted_tuples(mix_df) == [("Italy", 2024, 2, 1, 50, 40, 10)]


def test_load_shift_savings_use_configured_window_width(spark, tmp_path):
    rows = (
        make_series(NOON, [10, 10, 40])
        + make_series(NOON + DAY, [90, 0, 0])
        + make_series(NOON + 2 * DAY, [5, NAN, 5])
    )
    savings_df = zones.load_shift_savings(
        spark, write_readings(tmp_path, rows), width=2
    )
    assert to_sorted_tuples(savings_df) == [("A", 2024, 2, 20, 12, 0.5)]
