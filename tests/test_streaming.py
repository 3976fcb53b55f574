"""Streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import csv
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridlume.cli import main
from gridlume.plans.catalogue import discover_queries, get_query_sql
from gridlume.schema import HEADERS, REQUIRED_COLUMNS
from gridlume.sources import tables
from gridlume.sources.upsert_table import UpsertTable
from gridlume.streaming.downloads import IncrementalDownloadPipeline
from gridlume.streaming.ingest import SOURCE_HEADERS, CsvIngest, read_csv_stream
from gridlume.streaming.job import DEDUP_RETENTION_CONF
from gridlume.streaming.monitoring import BaselineAlerts
from gridlume.streaming.standing import CorrectedMeans, FeedUpsert
from gridlume.streaming.windows import DailyMeans, HighCarbonEpisodes
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import BLOCK_BOUNDARY, generate_edge_case_tables
from tests.rows import (
    DAY,
    HOUR,
    make_message,
    make_readings_df,
    make_series,
    to_sorted_tuples,
    write_table,
)

STREAMING_QUERIES = [name for name in discover_queries() if name.startswith("stream_")]
STREAM_SOURCE_TABLES = {
    "stream_yearly_stats": "readings",
    "stream_monthly_rankings": "readings",
    "stream_downloads_to_results": "source_files",
}
NOON = datetime(2024, 6, 1, 12)


def append_input_file(
    data_dir: Path, rows: list[dict], table: str = "reading_feed"
) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    write_table(table, rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def remove_last_commit(job_dir: Path) -> None:
    """Delete each query's last checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def replayed(request, spark, tmp_path_factory):
    """Return each selected query's result future after three out-of-order input files, two restarts and one batch replay."""
    rows_by_table = generate_edge_case_tables()

    def run_with_replay(name: str, data_dir: Path):
        table = STREAM_SOURCE_TABLES.get(name, "reading_feed")
        if table != "readings":
            append_input_file(data_dir, rows_by_table["readings"], "readings")
        for batch_index in range(3):
            append_input_file(data_dir, rows_by_table[table][batch_index::3], table)
            result_df = discover_queries()[name](
                spark, str(data_dir), str(data_dir / "job")
            )
            if batch_index == 1:
                remove_last_commit(data_dir / "job")
        return result_df.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "replayed" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_with_replay, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restarts_and_replays_do_not_change_the_result(replayed, odd_dir, name):
    assert_same_rows(replayed[name].result(), run_sql(get_query_sql(name), odd_dir))


def test_compaction_during_a_run_does_not_change_the_result(
    spark, odd_dir, tmp_path, monkeypatch
):
    """These jobs read their own tables in every micro-batch, so test them while compaction removes superseded folders."""
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(
        "gridlume.streaming.job.UpsertTable", partial(UpsertTable, compact_after=1)
    )
    rows_by_table = generate_edge_case_tables()
    append_input_file(tmp_path, rows_by_table["readings"], "readings")
    for batch_index in range(4):
        append_input_file(tmp_path, rows_by_table["reading_feed"][batch_index::4])

    def run_query(name: str):
        return discover_queries()[name](
            spark, str(tmp_path), str(tmp_path / name)
        ).toArrow()

    query_names = [
        "stream_baseline_alerts",
        "stream_corrected_means",
        "stream_estimate_errors",
    ]
    with ThreadPoolExecutor() as pool:
        for name, result in zip(
            query_names, pool.map(run_query, query_names), strict=True
        ):
            assert_same_rows(result, run_sql(get_query_sql(name), odd_dir))
            assert list(tmp_path.glob(f"{name}/*/*3-changes")) and not list(
                tmp_path.glob(f"{name}/*/*0-changes")
            )


@pytest.mark.parametrize(
    "name",
    [
        "stream_baseline_alerts",
        "stream_corrected_means",
        "stream_estimate_errors",
        "stream_feed_upsert",
        "stream_high_carbon_episodes",
        "stream_sliding_means",
    ],
)
def test_batch_does_not_read_or_rewrite_other_month_partitions(spark, tmp_path, name):
    march = datetime(2024, 3, 15, 12)
    june = datetime(2024, 6, 15, 12)
    append_input_file(
        tmp_path, make_series(NOON, range(100, 110), step=DAY, record_id=1), "readings"
    )

    def run_query(messages: list[dict]):
        append_input_file(tmp_path, messages)
        return discover_queries()[name](spark, str(tmp_path), str(tmp_path / "job"))

    def list_march_files() -> list[Path]:
        return sorted(tmp_path.glob(f"job/*/*/part_no={2024 * 12 + 2}/*.parquet"))

    run_query(
        [
            make_message(i, ts, 900, data_estimated=True)
            for i, ts in enumerate([march, june])
        ]
    )
    original_contents = {file: file.read_bytes() for file in list_march_files()}
    # Corrupt the March files so the next batch fails if it opens one.
    for file in original_contents:
        file.write_text("not Parquet")
    run_query([make_message(2, june, 800, data_estimated=False)])
    assert original_contents and list_march_files() == list(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(run_query([]), discover_queries()[name](spark, str(tmp_path)))


def run_until_caught_up(spark, job_class, data_dir: Path, messages: list[dict]):
    append_input_file(data_dir, messages)
    job = job_class(tables.stream_feed(spark, str(data_dir)), str(data_dir / "job"))
    job.run()
    return job


def test_only_a_newer_message_restores_a_withdrawn_reading(spark, tmp_path):
    run_until_caught_up(
        spark,
        FeedUpsert,
        tmp_path,
        [make_message(5, NOON, withdrawn=True), make_message(1, None)],
    )
    assert (
        to_sorted_tuples(
            run_until_caught_up(
                spark, FeedUpsert, tmp_path, [make_message(4, NOON)]
            ).result()
        )
        == []
    )
    job = run_until_caught_up(spark, FeedUpsert, tmp_path, [make_message(6, NOON)])
    assert to_sorted_tuples(job.result(), "message_id") == [(6,)]
    assert to_sorted_tuples(job.quarantined(), "message_id", "reasons") == [
        (1, "no_ts")
    ]


def test_correction_reassigns_country_and_publishes_only_affected_month(
    spark, tmp_path
):
    run_until_caught_up(
        spark,
        CorrectedMeans,
        tmp_path,
        [make_message(1, NOON, 1e30), make_message(2, datetime(2024, 5, 1), 3)],
    )
    job = run_until_caught_up(
        spark, CorrectedMeans, tmp_path, [make_message(3, NOON, 7, country="Sweden")]
    )
    assert to_sorted_tuples(
        job.result(), "country", "month", "avg_carbon_intensity"
    ) == [("Italy", 5, 3), ("Sweden", 6, 7)]
    published_df = spark.read.parquet(
        str(next(tmp_path.glob("job/monthly/*1-changes")))
    )
    assert to_sorted_tuples(published_df, "country", "month") == [
        ("Italy", 6),
        ("Sweden", 6),
    ]


def test_late_message_is_routed_to_side_output_once(spark, tmp_path):
    lateness_cutoff = datetime(2024, 6, 3)
    late_message = make_message(
        2, NOON, 9, published_at=lateness_cutoff + timedelta(seconds=1)
    )
    run_until_caught_up(spark, DailyMeans, tmp_path, [late_message])
    job = run_until_caught_up(
        spark,
        DailyMeans,
        tmp_path,
        [late_message, make_message(1, NOON, 5, published_at=lateness_cutoff)],
    )
    assert to_sorted_tuples(
        job.result(), "n_on_time", "n_late", "avg_carbon_intensity"
    ) == [(1, 1, 5)]
    assert to_sorted_tuples(job.late_messages(), "message_id") == [(2,)]


def test_late_message_merges_two_episodes(spark, tmp_path):
    messages_with_gap = [
        make_message(1, BLOCK_BOUNDARY - HOUR, 400),
        make_message(2, BLOCK_BOUNDARY + HOUR, 500),
    ]
    assert (
        run_until_caught_up(spark, HighCarbonEpisodes, tmp_path, messages_with_gap)
        .result()
        .count()
        == 2
    )
    job = run_until_caught_up(
        spark, HighCarbonEpisodes, tmp_path, [make_message(3, BLOCK_BOUNDARY, 450)]
    )
    assert to_sorted_tuples(job.result()) == [
        ("A", BLOCK_BOUNDARY - HOUR, BLOCK_BOUNDARY + HOUR, 3, 500)
    ]


def test_multi_month_episode_extends_at_both_ends(spark, tmp_path):
    start = datetime(2024, 2, 1)
    end = datetime(2024, 4, 30, 23)
    episode_messages = [
        make_message(i, start + i * HOUR, 400) for i in range((end - start) // HOUR + 1)
    ]
    for messages in (
        episode_messages,
        [make_message(-1, end + HOUR, 500)],
        [make_message(-2, start - HOUR, 450)],
    ):
        job = run_until_caught_up(spark, HighCarbonEpisodes, tmp_path, messages)
    assert to_sorted_tuples(job.result()) == [
        ("A", start - HOUR, end + HOUR, len(episode_messages) + 2, 500)
    ]


def test_refetched_file_replaces_previous_lines_even_if_rejected(spark, tmp_path):
    header = ",".join(HEADERS[name] for name in REQUIRED_COLUMNS)

    def run_pipeline(
        *downloads: tuple[int, str, str | None]
    ) -> IncrementalDownloadPipeline:
        records = [
            dict(zip(("file_id", "file_name", "body"), download))
            for download in downloads
        ]
        append_input_file(
            tmp_path,
            [{"dataset": "italy", "fetched_at": NOON, **record} for record in records],
            "source_files",
        )
        job = IncrementalDownloadPipeline(
            tables.stream_source_files(spark, str(tmp_path)), str(tmp_path / "job")
        )
        job.run()
        return job

    run_pipeline(
        (2, "a.csv", f'{header}\n1,"2,3,4\n{NOON},Italy,10,1'),
        (3, "b.csv", f"{header}\n2023-01-01 00:00:00,Italy,5,1"),
    )
    job = run_pipeline(
        (1, "a.csv", f"{header}\n{NOON},Italy,99,1"),
        (4, "b.csv", "<html>"),
        (5, "a.csv", None),
    )
    assert to_sorted_tuples(job.lines(), "file_id", "carbon") == [(2, 10)]
    assert to_sorted_tuples(job.result(), "output", "year", "avg_carbon_intensity") == [
        ("query_1", 2024, 10),
        ("query_2", 2024, 10),
    ]
    assert to_sorted_tuples(job.quarantined(), "file_id", "reason") == [
        (2, "open_quote"),
        (4, "missing_header"),
    ]
    published_outputs = {
        folder.name for folder in (tmp_path / "job" / "results").iterdir()
    }
    assert published_outputs == {
        "query_1",
        "query_2",
        "ca",
        "cd",
        "cfea",
        "cfed",
        "documents",
    }


def test_duplicate_messages_produce_one_alert(spark, tmp_path):
    history_df = make_readings_df(spark, make_series(NOON, range(100, 110), step=DAY))
    for messages in (
        [make_message(1, NOON, 900)] * 2,
        [make_message(1, NOON, 900), make_message(2, NOON, 105)],
    ):
        run_until_caught_up(
            spark, partial(BaselineAlerts, history=history_df), tmp_path, messages
        )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/job/alerts", recursiveFileLookup=True),
        "message_id",
    ) == [(1,)]


def test_most_duplicates_are_dropped_before_the_state_store(spark, tmp_path):
    append_input_file(tmp_path, [make_message(1, NOON, 400)] * 30_000)
    job = HighCarbonEpisodes(
        tables.stream_feed(spark, str(tmp_path)), str(tmp_path / "job")
    )
    (query,) = job.start(availableNow=True)
    query.awaitTermination()
    (dedup_operator,) = (
        operator
        for operator in query.recentProgress[0].stateOperators
        if operator.operatorName == "dedupe"
    )
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert to_sorted_tuples(job.result(), "n_messages") == [(1,)]


def test_dedup_within_watermark_drops_duplicates_and_keeps_old_messages(
    spark, tmp_path
):
    spark.conf.set(DEDUP_RETENTION_CONF, "1 day")
    try:
        run_until_caught_up(
            spark, HighCarbonEpisodes, tmp_path, [make_message(1, NOON, 400)]
        )
        job = run_until_caught_up(
            spark,
            HighCarbonEpisodes,
            tmp_path,
            [make_message(1, NOON, 400), make_message(2, BLOCK_BOUNDARY, 500)],
        )
    finally:
        spark.conf.unset(DEDUP_RETENTION_CONF)
    assert to_sorted_tuples(job.result(), "peak_carbon", "n_messages") == [
        (400, 1),
        (500, 1),
    ]
    state_metadata_df = spark.read.load(
        f"{tmp_path}/job/checkpoints/episodes", "state-metadata"
    )
    assert ("dedupeWithinWatermark",) in to_sorted_tuples(
        state_metadata_df, "operatorName"
    )


def test_running_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    append_input_file(tmp_path, [make_message(1, NOON)])
    job = FeedUpsert(tables.stream_feed(spark, str(tmp_path)), str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    upsert_query, quarantine_query = job.start()
    try:
        assert spark.conf.getAll == original_conf
        upsert_query.processAllAvailable()
        write_table("reading_feed", [make_message(2, NOON)], tmp_path / "finished")
        (tmp_path / "reading_feed.parquet" / "new.parquet").hardlink_to(
            tmp_path / "finished"
        )
        upsert_query.processAllAvailable()
        assert (
            "rocksdbCommitFlushLatency"
            in upsert_query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        upsert_query.stop()
        quarantine_query.stop()
    assert to_sorted_tuples(job.result(), "message_id") == [(2,)]


class TestCsvIngest:
    NUMBERED = ("line_id", "dataset", *SOURCE_HEADERS)

    def drop(self, input_dir: Path, rows: list[list], header=NUMBERED) -> None:
        input_dir.mkdir(exist_ok=True)
        with open(
            input_dir / f"{len(list(input_dir.iterdir()))}.csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            csv.writer(file).writerows(
                [header, *(row + [""] * (len(header) - len(row)) for row in rows)]
            )

    def test_each_line_is_loaded_or_quarantined_once_across_restarts(
        self, spark, tmp_path
    ):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        self.drop(
            input_dir,
            [[1, "007", NOON, " It,aly", "A", "1.5", "n/a"], [2, "007", "yesterday"]],
        )
        main(
            [
                "follow",
                "--source",
                str(input_dir),
                "--destination",
                str(job_dir),
                "--headers",
                *self.NUMBERED,
            ]
        )
        remove_last_commit(job_dir)
        self.drop(input_dir, [[3, "a/b", "1970-01-01 00:00:00"]])

        job = CsvIngest(
            read_csv_stream(spark, str(input_dir), self.NUMBERED), str(job_dir)
        )
        assert to_sorted_tuples(job.run()) == [
            (1, "007", NOON, " It,aly", 1.5, None, 2024, 6),
            (3, "a/b", datetime(1970, 1, 1), None, None, None, 1970, 1),
        ]
        assert to_sorted_tuples(
            job.quarantined().select("line_id", "original.ts", "reasons")
        ) == [(2, "yesterday", "bad_ts")]
        assert (
            job_dir / "lines" / "verdict=valid" / "dataset=007" / "year=2024"
        ).is_dir()

    def test_loads_raw_source_files_and_quarantines_only_the_unclosed_quote_line(
        self, spark, tmp_path
    ):
        lines = [f"{NOON},Italy,A,{carbon},50,,,false" for carbon in range(100)]
        lines[1] = lines[1].replace("Italy", '"Italy')
        (tmp_path / "inbox" / "north italy").mkdir(parents=True)
        (tmp_path / "inbox" / "north italy" / "a.csv").write_text(
            "\n".join([",".join(SOURCE_HEADERS), *lines]), "utf-8"
        )
        job = CsvIngest(read_csv_stream(spark, f"{tmp_path}/inbox"), f"{tmp_path}/job")
        assert to_sorted_tuples(job.run(), "dataset", "carbon_intensity") == [
            ("north italy", n) for n in range(100) if n != 1
        ]
        assert to_sorted_tuples(
            job.quarantined().select("original.broken_line", "reasons")
        ) == [(lines[1], "broken_line")]

    def test_header_mismatch_fails_instead_of_reading_by_position(
        self, spark, tmp_path
    ):
        self.drop(tmp_path / "inbox", [[1]], header=SOURCE_HEADERS[::-1])
        with pytest.raises(StreamingQueryException):
            CsvIngest(
                read_csv_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
            ).run()
