"""Test the batch jobs' output files and idempotency. All downloads are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from gridlume.cli import main
from gridlume.jobs.analysis import MONTHLY_SCHEMA, YEARLY_SCHEMA, compare_formats
from gridlume.jobs.ingest import ingest
from gridlume.jobs.ledger import DownloadIngestor
from gridlume.jobs.merge import (
    PublishedYearlyStats,
    ReadingStore,
    get_current_hourly_readings,
)
from gridlume.jobs.publish import default_document_store, publish, read_results
from gridlume.jobs.run_times import export_run_times
from gridlume.operators.prepare import prepare_text
from gridlume.plans.quality import validate_raw_readings
from gridlume.schema import HEADERS, REQUIRED_COLUMNS
from gridlume.sources.datasets import load_dataset, write_datasets
from gridlume.sources.formats import FORMATS
from gridlume.sources.upsert_table import UpsertTable
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    frame,
    make_message,
    make_reading,
    make_readings_df,
    to_sorted_tuples,
    write_tables,
)

HEADER = ",".join(HEADERS[name] for name in REQUIRED_COLUMNS)
NOON = datetime(2024, 6, 1, 12)


def make_source_file(
    file_id: int, body: str | None, file_name: str = "a.csv", hour: int | None = None
) -> dict:
    fetched_at = NOON + (file_id if hour is None else hour) * HOUR
    return {
        "file_id": file_id,
        "dataset": "italy",
        "file_name": file_name,
        "fetched_at": fetched_at,
        "body": body,
    }


def read_csv_lines(directory: Path) -> list[str]:
    (file,) = directory.glob("*.csv")
    return file.read_text().splitlines()


def write_dataset_csv(base_dir: Path, dataset: str, *lines: str) -> None:
    (base_dir / dataset).mkdir(parents=True, exist_ok=True)
    (base_dir / dataset / f"{dataset}_dataset.csv").write_text(
        "\n".join(lines), encoding="utf-8"
    )


class TestPublish:
    @pytest.fixture
    def source(self, tmp_path):
        base_dir = tmp_path / "data"
        write_dataset_csv(
            base_dir,
            "italy",
            HEADER,
            "2022-01-01 00:00:00,Italy,300,30",
            "2021-12-31 23:00:00,Italy,100,n/a",
        )
        reordered_header = ",".join(
            ["Remark", *(HEADERS[name].upper() for name in reversed(REQUIRED_COLUMNS))]
        )
        write_dataset_csv(
            base_dir, "sweden", reordered_header, "x,99,5,Sweden,2021-05-01T00:00:00Z"
        )
        return base_dir

    def test_command_overwrites_six_files_and_two_collections(
        self, spark, source, tmp_path
    ):
        results_dir = tmp_path / "results"
        (results_dir / "ca").mkdir(parents=True)
        (results_dir / "ca" / "left-by-a-stopped-run.csv").write_text("year\n1999\n")
        for _ in range(2):
            main(
                ["publish", "--source", str(source), "--destination", str(results_dir)]
            )

        assert read_csv_lines(results_dir / "query_1") == [
            "country,year,min_carbon_intensity,max_carbon_intensity,avg_carbon_intensity,min_cfe,max_cfe,avg_cfe",
            "Italy,2021,100.0,100.0,100.0,,,",
            "Italy,2022,300.0,300.0,300.0,30.0,30.0,30.0",
            "Sweden,2021,5.0,5.0,5.0,99.0,99.0,99.0",
        ]
        header = "year,month,avg_carbon_intensity,avg_cfe"
        december = "2021,12,100.0,"
        january = "2022,1,300.0,30.0"
        for name in ("query_2", "ca", "cfea"):
            assert read_csv_lines(results_dir / name) == [header, december, january]
        for name in ("cd", "cfed"):
            assert read_csv_lines(results_dir / name) == [header, january, december]
        document_store = default_document_store(str(results_dir))
        assert document_store.read(spark, "query_1", YEARLY_SCHEMA).count() == 3
        assert document_store.read(spark, "query_2", MONTHLY_SCHEMA).count() == 2

    def test_dashboards_read_published_results(self, spark, source, tmp_path):
        publish(spark, str(source), f"{tmp_path}/results")

        def get_dashboard_points(grain: str, *options: str) -> list[tuple]:
            main(
                [
                    "dashboard",
                    grain,
                    *options,
                    "--source",
                    f"{tmp_path}/results",
                    "--output",
                    str(tmp_path),
                ]
            )
            return to_sorted_tuples(spark.read.parquet(f"{tmp_path}/{grain}_series"))

        start_of_2021 = datetime(2021, 1, 1)
        start_of_2022 = datetime(2022, 1, 1)
        assert get_dashboard_points("yearly", "--countries", "Sweden") == [
            ("carbon", "Sweden", start_of_2021, 5),
            ("cfe", "Sweden", start_of_2021, 99),
        ]
        assert get_dashboard_points(
            "monthly", "--between", "2021-12-02", "2022-01-01"
        ) == [
            ("carbon", "carbon intensity", start_of_2022, 300),
            ("cfe", "", start_of_2022, 30),
        ]

    def test_benchmark_reports_all_variants_and_releases_cache(
        self, spark, source, tmp_path
    ):
        main(
            [
                "time",
                "--source",
                str(source),
                "--destination",
                str(tmp_path),
                "--formats",
                "csv",
                "--repeats",
                "1",
            ]
        )
        timings = [line.split(",") for line in read_csv_lines(tmp_path / "times")[1:]]
        assert sorted(row[:3] for row in timings) == [
            [n, variant, "csv"] for n in "12" for variant in ("df", "strict")
        ]
        assert all(float(seconds) > 0 for row in timings for seconds in row[3:])
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

    def test_invalid_input_fails_before_writing(self, spark, source, tmp_path):
        write_dataset_csv(
            source, "norway", HEADER.rpartition(",")[0], "2021-01-01 00:00:00,Norway,1"
        )
        with pytest.raises(ValueError, match="norway_dataset.csv.*CFE"):
            publish(spark, str(source), str(tmp_path / "results"))
        with pytest.raises(FileNotFoundError):
            publish(spark, str(tmp_path / "mistyped"), str(tmp_path / "results"))
        assert not (tmp_path / "results").exists()

    def test_reads_only_selected_datasets_and_defaults_focus_to_first(
        self, spark, source, tmp_path
    ):
        write_dataset_csv(source, "stale", "not,even,readings")
        main(
            [
                "publish",
                "--source",
                str(source),
                "--destination",
                str(tmp_path),
                "--datasets",
                "sweden",
            ]
        )
        assert read_csv_lines(tmp_path / "query_1")[1:] == [
            "Sweden,2021,5.0,5.0,5.0,99.0,99.0,99.0"
        ]
        assert read_csv_lines(tmp_path / "query_2")[1:] == ["2021,5,5.0,99.0"]

    def test_reports_missing_dataset_without_modifying_results(
        self, spark, source, tmp_path
    ):
        results_dir = tmp_path / "results"
        publish(spark, str(source), str(results_dir))
        mtimes_before = {
            file: file.stat().st_mtime_ns for file in results_dir.rglob("*")
        }
        options_by_missing_file = {
            "italy_dataset.avro": {"file_format": "avro"},
            "norway_dataset.csv": {"datasets": ["sweden", "norway"]},
            "spain_dataset.csv": {"focus_dataset": "spain"},
        }
        for missing_file, options in options_by_missing_file.items():
            with pytest.raises(FileNotFoundError, match=missing_file):
                publish(spark, str(source), str(results_dir), **options)
        assert {
            file: file.stat().st_mtime_ns for file in results_dir.rglob("*")
        } == mtimes_before


class TestIngest:
    BODY = f'{HEADER}\n2024-06-01 12:00:00,"It, ""aly""",1.5,x\n1,2,3\n1,"2,3,4\n'

    def test_writes_same_rows_in_all_formats_and_quarantines_invalid_input(
        self, spark, tmp_path
    ):
        files = [
            make_source_file(1, f"{HEADER}\n2020-01-01 00:00:00,superseded,1,1"),
            make_source_file(2, self.BODY),
            make_source_file(3, None),
            make_source_file(4, self.BODY, "b.CSV"),
            make_source_file(5, "", "c.csv"),
            make_source_file(6, "<html>", "d.csv"),
            make_source_file(7, f"{HEADER},COUNTRY", "e.csv"),
        ]
        source_path = (
            f"{write_tables(tmp_path, source_files=files)}/source_files.parquet"
        )
        data_dir = f"{tmp_path}/data"
        quarantine_dir = f"{tmp_path}/quarantine"
        for _ in range(2):
            main(["ingest", "--source", source_path, "--destination", str(tmp_path)])

        for file_format in FORMATS:
            stored_df = prepare_text(
                load_dataset(spark, data_dir, f"italy/italy_dataset.{file_format}")
            )
            assert to_sorted_tuples(stored_df) == [
                (NOON, 'It, "aly"', 1.5, None, 2024, 6)
            ]
        assert to_sorted_tuples(
            spark.read.parquet(quarantine_dir), "file_id", "reason", "text"
        ) == [
            (2, "field_count", "1,2,3"),
            (2, "open_quote", '1,"2,3,4'),
            (4, "not_csv", self.BODY),
            (5, "no_header", ""),
            (6, "missing_header", "<html>"),
            (7, "repeated_header", f"{HEADER},COUNTRY"),
        ]
        publish(spark, data_dir, f"{tmp_path}/results", "avro")
        assert read_results(spark, f"{tmp_path}/results").count() == 6

    def test_landed_downloads_can_be_ingested(self, spark, tmp_path):
        files_df = frame(
            spark,
            "source_files",
            [make_source_file(1, "<html>"), make_source_file(2, self.BODY)],
        )
        path_args = ["--source", f"{tmp_path}/intake", "--destination", str(tmp_path)]
        with pytest.raises(FileNotFoundError):
            main(["ingest", "--landed", *path_args])
        DownloadIngestor(spark, f"{tmp_path}/intake").run(files_df)
        main(["ingest", "--landed", *path_args, "--formats", "parquet"])
        assert (
            load_dataset(
                spark, f"{tmp_path}/data", "italy/italy_dataset.parquet"
            ).count()
            == 1
        )

    def test_truncates_dataset_when_all_its_files_are_rejected(self, spark, tmp_path):
        for files in (
            [make_source_file(1, self.BODY)],
            [make_source_file(1, self.BODY), make_source_file(2, "<html>")],
        ):
            ingest(frame(spark, "source_files", files), str(tmp_path))
        for file_format in FORMATS:
            assert prepare_text(
                load_dataset(
                    spark, f"{tmp_path}/data", f"italy/italy_dataset.{file_format}"
                )
            ).isEmpty()


class TestDownloadIntake:
    def state(self, ingestor):
        ledger_rows = to_sorted_tuples(
            ingestor.ledger.read(), "file_id", "run_no", "status", "is_current"
        )
        return ledger_rows, to_sorted_tuples(
            ingestor.landing.read(), "file_name", "body"
        )

    def test_failure_between_landing_and_ledger_writes_causes_no_loss_or_duplicates(
        self, spark, tmp_path, monkeypatch
    ):
        files = [
            make_source_file(1, "x"),
            make_source_file(2, None),
            make_source_file(3, "x"),
            make_source_file(4, "y"),
            make_source_file(5, "", "b.csv"),
        ]
        ingestor = DownloadIngestor(spark, str(tmp_path))
        assert ingestor.run(frame(spark, "source_files", files[:2])) == 1

        def fail_upsert(*_):
            raise InterruptedError

        monkeypatch.setattr(ingestor.ledger, "upsert", fail_upsert)
        with pytest.raises(InterruptedError):
            ingestor.run(frame(spark, "source_files", files[:4]))

        restarted_ingestor = DownloadIngestor(spark, str(tmp_path))
        assert to_sorted_tuples(restarted_ingestor.landed(), "body") == [
            ("x",)
        ], "what the stopped run landed is not handed on"
        assert [
            restarted_ingestor.run(frame(spark, "source_files", files))
            for _ in range(2)
        ] == [2, None]
        assert self.state(restarted_ingestor) == (
            [
                (1, 1, "new", False),
                (2, 1, "failed", False),
                (3, 2, "unchanged", False),
                (4, 2, "changed", True),
                (5, 2, "new", True),
            ],
            [("a.csv", "y"), ("b.csv", "")],
        )

    def test_late_arriving_download_is_classified_in_fetch_order(self, spark, tmp_path):
        ingestor = DownloadIngestor(spark, str(tmp_path))
        ingestor.run(
            frame(
                spark,
                "source_files",
                [make_source_file(1, "x", hour=1), make_source_file(2, "x", hour=3)],
            )
        )
        ingestor.run(frame(spark, "source_files", [make_source_file(3, "y", hour=2)]))
        expected_ledger = [
            (1, 1, "new", False),
            (2, 1, "changed", True),
            (3, 2, "changed", False),
        ]
        assert self.state(ingestor) == (expected_ledger, [("a.csv", "x")])


def test_merge_ignores_replayed_and_stale_messages(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    store.load(
        make_readings_df(spark, [make_reading(NOON + n * HOUR, 1) for n in range(3)])
    )
    feed = [
        make_message(10, NOON + HOUR, None),
        make_message(11, NOON + 2 * HOUR, withdrawn=True),
        make_message(12, NOON + 3 * HOUR, 4),
        make_message(13, NOON + 4 * HOUR, withdrawn=True),
        make_message(14, None, zone_id=None),
    ]
    stale_messages = [make_message(n, NOON + n * HOUR, 99) for n in range(1, 5)]
    for messages in (feed, feed, stale_messages):
        store.merge(frame(spark, "reading_feed", messages))
        assert to_sorted_tuples(store.read(), "hour", "carbon", "outcome") == [
            (NOON, 1, "kept"),
            (NOON + HOUR, None, "updated"),
            (NOON + 3 * HOUR, 4, "inserted"),
        ]
    assert to_sorted_tuples(store.quarantined(), "message_id", "reasons") == [
        (14, "no_zone,no_ts")
    ]


def test_refresh_writes_only_affected_years_and_deletes_empty_years(spark, tmp_path):
    rows = [
        make_reading(NOON, 900),
        make_reading(NOON + HOUR, 100),
        make_reading(datetime(2023, 1, 1), 5),
    ]
    current_df = get_current_hourly_readings(
        make_readings_df(
            spark, [*rows, make_reading(NOON, zone_id="S", country="Sweden")]
        )
    )
    messages = [
        make_message(1, NOON, withdrawn=True),
        make_message(2, NOON, 7, zone_id="S", country=None),
    ]
    feed_df = frame(spark, "reading_feed", messages)
    yearly_stats = PublishedYearlyStats(spark, str(tmp_path))
    yearly_stats.publish(current_df)
    for _ in range(2):
        yearly_stats.refresh(current_df, feed_df)
        assert to_sorted_tuples(
            yearly_stats.read(),
            "country",
            "year",
            "n_readings",
            "max_carbon_intensity",
            "touched",
        ) == [
            (None, 2024, 1, 7, True),
            ("Italy", 2023, 1, 5, False),
            ("Italy", 2024, 1, 100, True),
        ]
    changes_df = spark.read.parquet(str(next(tmp_path.glob("*1-changes"))))
    assert to_sorted_tuples(changes_df, "country", "year") == [
        (None, 2024),
        ("Italy", 2024),
        ("Sweden", 2024),
    ]


def test_validation_splits_all_input_into_valid_and_quarantined_lines(spark, tmp_path):
    valid_row = {
        "dataset": "italy",
        "ts": str(NOON),
        "country": "Italy",
        "zone_id": "A",
        "carbon": "1500",
        "cfe": " 0 ",
    }
    overrides_by_line_id = {1: {}, 2: {"zone_id": " ", "cfe": "55 %"}, 3: HEADERS}
    lines = [
        {**valid_row, **overrides, "line_id": line_id}
        for line_id, overrides in overrides_by_line_id.items()
    ]
    validate_raw_readings(
        spark, write_tables(tmp_path, raw_readings=lines), str(tmp_path / "out")
    )
    valid_df = spark.read.parquet(f"{tmp_path}/out/lines/verdict=valid")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lines/verdict=quarantined")
    assert to_sorted_tuples(valid_df, "line_id", "ts", "carbon", "cfe") == [
        (1, NOON, 1500, 0)
    ]
    assert to_sorted_tuples(
        quarantined_df.select("line_id", "original.cfe", "reasons")
    ) == [
        (2, "55 %", "no_zone,bad_cfe"),
        (3, HEADERS["cfe"], "header"),
    ]


def test_export_run_times_writes_list_to_single_csv(spark, tmp_path):
    timings = [(1, "df", "csv", 0.1, 2.0)] * 2
    for _ in range(2):
        assert (
            to_sorted_tuples(export_run_times(spark, timings, str(tmp_path))) == timings
        )
    assert read_csv_lines(tmp_path / "times") == [
        "Query,Tipo,Formato,Load_time,Exec_Time",
        *["1,df,csv,0.1,2.0"] * 2,
    ]


def test_compare_formats_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="orc"):
        compare_formats(make_readings_df(spark, []), str(tmp_path), ["csv", "orc"])
    assert not list(tmp_path.iterdir())


def test_write_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is staged by the test")

    column_exprs = [f"string(id) AS {name}" for name in REQUIRED_COLUMNS]
    input_df = spark.range(0, 300, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 'italy', 'sweden') AS dataset", *column_exprs
    )
    failing_df = input_df.mapInArrow(
        fail_first_attempt_after_last_batch, input_df.schema
    )

    write_datasets(failing_df, f"{tmp_path}/data", "csv")
    assert (
        load_dataset(spark, f"{tmp_path}/data", "italy/italy_dataset.csv").count()
        == 100
    )
    table = UpsertTable(spark, f"{tmp_path}/table", input_df.schema, ["ts"])
    table.upsert(failing_df, 0)
    assert_same_rows(table.read(), input_df)


class TestCommandLine:
    def test_query_accepts_parameters_as_cli_options(self, spark, tmp_path):
        rows = [
            make_reading(NOON, record_id=1),
            make_reading(NOON, 7, record_id=2, country="Sweden"),
        ]
        command = [
            "query",
            "monthly_means",
            "--source",
            write_tables(tmp_path, readings=rows),
        ]
        for options, carbon in (([], 100.0), (["--country", "Sweden"], 7.0)):
            main([*command, *options, "--output", str(tmp_path)])
            expected_df = spark.createDataFrame(
                [(2024, 6, carbon, 50.0)], MONTHLY_SCHEMA
            )
            assert_same_rows(
                spark.read.parquet(f"{tmp_path}/monthly_means"), expected_df
            )

    def test_lists_queries_and_shows_defaults_in_help(self, capsys):
        main(["list"])
        assert "stream_zone_status" in capsys.readouterr().out
        with pytest.raises(SystemExit):
            main(["query", "monthly_means_as_of", "--help"])
        assert "default: 2025-01-01 00:00:00" in capsys.readouterr().out

    def test_intake_and_merge_resume_from_persisted_state(
        self, spark, tmp_path, capsys
    ):
        for feed in ([make_message(1, NOON, 5)], [make_message(2, NOON + HOUR, 6)]):
            input_tables = {
                "source_files": [make_source_file(1, "x")],
                "readings": [make_reading(NOON, record_id=1)],
            }
            data_dir = write_tables(tmp_path, reading_feed=feed, **input_tables)
            main(
                [
                    "intake",
                    "--source",
                    f"{data_dir}/source_files.parquet",
                    "--destination",
                    f"{tmp_path}/intake",
                ]
            )
            main(
                [
                    "merge",
                    "--source",
                    data_dir,
                    "--destination",
                    f"{tmp_path}/store",
                    "--output",
                    str(tmp_path),
                ]
            )
        assert capsys.readouterr().out.splitlines() == [
            "recorded as run 1",
            "no new downloads",
        ]
        merged_df = ReadingStore(spark, f"{tmp_path}/store").read()
        assert to_sorted_tuples(merged_df, "carbon", "outcome") == [
            (5, "updated"),
            (6, "inserted"),
        ]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/current_readings"), merged_df)
