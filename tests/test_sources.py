import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from gridlume.operators.prepare import prepare
from gridlume.runtime import materialized, temporary_work
from gridlume.schema import HEADERS, REQUIRED_COLUMNS, sanitize, with_short_names
from gridlume.sources import datasets
from gridlume.sources.documents import ConnectorStore, JsonFolderStore
from gridlume.sources.filesystem import CreatedFolderTracker, exists
from gridlume.sources.formats import FORMATS
from gridlume.sources.upsert_table import UpsertTable
from gridlume.sources.yearly_store import YearlyStore
from tests.compare import assert_same_rows
from tests.rows import frame, make_reading, make_readings_df, to_sorted_tuples

EDGE_CASE_TEXT = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    'say ""hi""',
    "x\ny",
    "x\r\ny",
    "\\",
    "#",
    "\\N",
    "é😀",
    "\x00",
    "\ufdd0\ufdd1",
]
EDGE_CASE_DATASET_NAMES = [
    "italy",
    "007",
    "",
    "..",
    "../up",
    "a/b",
    "_hidden",
    ".dot",
    "a b+c",
    "50%",
    "%",
]
EDGE_CASE_DATASET_NAMES += ["é", "*{x}[y]", "k=v:w", "ж" * 100]


def make_raw_readings_df(spark, rows):
    return frame(spark, "raw_readings", rows).select("dataset", *REQUIRED_COLUMNS)


def load_all_datasets(spark, base_dir):
    file_names = datasets.list_datasets(spark, str(base_dir))
    loaded_df = datasets.load_datasets(
        spark, str(base_dir), file_names, with_short_names, dataset=datasets.dataset_of
    )
    return loaded_df.select("dataset", *REQUIRED_COLUMNS)


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_and_dataset_names_round_trip_and_second_write_overwrites(
    spark, tmp_path, file_format
):
    edge_case_rows = [
        {"dataset": "italy", **dict.fromkeys(REQUIRED_COLUMNS, text)}
        for text in EDGE_CASE_TEXT
    ]
    df = make_raw_readings_df(
        spark,
        edge_case_rows
        + [{"dataset": name, "country": name} for name in EDGE_CASE_DATASET_NAMES],
    )
    base_dir = tmp_path / "base"
    for _ in range(2):
        datasets.write_datasets(df, str(base_dir), file_format)
        assert_same_rows(load_all_datasets(spark, base_dir), df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["base"]
    assert not list(base_dir.glob("_*"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_headers_are_preserved_in_csv_and_sanitized_in_other_formats(
    spark, tmp_path, file_format
):
    datasets.write_datasets(
        make_raw_readings_df(spark, [{"dataset": "italy"}]), str(tmp_path), file_format
    )
    loaded_df = datasets.load_dataset(
        spark, str(tmp_path), f"italy/italy_dataset.{file_format}"
    )
    headers = [HEADERS[name] for name in REQUIRED_COLUMNS]
    assert loaded_df.columns == (
        headers if file_format == "csv" else [sanitize(header) for header in headers]
    )


def test_datasets_with_the_same_columns_share_a_scan(spark, tmp_path, capsys):
    file_contents = {"a.csv": "x,y\n1,2", "b.csv": "y,x\n4,3", "c.csv": "x,y\n5,6"}
    for name, content in file_contents.items():
        (tmp_path / name).write_text(content)
    loaded_df = datasets.load_datasets(
        spark, str(tmp_path), list(file_contents), lambda df: df
    )
    assert to_sorted_tuples(loaded_df) == [("1", "2"), ("3", "4"), ("5", "6")]
    loaded_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2


@pytest.mark.parametrize("file", ["x.csv", "x.csv/part.csv"])
def test_first_column_is_recognized_after_byte_order_mark(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text(
        "Country,ts,carbon,cfe\r\nItaly,,1,2\r\n", encoding="utf-8-sig"
    )
    assert to_sorted_tuples(
        datasets.load_datasets(spark, str(tmp_path), ["x.csv"], prepare),
        "country",
        "cfe",
    ) == [("Italy", 2)]


@pytest.mark.parametrize("file", ["x.csv", "x.csv/part.csv"])
def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text(
        'n,remark\n0,"left open\n' + "".join(f"{n},fine\n" for n in range(1, 100))
    )
    loaded_df = datasets.load_dataset(spark, str(tmp_path), "x.csv")
    assert to_sorted_tuples(loaded_df.select(loaded_df.n.cast("int"))) == [
        (n,) for n in range(100)
    ]


def test_dataset_name_is_recovered_from_file_path(spark, tmp_path):
    datasets.write_datasets(
        make_raw_readings_df(
            spark, [{"dataset": n, "country": n} for n in EDGE_CASE_DATASET_NAMES]
        ),
        str(tmp_path),
        "avro",
    )

    def select_country_and_dataset(df):
        return df.select(
            "country",
            datasets.source_columns_from_uri(col("_metadata.file_path"))[
                "dataset"
            ].alias("dataset"),
        )

    loaded_df = datasets.load_datasets(
        spark,
        str(tmp_path),
        datasets.list_datasets(spark, str(tmp_path)),
        select_country_and_dataset,
    )
    assert to_sorted_tuples(loaded_df) == sorted(
        (name, name) for name in EDGE_CASE_DATASET_NAMES
    )


def test_csv_schema_is_inferred_when_enabled(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\r\n1.5,x\r\n")
    inferred_df = datasets.load_dataset(spark, str(tmp_path), "x.csv", inferSchema=True)
    assert inferred_df.dtypes == [("a", "double"), ("b", "string")]


def test_inferred_timestamp_stays_in_utc(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        "ts,country,carbon,cfe\n2021-12-31 23:00:00,Italy,1.5,2\n"
    )
    inferred_df = datasets.load_dataset(spark, str(tmp_path), "x.csv", inferSchema=True)
    assert to_sorted_tuples(prepare(inferred_df)) == [
        (datetime(2021, 12, 31, 23), "Italy", 1.5, 2.0, 2021, 12)
    ]


@pytest.mark.parametrize(
    "file_name", ["italy/a.json", "italy/a.CSV", "italy/a.csv.tmp", "csv", "a.csv/b"]
)
def test_unknown_extension_raises_error_with_file_name(spark, file_name):
    with pytest.raises(ValueError, match=file_name):
        datasets.load_dataset(spark, "anywhere", file_name)


def test_collection_write_defaults_to_overwrite_and_supports_append(spark, tmp_path):
    store = JsonFolderStore(str(tmp_path), "grid")
    df = make_readings_df(
        spark,
        [
            make_reading(datetime(2021, 3, 14, 2, 30), 0.1, None, country=text)
            for text in EDGE_CASE_TEXT
        ],
    )
    for write_options in ({}, {}, {"mode": "append"}):
        store.write(df, "hours", **write_options)
    assert_same_rows(store.read(spark, "hours", df.schema), df.union(df))
    assert (tmp_path / "grid" / "hours").is_dir()
    with pytest.raises(ValueError, match="ignore"):
        store.write(df, "hours", mode="ignore")


def test_connector_write_passes_database_collection_and_mode(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, request):
            self.request = request

        def write(self, rows):
            with open(self.request.pop("log"), "a") as log:
                print(json.dumps({**self.request, "rows": len(list(rows))}), file=log)
            return WriterCommitMessage()

    class Connector(DataSource):
        def writer(self, schema, overwrite):
            return RecordingWriter({**self.options, "overwrite": overwrite})

    spark.dataSource.register(Connector)
    store = ConnectorStore("Connector", "grid", {"log": str(tmp_path / "log")})
    store.write(spark.range(3).coalesce(1), "first")
    store.write(spark.range(2).coalesce(1), "second", mode="append")
    assert [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ] == [
        {"database": "grid", "collection": "first", "overwrite": True, "rows": 3},
        {"database": "grid", "collection": "second", "overwrite": False, "rows": 2},
    ]


def test_connector_read_passes_collection_and_schema(spark):
    class EchoReader(DataSourceReader):
        def __init__(self, values):
            self.values = values

        def read(self, partition):
            yield self.values

    class EchoConnector(DataSource):
        def reader(self, schema):
            return EchoReader(tuple(self.options[name] for name in schema.names))

    spark.dataSource.register(EchoConnector)
    store = ConnectorStore("EchoConnector", "grid", {"region": "north"})
    documents_df = store.read(
        spark, "query_1", "collection string, database string, region string"
    )
    assert to_sorted_tuples(documents_df) == [("query_1", "grid", "north")]


def test_only_folders_created_by_the_run_are_removed(spark, tmp_path):
    existing_dir = tmp_path / "found"
    new_dir = tmp_path / "made"
    existing_dir.mkdir()
    tracker = CreatedFolderTracker(spark)
    for folder in (existing_dir, new_dir):
        Path(tracker.claim(str(folder))).mkdir(exist_ok=True)
        tracker.discard(str(folder))
    assert (existing_dir.exists(), new_dir.exists()) == (True, False)


def test_temporary_work_removes_only_tables_created_in_its_scope(spark):
    outer_df = materialized(spark.range(3))
    with temporary_work(spark):
        temp_file, *_ = materialized(spark.range(3)).inputFiles()
        assert exists(spark, temp_file)
    assert (exists(spark, temp_file), outer_df.count()) == (False, 3)


class TestUpsertTable:
    SCHEMA = StructType().add("key", "string").add("value", "integer")

    def table(self, spark, table_dir, **options):
        return UpsertTable(spark, str(table_dir), self.SCHEMA, ["key"], **options)

    def rows(self, spark, values_by_key):
        return spark.createDataFrame(list(values_by_key.items()), self.SCHEMA).coalesce(
            1
        )

    @pytest.mark.parametrize(
        ("file_format", "part"),
        [("parquet", None), ("json", None), ("parquet", "ascii(key)")],
    )
    def test_upserts_match_reference_dict_across_compactions(
        self, spark, tmp_path, file_format, part
    ):
        table = self.table(
            spark,
            tmp_path,
            file_format=file_format,
            compact_after=2,
            part=part and expr(part),
        )
        batches = [
            {"a": 1, None: 2},
            {"b": 3},
            {"a": None},
            {None: 4, "c": None},
            {"a": 5},
        ]
        batches += [{"b": None}, {None: None}, {}]
        expected = {}
        assert (table.last_version(), to_sorted_tuples(table.read())) == (None, [])
        for version, changes in enumerate(batches):
            changes_df = self.rows(spark, changes)
            table.upsert(changes_df, version, delete_where=changes_df.value.isNull())
            assert dict(to_sorted_tuples(table.read(before=version))) == expected
            expected = {
                key: value
                for key, value in {**expected, **changes}.items()
                if value is not None
            }
            assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
                expected.items(), key=str
            )
        assert not list(
            tmp_path.glob("*0-changes")
        ), "superseded folders of this run are cleared"

    def test_compaction_rewrites_only_changed_partitions(self, spark, tmp_path):
        table = self.table(spark, tmp_path, compact_after=1, part=F.ascii("key"))
        table.replace(self.rows(spark, {"a": 0, "b": 0}), 0)
        for version in range(1, 5):
            assert table.upsert(self.rows(spark, {"b": version}), version) == [ord("b")]
        assert [
            folder.parent.name for folder in tmp_path.glob(f"*/part_no={ord('a')}")
        ] == ["0000000000-whole"]
        assert len(list(tmp_path.glob("*-parts"))) == 2
        assert (
            to_sorted_tuples(table.read()),
            to_sorted_tuples(table.read(parts=[ord("b")])),
        ) == ([("a", 0), ("b", 4)], [("b", 4)])

    def test_uncommitted_write_is_ignored_and_overwritten_on_replay(
        self, spark, tmp_path
    ):
        table = self.table(spark, tmp_path)
        table.replace(self.rows(spark, {"a": 1}), 0)
        table.upsert(self.rows(spark, {"a": 2, "b": 2}), 1)
        next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()

        reopened_table = self.table(spark, tmp_path)
        assert (
            reopened_table.last_version(),
            to_sorted_tuples(reopened_table.read()),
        ) == (0, [("a", 1)])
        for _ in range(2):
            reopened_table.upsert(self.rows(spark, {"a": 3}), 1)
            assert to_sorted_tuples(reopened_table.read()) == [("a", 3)]


class TestYearlyStore:
    COUNTRIES = (None, "", "Italy", "italy", "a/b, c", "long" * 100)

    @pytest.fixture
    def store(self, spark, tmp_path):
        timestamps = (None, datetime(2023, 12, 31, 23), datetime(2024, 1, 1))
        store = YearlyStore(spark, str(tmp_path))
        store.replace(
            make_readings_df(
                spark,
                [
                    make_reading(ts, country=name)
                    for ts in timestamps
                    for name in self.COUNTRIES
                ],
            )
        )
        return store

    def test_partition_read_prunes_other_partitions(self, store, tmp_path):
        assert all(
            to_sorted_tuples(store.read_division(name, None), "country") == [(name,)]
            for name in self.COUNTRIES
        )
        # Corrupt every file outside the target partition so the read fails if it opens one.
        for file in tmp_path.rglob("*.parquet"):
            if (
                file.parent
                != tmp_path / "year=2024" / "country_key=__HIVE_DEFAULT_PARTITION__"
            ):
                file.write_text("not Parquet")
        assert to_sorted_tuples(store.read_division(None, 2024), "country", "year") == [
            (None, 2024)
        ]

    def test_reload_overwrites_only_the_target_year(self, spark, store, tmp_path):
        def get_other_year_mtimes():
            files = tmp_path.rglob("*.parquet")
            return {
                file: file.stat().st_mtime_ns
                for file in files
                if "year=2024" not in file.parts
            }

        mtimes_before = get_other_year_mtimes()
        reload_df = make_readings_df(
            spark,
            [
                make_reading(datetime(2024, 6, 1), 7),
                make_reading(datetime(2023, 6, 1), 7),
            ],
        )
        for _ in range(2):
            store.reload_year(reload_df, 2024)
            assert to_sorted_tuples(
                store.read().where("year = 2024 OR carbon = 7"), "year", "carbon"
            ) == [(2024, 7)]
        assert get_other_year_mtimes() == mtimes_before
