"""Helpers for building small test tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridlume.operators.prepare import prepare
from gridlume.schema import HEADERS, sanitize

NAN, INF = float("nan"), float("inf")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FLAG = pa.bool_()
_FLOAT, _DOUBLE = pa.float32(), pa.float64()
_READING_FIELDS = {
    "ts": _TIME,
    "country": _TEXT,
    "zone_id": _TEXT,
    "carbon": _FLOAT,
    "cfe": _FLOAT,
    "data_estimated": _FLAG,
}
SCHEMAS = {
    "readings": {
        "record_id": _ID,
        **_READING_FIELDS,
        "renewable_percentage": _FLOAT,
        "data_source": _TEXT,
    },
    "raw_readings": {"line_id": _ID, "dataset": _TEXT, **dict.fromkeys(HEADERS, _TEXT)},
    "source_files": {
        "file_id": _ID,
        "dataset": _TEXT,
        "file_name": _TEXT,
        "fetched_at": _TIME,
        "body": _TEXT,
    },
    "reading_feed": {
        "message_id": _ID,
        "published_at": _TIME,
        "withdrawn": _FLAG,
        **_READING_FIELDS,
    },
    "run_times": {
        "query_no": _ID,
        "tipo": _TEXT,
        "formato": _TEXT,
        "load_time": _DOUBLE,
        "exec_time": _DOUBLE,
    },
    "countries": {
        "country": _TEXT,
        "dataset": _TEXT,
        "grid_region": _TEXT,
        "utc_offset_minutes": pa.int32(),
    },
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows keyed by short column names. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def write_table(table_name: str, rows: Iterable[dict], path: Path) -> None:
    """Write the rows to a single Parquet file using the table's storage column names."""
    arrow_table = make_arrow_table(table_name, rows)
    if table_name in ("readings", "raw_readings"):
        arrow_table = arrow_table.rename_columns(
            [
                sanitize(HEADERS.get(name, name)).lower()
                for name in arrow_table.column_names
            ]
        )
    pq.write_table(arrow_table, path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            table_name, tables.get(table_name, []), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _spark_schema(table_name)
    )


def _spark_schema(table_name: str) -> str:
    spark_types = {
        _ID: "long",
        _TIME: "timestamp_ntz",
        _FLAG: "boolean",
        pa.int32(): "int",
    }
    return ", ".join(
        f"{name} {spark_types.get(arrow_type, arrow_type)}"
        for name, arrow_type in SCHEMAS[table_name].items()
    )


def make_reading(
    ts: datetime | None,
    carbon: float | None = 100.0,
    cfe: float | None = 50.0,
    **overrides,
) -> dict:
    return {
        "ts": ts,
        "country": "Italy",
        "zone_id": "A",
        "carbon": carbon,
        "cfe": cfe,
        **overrides,
    }


def make_series(
    start: datetime,
    values: Iterable[float | None],
    measure: str = "carbon",
    step=HOUR,
    **overrides,
) -> list[dict]:
    """Build one reading per value, at intervals of ``step`` from ``start``."""
    return [
        make_reading(start + index * step, **{measure: value}, **overrides)
        for index, value in enumerate(values)
    ]


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a prepared readings DataFrame. ``record_id`` defaults to the row's index in the input."""
    indexed_rows = [{"record_id": index, **row} for index, row in enumerate(rows)]
    return prepare(
        frame(spark, "readings", indexed_rows),
        keep=["record_id", "zone_id", "data_estimated"],
    )


def make_message(
    message_id: int, ts: datetime | None, carbon: float | None = 100.0, **overrides
) -> dict:
    metadata = {
        "message_id": message_id,
        "published_at": ts or datetime(2025, 1, 1),
        "withdrawn": False,
    }
    return {**metadata, **make_reading(ts, carbon), **overrides}


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
