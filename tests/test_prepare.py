from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from gridlume.operators.prepare import (
    union_by_name,
    prepare,
    prepare_text,
    with_published_names,
)
from gridlume.schema import (
    HEADERS,
    REQUIRED_COLUMNS,
    sanitize,
    with_csv_headers,
    with_stored_names,
)
from tests.rows import frame, make_reading, make_readings_df, to_sorted_tuples

TIMESTAMP_CASES = {
    "2021-12-31 23:00:00": datetime(2021, 12, 31, 23),
    " 2024-02-29T01:02:03Z ": datetime(2024, 2, 29, 1, 2, 3),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    **dict.fromkeys(
        [
            "2021-02-29 00:00:00",
            "2021-01-01 24:00:00",
            "31/12/2021 23:00",
            "2021",
            "2021-01-01",
            "",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-01-01 00:00:00.5",
            "2021-01-01 00:00:00+01:00",
            "0000-01-01 00:00:00",
            HEADERS["ts"],
        ]
    ),
}
NUMBER_CASES = {
    "12.5": 12.5,
    " +5 ": 5.0,
    ".5": 0.5,
    "5.": 5.0,
    "-1.5E+2": -150.0,
    "16777217": 16777216.0,
    **dict.fromkeys(
        [
            "12,5",
            "55.1 %",
            "NaN",
            "Infinity",
            "1e39",
            "1f",
            "0x10",
            "-",
            "",
            "\t5",
            "5\n",
            "١٢",
        ]
    ),
}


@pytest.mark.parametrize(
    ("column", "cases"), [("ts", TIMESTAMP_CASES), ("carbon", NUMBER_CASES)]
)
def test_parses_valid_values_and_nulls_invalid_ones(spark, column, cases):
    raw_df = frame(
        spark,
        "raw_readings",
        [{"dataset": raw_value, column: raw_value} for raw_value in cases],
    )
    assert (
        dict(
            to_sorted_tuples(prepare_text(raw_df, keep=["dataset"]), "dataset", column)
        )
        == cases
    )


def test_only_empty_country_string_becomes_null(spark):
    raw_df = frame(
        spark, "raw_readings", [{"country": name} for name in ("", " ", " Italy")]
    )
    assert to_sorted_tuples(prepare_text(raw_df), "country") == [
        (None,),
        (" ",),
        (" Italy",),
    ]


def test_sanitises_column_names():
    assert [sanitize(HEADERS[name]) for name in REQUIRED_COLUMNS] == [
        "Datetime__UTC_",
        "Country",
        "Carbon_intensity_gCO_eq_kWh__direct_",
        "Carbon_free_energy_percentage__CFE__",
    ]
    assert sanitize("é😀 1") == sanitize(sanitize("é😀 1")) == "___1"


@pytest.mark.parametrize(
    "spell", [with_csv_headers, with_stored_names, with_published_names]
)
def test_resolves_columns_regardless_of_naming_case_and_order(spark, spell):
    renamed_df = spell(
        make_readings_df(spark, [make_reading(datetime(2021, 12, 31, 23))])
    )
    reordered_df = renamed_df.select(*reversed(renamed_df.columns)).toDF(
        *(name.upper() for name in reversed(renamed_df.columns))
    )
    assert to_sorted_tuples(prepare(reordered_df)) == [
        (datetime(2021, 12, 31, 23), "Italy", 100.0, 50.0, 2021, 12)
    ]


def test_timezone_aware_timestamp_is_read_in_utc(spark):
    tz_aware_df = spark.sql(
        "SELECT TIMESTAMP '2022-01-01 00:00:00Z' AS ts, 'Italy' AS country, 1.5D AS carbon, 2 AS cfe"
    )
    assert to_sorted_tuples(prepare(tz_aware_df)) == [
        (datetime(2022, 1, 1), "Italy", 1.5, 2.0, 2022, 1)
    ]


def test_missing_or_duplicate_required_column_raises(spark):
    readings_df = make_readings_df(spark, [])
    with pytest.raises(ValueError, match="CFE.* is absent"):
        prepare(readings_df.drop("cfe"))
    with pytest.raises(ValueError, match="more than once"):
        prepare(readings_df.withColumn(HEADERS["cfe"], lit(1)))


def test_stored_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="collide"):
        with_stored_names(spark.sql("SELECT 1 AS `Data source`, 2 AS `data-source`"))


def test_union_matches_columns_by_name(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 2 AS B, 1 AS A")
    assert to_sorted_tuples(union_by_name(first_df, second_df)) == [(1, 2), (1, 2)]
    with pytest.raises(ValueError, match="'b'"):
        union_by_name(first_df, second_df.drop("b"))
