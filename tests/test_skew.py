"""Skewed keys are distributed across tasks without changing results."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from gridlume.operators.components import find_connected_components
from gridlume.operators.country_names import fuzzy_match_countries
from gridlume.operators.current import current_readings
from gridlume.operators.skew import OrderedGroups, with_group_aggregates
from gridlume.plans.catalogue import discover_queries, get_query_sql
from gridlume.plans.quality import RESOLVE_COUNTRY_NAMES_SQL
from gridlume.sources import tables
from tests.compare import assert_same_rows, run_sql
from tests.rows import HOUR, make_message, make_reading, to_sorted_tuples, write_tables


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which have key 0."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 300) AS key", "pmod(hash(id), 1000) AS value"
    )


def test_group_aggregates_match_window_aggregates(lopsided):
    totals_df = with_group_aggregates(
        lopsided, ["key"], {"total": F.sum("value")}, "id"
    )
    expected_df = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df.select(*expected_df.columns), expected_df)


def test_skewed_group_is_split_evenly_and_matches_window_functions(lopsided):
    value = col("value")
    row_filter = ~col("id").between(400, 2200)
    window = Window.partitionBy("key").orderBy("id")
    window_exprs = {
        "position": row_number(),
        "next": lead(value),
        "least": F.min(value),
    }
    expected_df = (
        lopsided.withColumn("previous", lag(value).over(window))
        .where(row_filter)
        .withColumns({name: expr.over(window) for name, expr in window_exprs.items()})
    )
    groups = OrderedGroups.of(lopsided, ["key"], ["id"])
    assert (
        max(size for _, size in to_sorted_tuples(groups.rows.groupBy("slice").count()))
        < 600
    )
    groups = (
        groups.with_previous("previous", value)
        .where(row_filter)
        .with_position("position")
    )
    groups = groups.with_next("next", value).with_running_min("least", value)
    assert_same_rows(groups.rows.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("n_rows", [10, 1_200_000])
def test_ordered_groups_deduplicates_small_and_large_inputs(spark, n_rows):
    duplicates_df = spark.range(n_rows).selectExpr("0 AS key", "id div 2 AS id")
    assert OrderedGroups.of(duplicates_df, ["key"], ["id"]).rows.count() == n_rows // 2


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, capsys):
    zone_expr = "string(if(id % 3 = 0, 0, id)) AS zone_id"
    df = spark.range(3_000_000).selectExpr(
        "id AS record_id", zone_expr, "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ts"
    )
    current_readings(df).explain()
    assert (
        "row_number(), 1, Partial" in capsys.readouterr().out.partition("Exchange")[2]
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed tables in which a third of the rows share one zone-hour or file name."""
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    readings, messages, files = [], [], []
    for i in range(1500):
        zone, hour = (
            ("A", 5) if i % 3 == 0 else (rng.choice("ABCD"), rng.randrange(100))
        )
        ts = start + hour * HOUR
        carbon = rng.randrange(3)
        published_at = start + rng.randrange(200) * HOUR
        readings.append(make_reading(ts, carbon, zone_id=zone, record_id=i))
        messages.append(
            make_message(
                i,
                ts,
                carbon,
                zone_id=zone,
                published_at=published_at,
                data_estimated=rng.random() < 0.9,
            )
        )
        file_name = f"{zone}{hour}.csv"
        files.append(
            {
                "file_id": i,
                "dataset": "italy",
                "file_name": file_name,
                "fetched_at": published_at,
                "body": str(carbon),
            }
        )
    data_dir = tmp_path_factory.mktemp("hot")
    return write_tables(
        data_dir,
        readings=readings + readings[:99],
        reading_feed=messages + messages[:99],
        source_files=files,
    )


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_readings",
        "largest_ramps",
        "merge_feed",
        "reconcile_feed",
        "resumable_ingest",
        "revision_history",
        "stream_estimate_errors",
        "zone_vs_country",
    ],
)
def test_query_matches_reference_sql_on_skewed_data(spark, hot_dir, name):
    assert_same_rows(
        discover_queries()[name](spark, hot_dir), run_sql(get_query_sql(name), hot_dir)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            find_connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_fuzzy_join_on_substrings_matches_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(0)

    def generate_names(count: int) -> set[str]:
        alphabet = [
            "a",
            "B",
            "c",
            " ",
            "\N{LATIN SMALL LETTER E WITH ACUTE}",
            "e\N{COMBINING ACUTE ACCENT}",
            "😀",
        ]
        return {
            "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)
        }

    countries = [{"country": name, "dataset": "any"} for name in generate_names(40)]
    readings = [
        {"record_id": i, "country": name} for i, name in enumerate(generate_names(1500))
    ]
    data_dir = write_tables(tmp_path, readings=readings, countries=countries)
    resolved_df = fuzzy_match_countries(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir)
    )
    assert_same_rows(resolved_df, run_sql(RESOLVE_COUNTRY_NAMES_SQL, data_dir))
