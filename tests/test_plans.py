"""Check physical plans for the scan and shuffle patterns needed to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from gridlume.plans.catalogue import discover_queries
from gridlume.runtime import get_shared_folder


@pytest.fixture
def plans_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that lists a query's plans: one per write, checkpoint, collect or count, then the result's."""
    plans = []

    def capture_plan(df) -> None:
        df.explain("formatted")
        plans.append(capsys.readouterr().out)

    def patch_action(cls: type, action: str, get_df) -> None:
        original = getattr(cls, action)
        monkeypatch.setattr(
            cls,
            action,
            lambda self, *args, **kwargs: capture_plan(get_df(self))
            or original(self, *args, **kwargs),
        )

    for action in ("save", "parquet"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    for action in ("checkpoint", "collect", "count"):
        patch_action(type(spark.range(0)), action, lambda df: df)

    def explain(name: str, **options) -> list[str]:
        plans.clear()
        capture_plan(discover_queries()[name](spark, sample_dir, **options))
        return list(plans)

    return explain


@pytest.fixture
def plan_of(plans_of):
    return lambda name: "\n".join(plans_of(name))


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("prepare_stored_readings", 0),
        ("monthly_means", 1),
        ("carbon_cfe_fit", 1),
        ("cleanest_daily_window", 1),
        ("yearly_stats", 2),
        ("monthly_rankings", 2),
        ("series_time_range", 2),
        ("year_over_year", 2),
        ("seasonal_decomposition", 2),
        ("rolling_means", 2),
        ("carbon_outliers", 2),
        ("largest_ramps", 3),
        ("stuck_values", 3),
        ("reading_gaps", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (count("Scan", plan), count("Exchange", plan)) == (1, shuffles)
    assert not re.search("Join|CartesianProduct|Python|Pandas", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("monthly_means")
    assert re.search(r"PushedFilters: .*EqualTo\(country,Italy\)", plan)
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("largest_ramps"))


@pytest.mark.parametrize(
    "name",
    [
        "rolling_means",
        "fill_short_gaps",
        "clean_streaks",
        "reading_gaps",
        "largest_ramps",
    ],
)
def test_no_shuffle_partitions_by_zone_alone(plan_of, name):
    assert not re.search(r"hashpartitioning\(zone_id#\d+, \d+\)", plan_of(name))


def test_small_feed_is_merged_without_shuffling_target(plans_of):
    assert count("Exchange", plans_of("merge_feed")[-1]) == 0


@pytest.mark.parametrize("name", ["zone_vs_country", "dedupe_readings", "merge_feed"])
def test_readings_are_scanned_once(plan_of, name):
    assert len(re.findall(r"Location: .*/readings\.parquet", plan_of(name))) == 1


def test_no_shuffle_partitions_by_hour_alone(plan_of):
    assert not re.search(
        r"hashpartitioning\(hour_no#\d+L, \d+\)", plan_of("zone_vs_country")
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [("ingest_source_files", "body#"), ("partitioned_store", "data_source#")],
)
def test_wide_columns_are_not_shuffled(plan_of, name, column):
    shuffles = get_shuffled_columns(plan_of(name))
    assert shuffles and not any(column in columns for columns in shuffles)


def test_mixed_formats_use_one_scan_per_format(plans_of):
    assert count("Scan", plans_of("load_by_extension")[-1]) == 3


def test_ingest_rerun_does_not_scan_staging_data(plans_of, tmp_path):
    for _ in range(2):
        plans = plans_of("ingest_source_files", destination=str(tmp_path))
        assert not re.search("Location: .*_staging", "".join(plans))


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///work/")) == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
