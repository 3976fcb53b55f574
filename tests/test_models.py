"""Test models against brute-force references, synthetic ground truth and held-out data."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from gridlume.models import (
    ConvergenceError,
    clustering,
    daily_levels,
    estimated,
    forecast,
    imputation,
    linear,
    neighbours,
    outlook,
    shapes,
)
from gridlume.models.linear import LinearModel
from gridlume.plans import learning
from gridlume.plans import shared_sql as sql
from gridlume.sources import tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import BLOCK_BOUNDARY
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    make_reading,
    make_readings_df,
    make_series,
    to_sorted_tuples,
)

DAILY_CARBON_SQL = f"""
SELECT zone_id, day, avg(carbon) AS carbon FROM {sql.READINGS}
WHERE zone_id IS NOT NULL AND year BETWEEN 2021 AND 2024 AND carbon BETWEEN 0 AND 1500 GROUP BY ALL ORDER BY ALL"""
COMPLETE_DAYS_SQL = f"""
SELECT zone_id, day, list(cfe::DOUBLE ORDER BY hour) AS cfe FROM {sql.CURRENT_READINGS}
WHERE cfe BETWEEN 0 AND 100 GROUP BY ALL HAVING count(*) = 24"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def join_daily_profiles(
    daily_pdf: pd.DataFrame, data_dir: str
) -> tuple[pd.DataFrame, np.ndarray]:
    expected_pdf = run_sql(COMPLETE_DAYS_SQL, data_dir).to_pandas()
    joined_pdf = daily_pdf.merge(expected_pdf, validate="1:1")
    assert len(joined_pdf) == len(daily_pdf) == len(expected_pdf)
    values = np.stack(joined_pdf.cfe)
    return joined_pdf, values - values.mean(axis=1, keepdims=True)


class TestDailyLevels:
    def split_by_trying_every_cut(self, values: np.ndarray) -> list[np.ndarray]:
        def cost(segment):
            return len(segment) * segment.var()

        costs = {
            split: cost(values[:split]) + cost(values[split:])
            for split in range(5, len(values) - 4)
        }
        split = min(costs, key=costs.get, default=None)
        if split is None or cost(values) - costs[split] <= max(0.25 * cost(values), 1):
            return [values]
        return self.split_by_trying_every_cut(
            values[:split]
        ) + self.split_by_trying_every_cut(values[split:])

    def test_level_shifts_match_brute_force(self, spark, data_dir):
        expected = []
        for zone_id, zone_pdf in (
            run_sql(DAILY_CARBON_SQL, data_dir).to_pandas().groupby("zone_id")
        ):
            days = list(zone_pdf.day)
            for segment in self.split_by_trying_every_cut(zone_pdf.carbon.to_numpy()):
                expected.append(
                    (
                        zone_id,
                        days[0],
                        days[len(segment) - 1],
                        len(segment),
                        pytest.approx(segment.mean()),
                    )
                )
                days = days[len(segment) :]
        assert to_sorted_tuples(learning.level_shifts(spark, data_dir)) == expected

    def test_ties_resolve_to_earliest_change_point(self, spark):
        readings_df = make_readings_df(
            spark,
            make_series(datetime(2022, 1, 1), [10] * 5 + [20] + [30] * 5, step=DAY),
        )
        segments_df = daily_levels.detect_level_segments(
            daily_levels.compute_daily_carbon(readings_df)
        )
        assert to_sorted_tuples(segments_df, "first_day", "n_days") == [
            (date(2022, 1, 1), 5),
            (date(2022, 1, 6), 6),
        ]

    def assert_least_loss(self, trends_df, daily_pdf: pd.DataFrame):
        """Assert that each trend minimises the Huber loss. The loss is convex, so a zero gradient is sufficient."""
        zones = {
            zone_id: zone_pdf
            for zone_id, zone_pdf in daily_pdf.groupby("zone_id")
            if len(zone_pdf) >= 10
        }
        for row in trends_df.collect():
            zone_pdf = zones.pop(row.zone_id)
            x = np.array(
                [(day - date(2021, 1, 1)).days / 365.25 for day in zone_pdf.day]
            )
            residuals = zone_pdf.carbon.to_numpy() - row.intercept - row.slope * x
            losses = np.where(
                np.abs(residuals) <= 30, residuals**2 / 2, 30 * (np.abs(residuals) - 15)
            )
            gradients = residuals.clip(-30, 30)
            assert (row.n_days, row.loss) == (
                len(zone_pdf),
                pytest.approx(losses.sum(), abs=1e-6),
            )
            assert [
                gradients.sum(),
                gradients @ ((x - x.mean()) / x.std()),
            ] == pytest.approx([0, 0], abs=1e-3)
        assert not zones

    def test_robust_trends_minimise_huber_loss(self, spark, sample_dir):
        self.assert_least_loss(
            learning.robust_trend(spark, sample_dir),
            run_sql(DAILY_CARBON_SQL, sample_dir).to_pandas(),
        )

    def test_robust_trends_handle_noisy_constant_and_short_series(self, spark):
        rng = random.Random(0)
        values = {
            f"wild {n}": [rng.uniform(0, 1500) for _ in range(10 + n % 7)]
            for n in range(150)
        }
        values |= {
            "split": [0, 1500] * 6,
            "flat": [7] * 10 + [NAN, -1],
            "short": [1] * 9 + [None],
        }
        start = datetime(2024, 5, 1)
        rows = [
            row
            for zone, carbon in values.items()
            for row in make_series(start, carbon, step=DAY, zone_id=zone)
        ]
        daily_df = daily_levels.compute_daily_carbon(make_readings_df(spark, rows))
        self.assert_least_loss(
            daily_levels.fit_robust_trends(daily_df), to_pandas(daily_df)
        )


class TestClustering:
    def assert_tight(
        self,
        points: np.ndarray,
        labels: np.ndarray,
        k: int,
        min_agreement: float,
        max_inertia_ratio: float,
    ):
        assert set(labels) == set(range(k))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(k)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (sq_distances.argmin(axis=1) == labels).mean() >= min_agreement
        assert (
            sq_distances[np.arange(len(points)), labels].sum()
            <= max_inertia_ratio * ((points - points.mean(axis=0)) ** 2).sum()
        )
        return centroids

    def test_zone_years_form_four_clusters_ordered_by_carbon(
        self, spark, sample_dir, tmp_path
    ):
        clusters_pdf = to_pandas(
            learning.cluster_zone_years(spark, sample_dir, str(tmp_path))
        )
        means = clusters_pdf[["avg_carbon_intensity", "avg_cfe"]].to_numpy()
        self.assert_tight(
            (means - means.mean(axis=0)) / means.std(axis=0),
            clusters_pdf.cluster_no.to_numpy(),
            4,
            0.95,
            0.25,
        )
        carbon_by_cluster = clusters_pdf.groupby(
            "cluster_no"
        ).avg_carbon_intensity.mean()
        assert carbon_by_cluster.is_monotonic_increasing
        saved_centroids_pdf = pd.read_parquet(tmp_path / "centres").sort_values(
            "cluster_no"
        )
        assert list(saved_centroids_pdf.avg_carbon_intensity) == pytest.approx(
            list(carbon_by_cluster)
        )
        assert list(saved_centroids_pdf.std_avg_cfe) == pytest.approx(
            [means[:, 1].std()] * 4
        )

    def test_daily_profiles_form_six_clusters(self, spark, sample_dir, tmp_path):
        daily_pdf, points = join_daily_profiles(
            to_pandas(learning.cluster_day_shapes(spark, sample_dir, str(tmp_path))),
            sample_dir,
        )
        centroids = self.assert_tight(
            points, daily_pdf.cluster_no.to_numpy(), 6, 0.9, 0.6
        )
        assert list(daily_pdf.avg_cfe) == pytest.approx(
            list(daily_pdf.cfe.map(np.mean))
        )
        saved_centroids_pdf = pd.read_parquet(tmp_path / "centres").sort_values(
            ["cluster_no", "hour_of_day"]
        )
        assert list(saved_centroids_pdf.deviation) == pytest.approx(
            list(centroids.ravel())
        )

    @pytest.mark.parametrize(
        "cluster", [clustering.cluster_zone_years, clustering.cluster_day_shapes]
    )
    def test_results_are_independent_of_partitioning(self, spark, odd_dir, cluster):
        readings_df = tables.readings(spark, odd_dir)
        assert_same_rows(
            cluster(readings_df).labelled, cluster(readings_df.repartition(5)).labelled
        )

    @pytest.mark.parametrize(
        ("n_distinct", "expected"), [(1, 1), (3, 3), (4, 4), (6, 4)]
    )
    def test_cluster_count_is_min_of_k_and_distinct_points(
        self, spark, n_distinct, expected
    ):
        points_df = spark.range(500).selectExpr(
            "id", f"array(pow(1000, least(id, {n_distinct - 1}))) AS point"
        )
        clustered_df = clustering.assign_clusters(
            points_df, ["id"], "point", k=4, seed=0
        )
        assert to_sorted_tuples(clustered_df.select("cluster_no").distinct()) == [
            (label,) for label in range(expected)
        ]


class TestUnusualDays:
    def test_scores_match_svd_reconstruction_error(self, spark, data_dir):
        daily_pdf, points = join_daily_profiles(
            to_pandas(learning.unusual_days(spark, data_dir)), data_dir
        )
        centred = points - points.mean(axis=0)
        components = np.linalg.svd(centred, full_matrices=False)[2][:3]
        scores = np.linalg.norm(centred - centred @ components.T @ components, axis=1)
        assert list(daily_pdf.score) == pytest.approx(list(scores))
        assert list(daily_pdf.unusual) == list(scores > 3 * scores.mean())

    @pytest.mark.parametrize("n_days", [1, 4])
    def test_perfectly_reconstructed_days_score_zero(self, spark, n_days):
        rng = random.Random(0)
        readings_df = make_readings_df(
            spark,
            make_series(
                BLOCK_BOUNDARY, [rng.uniform(0, 100) for _ in range(24 * n_days)], "cfe"
            ),
        )
        assert (
            to_sorted_tuples(
                shapes.detect_anomalous_days(readings_df), "score", "unusual"
            )
            == [(0.0, False)] * n_days
        )


class TestNeighbours:
    def assert_exact(self, spark, points: np.ndarray, **options):
        zone_ids = [f"{i:04d}" for i in range(len(points))]
        profiles_df = spark.createDataFrame(
            zip(zone_ids, points.tolist()), "zone_id string, profile array<double>"
        )
        expected = []
        for zone_id, point in zip(zone_ids, points):
            candidates = sorted(
                pair
                for pair in zip(np.linalg.norm(points - point, axis=1), zone_ids)
                if pair[1] != zone_id
            )
            expected += [
                (zone_id, i + 1, neighbour_id, pytest.approx(distance))
                for i, (distance, neighbour_id) in enumerate(candidates[:5])
            ]
        assert (
            to_sorted_tuples(neighbours.find_nearest_zones(profiles_df, **options))
            == expected
        )

    def test_matches_brute_force_with_many_cells_and_duplicate_profiles(self, spark):
        rng = np.random.default_rng(0)
        distinct_profiles = rng.uniform(0, 80, (300, 3)) @ rng.uniform(
            0, 0.4, (3, 24)
        ) + rng.normal(0, 0.5, (300, 24))
        profiles = np.vstack(
            [
                distinct_profiles,
                distinct_profiles[:4],
                np.tile(distinct_profiles[9], (150, 1)),
            ]
        )
        self.assert_exact(spark, rng.permutation(profiles), cell_size=10)

    @pytest.mark.parametrize("n_zones", [1, 4])
    def test_fewer_zones_than_neighbours(self, spark, n_zones):
        self.assert_exact(
            spark, np.random.default_rng(0).uniform(0, 100, (n_zones, 24)), cell_size=2
        )


class TestForecast:
    ROWS = f"""
    WITH kept AS (FROM {sql.CURRENT_READINGS} WHERE carbon BETWEEN 0 AND 1500)
    SELECT b.zone_id, b.hour, b.carbon AS actual, a.carbon AS baseline
    FROM kept AS a JOIN kept AS b ON a.zone_id = b.zone_id AND a.hour + INTERVAL 24 HOUR = b.hour WHERE b.year = 2024"""

    def test_beats_naive_baseline_and_saved_model_reproduces_forecast(
        self, spark, sample_dir, tmp_path
    ):
        result_df = learning.forecast_day_ahead(spark, sample_dir, str(tmp_path))
        assert_same_rows(result_df.drop("predicted"), run_sql(self.ROWS, sample_dir))
        result_pdf = to_pandas(result_df)
        assert rmse(result_pdf.predicted, result_pdf.actual) < rmse(
            result_pdf.baseline, result_pdf.actual
        )
        examples_df = forecast.build_day_ahead_examples(
            tables.readings(spark, sample_dir)
        ).where("year(hour) = 2024")
        assert_same_rows(
            forecast.forecast(
                examples_df, LinearModel.load(spark, f"{tmp_path}/model")
            ),
            result_df,
        )

    def test_handles_edge_case_rows(self, spark, odd_dir):
        result_df = learning.forecast_day_ahead(spark, odd_dir)
        assert_same_rows(result_df.drop("predicted"), run_sql(self.ROWS, odd_dir))
        assert to_pandas(result_df).predicted.between(0, np.inf, inclusive="left").all()

    def test_features_do_not_leak_last_24_hours(self, spark):
        rng = random.Random(0)
        history = [rng.uniform(0, 900) for _ in range(200)]
        start = BLOCK_BOUNDARY - 210 * HOUR

        def build_features(recent_value: float):
            examples_df = forecast.build_day_ahead_examples(
                make_readings_df(
                    spark, make_series(start, history + [recent_value] * 40)
                )
            )
            return [
                row
                for row in to_sorted_tuples(examples_df.drop("actual"))
                if row[1] <= start + 223 * HOUR
            ]

        assert build_features(0) == build_features(1500)


class TestImputation:
    KEPT = f"""(SELECT *, coalesce(carbon BETWEEN 0 AND 1500, false) AS known, known AND hour(ts) % 6 <> 0 AS trains
                FROM {sql.CURRENT_READINGS} WHERE cfe BETWEEN 0 AND 100)"""

    def test_held_out_rmse_is_at_most_half_of_mean_baseline(self, spark, sample_dir):
        held_out_pdf = to_pandas(
            learning.impute_carbon(spark, sample_dir).where("role = 'test'")
        )
        train_mean = run_sql(
            f"SELECT avg(carbon) FROM {self.KEPT} WHERE trains", sample_dir
        )[0][0].as_py()
        assert (
            rmse(held_out_pdf.predicted, held_out_pdf.actual)
            <= rmse(train_mean, held_out_pdf.actual) / 2
        )

    def test_held_out_values_do_not_influence_predictions(self, spark, odd_dir):
        readings_df = tables.readings(spark, odd_dir)
        result_df = imputation.impute_carbon(readings_df)
        select_sql = "SELECT zone_id, hour, if(known, 'test', 'filled') AS role, if(known, carbon, NULL) AS actual"
        assert_same_rows(
            result_df.drop("predicted"),
            run_sql(f"{select_sql} FROM {self.KEPT} WHERE NOT trains", odd_dir),
        )
        assert to_pandas(result_df).predicted.between(0, 1500).all()
        altered_carbon = expr(
            "if(hour(ts) % 6 = 0 AND carbon BETWEEN 0 AND 1500, float(1), carbon)"
        )
        rerun_df = imputation.impute_carbon(
            readings_df.withColumn("carbon", altered_carbon)
        )
        assert_same_rows(rerun_df.drop("actual"), result_df.drop("actual"))

    def test_zone_without_known_carbon_falls_back_to_global_model(self, spark):
        train_rows = [
            make_reading(BLOCK_BOUNDARY + hour * HOUR, 500 - 50 * hour, 10 * hour)
            for hour in range(1, 6)
        ]
        result_df = imputation.impute_carbon(
            make_readings_df(
                spark,
                [*train_rows, make_reading(BLOCK_BOUNDARY, None, 80, zone_id="new")],
            )
        )
        assert to_sorted_tuples(result_df, "zone_id", "predicted") == [
            ("new", pytest.approx(100, abs=0.1))
        ]


class TestEstimated:
    def test_held_out_auc_meets_threshold(self, spark, sample_dir):
        labelled_pdf = to_pandas(
            learning.classify_estimated(spark, sample_dir).dropna()
        )
        is_estimate = labelled_pdf.data_estimated
        ranks = labelled_pdf.score.rank()
        roc_auc = (ranks[is_estimate].mean() - (is_estimate.sum() + 1) / 2) / (
            ~is_estimate
        ).sum()
        assert roc_auc >= 0.7

    def test_held_out_labels_do_not_influence_scores(self, spark, odd_dir):
        readings_df = tables.readings(spark, odd_dir)
        scored_df = estimated.score_estimated(readings_df, 2024)
        expected_sql = f"""SELECT zone_id, hour, data_estimated FROM {sql.CURRENT_READINGS}
                       WHERE isfinite(carbon) AND isfinite(cfe) AND (year >= 2024 OR data_estimated IS NULL)"""
        assert_same_rows(scored_df.drop("score"), run_sql(expected_sql, odd_dir))
        flipped_df = readings_df.withColumn(
            "data_estimated", expr("data_estimated <> (year >= 2024)")
        )
        assert_same_rows(
            estimated.score_estimated(flipped_df, 2024).drop("data_estimated"),
            scored_df.drop("data_estimated"),
        )

    @pytest.mark.parametrize("flag", [True, False, None])
    def test_handles_single_class_or_unlabelled_training_data(self, spark, flag):
        rows = [
            make_reading(datetime(2023, 1, 1), data_estimated=flag),
            make_reading(datetime(2024, 1, 1)),
        ]
        assert (
            to_pandas(estimated.score_estimated(make_readings_df(spark, rows), 2024))
            .score.between(0, 1)
            .all()
        )


class TestOutlook:
    def project(self, spark, histories: dict[str, list[float]]) -> pd.DataFrame:
        rows = [
            make_reading(
                datetime(2021 + month // 12, month % 12 + 1, 15),
                None,
                cfe,
                country=country,
            )
            for country, values in histories.items()
            for month, cfe in enumerate(values)
        ]
        outlier_rows = [
            make_reading(datetime(1970, 1, 1), None, 0, country=country)
            for country in histories
        ]
        outlier_rows += [
            make_reading(datetime(2021, 1, 1), NAN, 900, country=country)
            for country in histories
        ]
        forecast_df = outlook.project(
            outlook.fit_monthly_series(make_readings_df(spark, rows + outlier_rows))
        )
        return to_pandas(forecast_df.orderBy("country", "timestamp"))

    def test_extrapolates_trend_and_seasonality(self, spark):
        months = np.arange(84)
        ground_truth = 40.1 + months / 4 + 5 * np.cos(months * np.pi / 6)
        forecast_pdf = self.project(spark, {"steady": ground_truth[:48].tolist()})
        assert list(forecast_pdf.timestamp) == list(
            pd.date_range("2025-01-01", periods=36, freq="MS")
        )
        assert list(forecast_pdf.expected) == pytest.approx(
            list(ground_truth[48:]), abs=1e-3
        )
        assert set(forecast_pdf.target_month) == {date(2034, 5, 1)}

    def test_prediction_intervals_cover_about_95_percent_of_held_out_months(
        self, spark
    ):
        ground_truth = (
            30 + np.arange(84) / 5 + np.random.default_rng(0).normal(0, 2, (150, 84))
        )
        forecast_pdf = self.project(
            spark,
            {f"{n:03d}": values[:48].tolist() for n, values in enumerate(ground_truth)},
        )
        in_interval = pd.Series(ground_truth[:, 48:].ravel()).between(
            forecast_pdf.lower, forecast_pdf.upper
        )
        assert in_interval.mean() == pytest.approx(0.95, abs=0.02)

    def test_handles_short_above_target_and_declining_series(self, spark):
        forecast_pdf = self.project(
            spark,
            {"short": [1, 2], "clean": [90, 95, 99], "worsening": [60, 50, 45, 30]},
        )
        first_month_pdf = forecast_pdf.groupby("country").head(1)
        assert list(
            zip(
                first_month_pdf.country,
                first_month_pdf.model,
                first_month_pdf.timestamp.dt.month,
                first_month_pdf.target_month,
            )
        ) == [
            ("clean", "trend", 4, date(2021, 4, 1)),
            ("short", "level", 3, None),
            ("worsening", "trend", 5, None),
        ]
        level_pdf = forecast_pdf.query("model == 'level'")
        assert set(level_pdf.expected) == {1.5} and level_pdf[
            ["lower", "upper", "change_per_year"]
        ].isna().all(axis=None)
        assert (
            forecast_pdf.query("model == 'trend'")
            .eval("0 <= lower <= expected <= upper <= 100")
            .all()
        )

    def test_each_series_is_fitted_through_its_latest_month(self, spark):
        forecast_pdf = self.project(
            spark,
            {"improved": [40] * 48 + [90] * 24, "newcomer": [None] * 48 + [70, 71, 72]},
        )
        first_month_pdf = forecast_pdf.groupby("country").head(1)
        actual = zip(
            first_month_pdf.timestamp,
            first_month_pdf.model,
            first_month_pdf.n_months,
            first_month_pdf.n_stray_months,
            first_month_pdf.target_month,
        )
        assert list(actual) == [
            (datetime(2027, 1, 1), "seasonal_trend", 72, 1, date(2027, 1, 1)),
            (datetime(2025, 4, 1), "trend", 3, 1, date(2025, 11, 1)),
        ]
        assert len(forecast_pdf) == 72


def test_fitting_raises_when_max_iterations_is_exceeded(spark, monkeypatch):
    for module in (clustering, daily_levels, linear):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
    points_df = spark.range(50).selectExpr("id", "array(double(id * id)) AS point")
    with pytest.raises(ConvergenceError):
        clustering.assign_clusters(points_df, ["id"], "point", k=3, seed=0)
    with pytest.raises(ConvergenceError):
        linear.fit_logistic(points_df, ["id"], col("id") > 20, lit(1), ridge=0.01)
    with pytest.raises(RuntimeError):
        daily_levels._fit_huber_line(
            np.arange(5.0), np.array([0, 1, 2, 3, 1000.0]), threshold=1
        )
