"""Properties of the forest forecast: bounds, disjoint splits, repeatability, importances, AUC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.functions.stats import exact_auc
from courtside.plans import features as PF
from courtside.plans import modeling as PM


@pytest.fixture(scope="module")
def forecast(spark, sf001):
    ranked, model, split = PM.predict_latest(PF.labelled(spark, sf001))
    return ranked, model, split


def test_probabilities_bounded_and_each_test_row_once(forecast):
    ranked, _, split = forecast
    rows = ranked.collect()
    assert rows and all(0.0 <= r.predicted_probability <= 1.0 for r in rows)
    assert len({r.team_id for r in rows}) == len(rows) == split.where("split = 'test'").count()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_train_and_test_are_disjoint(forecast):
    _, _, split = forecast
    train = {(r.team_id, r.season) for r in split.where("split = 'train'").collect()}
    test = {(r.team_id, r.season) for r in split.where("split = 'test'").collect()}
    assert train and test and not (train & test)
    assert len({s for _, s in test}) == 1


def test_scores_repeat_for_same_data_and_seed(spark, sf001, forecast):
    ranked, _, _ = forecast
    again, _, _ = PM.predict_latest(PF.labelled(spark, sf001))
    a = {r.team_id: r.predicted_probability for r in ranked.collect()}
    b = {r.team_id: r.predicted_probability for r in again.collect()}
    assert a == b


def test_scores_do_not_depend_on_shuffle_partitions(spark, sf001, forecast):
    want = {r.team_id: r.predicted_probability for r in forecast[0].collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 8):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            ranked, _, _ = PM.predict_latest(PF.labelled(spark, sf001))
            assert {r.team_id: r.predicted_probability for r in ranked.collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forecast_without_the_appended_regular_season(spark, sf001, tmp_path):
    ranked, _, split = PM.predict_latest(PF.labelled(spark, sf001, append_regular=False))
    assert split.where("season like '%-reg'").count() == 0
    assert ranked.count() == PM.predict_latest_season(spark, sf001, str(tmp_path), append_regular=False).count() > 0


def test_holdout_auc_on_planted_signal(forecast):
    ranked, _, _ = forecast
    auc = exact_auc(ranked, "actual", "predicted_probability").first().auc
    assert auc >= 0.7


def test_importances_sum_to_one(spark, sf001):
    imp = PM.feature_importances(spark, sf001).collect()
    assert len(imp) == 6 and all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert sorted(r.rank for r in imp) == list(range(1, 7))


def test_forest_fit_describes_model(spark, sf001, tmp_path):
    row = PM.forest_fit(spark, sf001, model_dir=str(tmp_path / "model")).first()
    assert row.trees == 100 and row.features == 6 and row.train_auc > 0.9
    assert (tmp_path / "model" / "stages").exists()


def test_loso_one_auc_per_real_season_and_mean(spark, sf001):
    rows = {r.season: r for r in PM.loso_validation(spark, sf001).collect()}
    real = [s for s in rows if s != "mean"]
    assert len(real) == 10 and all("-reg" not in s for s in real)
    assert rows["mean"].test_rows == sum(rows[s].test_rows for s in real)
    assert rows["mean"].auc >= 0.7


def test_rolling_origin_trains_on_more_rows_later(spark, sf001):
    rows = sorted(PM.rolling_origin_backtest(spark, sf001).collect(), key=lambda r: r.season)
    assert len(rows) == 9
    sizes = [r.training_rows for r in rows]
    assert sizes == sorted(sizes) and sizes[0] > 0
    aucs = [r.auc for r in rows if r.auc is not None]
    assert sum(aucs) / len(aucs) >= 0.65


def test_regular_season_forecast_scores_latest_season(spark, sf001):
    out = PM.regular_season_forecast(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r.predicted_probability <= 1.0 for r in rows)
    assert out.agg(F.countDistinct("team_id")).first()[0] == len(rows)


def test_forecast_reports_are_written(spark, sf001, tmp_path):
    ranked = PM.predict_latest_season(spark, sf001, out_dir=str(tmp_path))
    top = spark.read.parquet(str(tmp_path / "top_contenders")).collect()
    deep = spark.read.parquet(str(tmp_path / "actual_deep_runs")).collect()
    auc = spark.read.parquet(str(tmp_path / "roc_auc")).first()
    assert sorted(r.position for r in top) == [1, 2, 3, 4]
    assert {r.team_id for r in deep} == {r.team_id for r in ranked.where("actual = 1").collect()}
    assert auc.positives == len(deep) and 0.0 <= auc.auc <= 1.0


def test_odds_ignore_the_seasons_own_playoffs(spark, sf001):
    rows = PM.complete_regular_rows(spark, sf001).where("season <= '2018-19'")
    flipped = rows.withColumn(S.LABEL, F.when(F.col("season") == "2018-19", 1 - F.col(S.LABEL)).otherwise(F.col(S.LABEL)).cast("int"))
    assert sorted(PM.preseason_odds(rows).collect()) == sorted(PM.preseason_odds(flipped).collect())


def test_favourites_of_made_up_series(spark):
    series = spark.createDataFrame([(1, "s", 1, 2, 1), (1, "s", 3, 4, 4), (1, "s", 5, 6, None), (1, "s", 7, 8, 7)], "LEAGUE_ID long, SEASON string, team_a long, team_b long, winner long")
    odds = spark.createDataFrame([(1, "s", 0.6), (2, "s", 0.2), (3, "s", 0.5), (4, "s", 0.5), (5, "s", 0.1), (6, "s", 0.3), (7, "s", 0.9)], "team_id long, season string, probability double")
    got = {r.team_a: (r.favourite, r.favourite_won) for r in PM.judged_series(series, odds).collect()}
    assert got == {1: (1, True), 3: (None, None), 5: (6, None), 7: (None, None)}
