"""Features of the forecast table use only what was known before the playoffs."""

from __future__ import annotations

from compare import normalise
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.plans import forecast_features as FF
from courtside.sources.tables import read_table


def test_a_seasons_own_playoffs_change_no_added_column(spark, odd, tmp_path):
    added = ["team_id", "season", "reg_defensive_rating", *FF.EXPERIENCE, "late_games", "late_win_pct"]
    before = FF.forecast_feature_job(spark, odd, str(tmp_path / "a")).where("season = '2023-24'").select(*added)
    rows = read_table(spark, odd, S.TEAM_EXTRACTS)
    own = (F.col("SEASON_TYPE") == S.PLAYOFFS) & (F.col("SEASON") >= "2023-24")
    changed = rows.withColumns({"W": F.when(own, 16).otherwise(F.col("W")).cast("long"), "GP": F.when(own, 28).otherwise(F.col("GP")).cast("long")})
    changed.write.parquet(f"{tmp_path}/{S.TEAM_EXTRACTS}.parquet")
    after = FF.forecast_feature_job(spark, str(tmp_path), str(tmp_path / "b"))
    assert after.where("season = '2023-24' and deep_playoff_run = 1").count() > 0
    assert normalise(before.collect()) == normalise(after.where("season = '2023-24'").select(*added).collect())


def test_late_form_of_made_up_landings(spark):
    rows = [(1, "2023-24", day, gp, w) for day, gp, w in ((1, 40, 20), (2, 60, 35), (3, 70, 37), (3, 70, 37))]
    rows += [(2, "2023-24", 1, 70, 30), (2, "2023-24", 1, 70, 30), (3, "2023-24", 1, 70, 30), (3, "2023-24", 2, 70, 31)]
    got = FF.late_form(spark.createDataFrame(rows, "TEAM_ID long, SEASON string, LOADED_AT long, GP long, W long"))
    assert sorted(map(tuple, got.collect())) == [(1, "2023-24", 10, 0.2), (2, "2023-24", None, None), (3, "2023-24", None, None)]


def test_a_later_run_replaces_the_table(spark, odd, tmp_path):
    first = FF.forecast_feature_job(spark, odd, str(tmp_path)).count()
    assert FF.forecast_feature_job(spark, odd, str(tmp_path)).count() == first == spark.read.parquet(f"{tmp_path}/forecast_features").count()
