"""Refreshed modeling tables equal tables built at once, and only real changes are reported."""

from __future__ import annotations

import os

import pytest
from compare import normalise
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.plans import features as PF
from courtside.plans import refresh as RF
from courtside.sources.tables import read_table


def same_as_rebuilt(spark, root, run):
    tables = RF.modeling_tables(spark, run)
    assert normalise(tables[S.PLAYOFFS].collect()) == normalise(PF.playoff_modeling_table(spark, root).collect())
    assert normalise(tables[S.REGULAR_SEASON].collect()) == normalise(PF.regular_modeling_table(spark, root).collect())


def test_refreshed_tables_equal_a_rebuild_and_a_second_run_changes_nothing(spark, odd, tmp_path):
    run = str(tmp_path / "run")
    changes = RF.feature_refresh_job(spark, odd, run_dir=run).collect()
    same_as_rebuilt(spark, odd, run)
    assert changes and len({(c.season_type, c.team_id, c.season) for c in changes}) == len(changes)
    files = sorted(os.listdir(run + "/refresh"))
    assert RF.feature_refresh_job(spark, odd, run_dir=run).count() == 0
    assert sorted(os.listdir(run + "/refresh")) == files


def test_many_small_refreshes_after_a_stop(spark, odd, tmp_path, monkeypatch):
    run, landed = str(tmp_path / "run"), read_table(spark, odd, S.TEAM_EXTRACTS)
    times = [str(r[0]) for r in landed.groupBy(S.LOADED_AT).count().orderBy(S.LOADED_AT).select(S.LOADED_AT).collect()]
    RF.refresh_modeling_tables(landed, run, times[len(times) // 2])
    with monkeypatch.context() as patch:
        patch.setattr(RF.StageLog, "record", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            RF.refresh_modeling_tables(landed, run)
    for until in (times[-2], None):
        RF.refresh_modeling_tables(landed, run, until)
    same_as_rebuilt(spark, odd, run)


def test_changes_of_made_up_landings(spark, tmp_path, odd):
    # Three made-up landings of one team: six wins, the same again, then nine wins; and one new team.
    real = read_table(spark, odd, S.TEAM_EXTRACTS)
    row = real.where("SEASON_TYPE = 'Playoffs' AND PER_MODE = 'PerGame' AND GP > 0").limit(1).withColumn("SEASON", F.lit("2030-31"))

    def landing(day, wins, team=7):
        return row.withColumns({"W": F.lit(wins).cast("long"), "TEAM_ID": F.lit(team).cast("long"), S.LOADED_AT: F.lit(f"2031-05-0{day} 00:00:00").cast("timestamp_ntz")})

    run = str(tmp_path / "run")
    first = RF.refresh_modeling_tables(landing(1, 6), run).collect()
    assert [tuple(r) for r in first] == [("Playoffs", 7, "2030-31", "added", None, "Second Round")]
    same = landing(1, 6).unionByName(landing(2, 6)).unionByName(landing(2, 6))
    assert RF.refresh_modeling_tables(same, run).count() == 0
    later = same.unionByName(landing(3, 9)).unionByName(landing(3, 1, team=8))
    assert sorted(map(tuple, RF.refresh_modeling_tables(later, run).collect())) == [
        ("Playoffs", 7, "2030-31", "changed", "Second Round", "Conference Finals"), ("Playoffs", 8, "2030-31", "added", None, "First Round")
    ]
