"""Physical plans: filters reach the scan, no Python in the core path, one scan for correlation."""

from __future__ import annotations

import io
import contextlib

import pytest

from courtside import schema as S
from courtside.functions.stats import correlation_long
from courtside.operators.players import teammate_pairs
from courtside.plans import features as PF
from courtside.plans import games as PG
from courtside.plans import modeling as PM
from courtside.sources import ingest


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_season_selectors_are_pushed_into_the_scan(spark, sf001):
    plan = plan_of(ingest.ingest_team_stats(spark, sf001, ["2023-24", "2024-25"]))
    assert "PushedFilters" in plan and "In(SEASON" in plan and "EqualTo(PER_MODE,PerGame)" in plan


def test_modeling_table_has_no_python_and_prunes_columns(spark, sf001):
    plan = plan_of(PF.playoff_modeling_table(spark, sf001))
    assert "Python" not in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "GP_RANK" not in read and "BLKA" not in read


def test_correlation_scans_the_table_once(spark, sf001):
    plan = plan_of(correlation_long(PF.playoff_modeling_table(spark, sf001), ["team_id", *S.METRICS]))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_ranking_has_no_single_partition_window(spark, sf001):
    ranked = PM.rank_scores(PM.scored_test_rows(spark, sf001), "score")
    lines = plan_of(ranked).splitlines()
    # Rows are ranked inside blocks, which were cut from their order and written before.
    assert any("row_number()" in line and "[_block#" in line for line in lines)
    # The only exchange into one partition carries the per-block row counts, one row per block.
    for i, line in enumerate(lines):
        if line.startswith("Arguments: SinglePartition"):
            assert lines[i - 1].startswith("Input [2]: [_block#") and "_size#" in lines[i - 1]


@pytest.mark.parametrize("query", [PM.actual_deep_runs, PM.rank_predictions, PM.top_contenders, PM.roc_auc])
def test_labelled_table_is_built_once(spark, sf001, monkeypatch, query):
    built = []
    real = PF.labelled
    monkeypatch.setattr(PF, "labelled", lambda *args: built.append(args) or real(*args))
    plan = plan_of(query(spark, sf001))
    assert len(built) == 1 and "Scan parquet" not in plan.split("\n\n")[0]


def test_games_are_paired_in_one_scan(spark, sf001):
    for query in (PG.series_results, PG.opponent_stats, PG.team_ratings_from_logs):
        assert plan_of(query(spark, sf001)).split("\n\n")[0].count("Scan parquet") == 1


def test_pairs_of_teammates_are_counted_where_they_are_made(spark):
    rows = spark.createDataFrame([("s", 1, "g", 7, "W"), ("s", 1, "g", 8, "W")], "SEASON string, TEAM_ID long, GAME_ID string, PLAYER_ID long, WL string")
    above = plan_of(teammate_pairs(rows)).split("\n\n")[0].split("Generate")
    assert len(above) == 2 and "Exchange" not in above[0]
