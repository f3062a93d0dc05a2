"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.functions.stats import exact_auc
from courtside.plans import features as PF
from courtside.plans import games as PG
from courtside.plans import modeling as PM
from courtside.plans import players as PP


def test_distinct_players_within_five_percent(spark, sf001):
    est = {(r.LEAGUE_ID, r.SEASON): r.players for r in PP.approx_distinct_players(spark, sf001).collect()}
    exact = PG.current_player_game_logs(spark, sf001).groupBy("LEAGUE_ID", "SEASON").agg(F.countDistinct("PLAYER_ID"))
    exact = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_points_quantiles_rank_within_one_percent(spark, sf001):
    rows = PG.current_player_game_logs(spark, sf001).select("LEAGUE_ID", "SEASON", "PTS").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.LEAGUE_ID, r.SEASON), []).append(r.PTS)
    for r in PP.approx_points_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.LEAGUE_ID, r.SEASON)])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (q, v, lo, hi, target)


def test_binned_auc_close_to_exact(spark, sf001):
    approx = PM.approx_roc_auc(spark, sf001).first()
    rows = PF.labelled(spark, sf001).where("season NOT LIKE '%-reg%'")
    exact = exact_auc(rows, "deep_playoff_run", "net_rating_proxy").first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.01
