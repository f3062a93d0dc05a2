"""Edge cases of the cleaning, labelling, metric, correlation, weighting, AUC and ranking steps."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from courtside.functions import features as FX
from courtside.functions.stats import balanced_class_weights, correlation_long, exact_auc
from courtside.operators import columns as C
from courtside.operators.players import merge_player_stats, unmatched_left
from courtside.operators.versions import latest_versions, version_history
from courtside.plans import features as PF
from courtside.plans import modeling as PM


def test_names_are_lowered_trimmed_and_underscored_without_collapsing():
    assert C.normalize_name(" A  b ") == "a__b"
    assert C.normalize_name("Pts\tRank") == "pts\trank"
    assert C.normalize_name("already_clean") == "already_clean"


def test_rank_columns_dropped_after_normalising(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], [" A  b ", "PTS_RANK", "Pts Rank", "rank"])
    cleaned = C.clean_columns(df)
    assert cleaned.columns == ["a__b", "rank"]


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([(1, 2)], ["Team Id", "team_id"])
    with pytest.raises(ValueError):
        C.clean_columns(df)


def test_stage_bins_closed_on_the_right(spark):
    wins = [-1, 0, 3, 4, 7, 8, 11, 12, 15, 16, 20, 21, None]
    df = spark.createDataFrame([(w,) for w in wins], "w bigint")
    got = [r[0] for r in df.select(FX.playoff_stage(F.col("w"))).collect()]
    assert got == [
        None, "First Round", "First Round", "Second Round", "Second Round", "Conference Finals",
        "Conference Finals", "Finals", "Finals", "Champion", "Champion", None, None,
    ]


def test_deep_run_label(spark):
    stages = ["Conference Finals", "Finals", "Champion", "First Round", "Unknown", None]
    df = spark.createDataFrame([(s,) for s in stages], "s string")
    assert [r[0] for r in df.select(FX.deep_run(F.col("s"))).collect()] == [1, 1, 1, 0, 0, 0]


GOLDEN_INPUT = "w bigint, min double, fgm double, fga double, fg3m double, fg3a double, fta double, oreb double, dreb double, reb double, ast double, tov double, plus_minus double"


def test_metrics_match_golden_rows(spark):
    rows = [
        (4, 48.5, 36.6, 84.8, 10.6, 31.8, 20.5, 8.9, 35.4, 44.3, 22.6, 14.4, -1.0),
        (16, 48.0, 38.3, 81.8, 12.3, 30.2, 21.8, 10.7, 32.6, 43.3, 21.2, 12.5, 8.6),
    ]
    out = PF.add_stage_and_metrics(spark.createDataFrame(rows, GOLDEN_INPUT)).orderBy("w").collect()
    a, b = out
    assert a["playoff_stage"] == "Second Round" and b["playoff_stage"] == "Champion"
    assert a["effective_field_goal_pct"] == 0.49410377358490565
    assert b["effective_field_goal_pct"] == 0.543398533007335
    assert a["turnover_ratio"] == 11.007491209295216
    assert b["turnover_ratio"] == 9.99264541297605
    assert a["offensive_rebound_rate"] == 0.20090293453724606
    assert a["assist_turnover_ratio"] == 1.5694444444444444 and b["assist_turnover_ratio"] == 1.696
    assert a["three_point_rate"] == 0.375 and b["three_point_rate"] == 0.3691931540342298
    assert a["free_throw_rate"] == 0.24174528301886794
    assert a["rebound_rate"] == 0.9134020618556701 and b["rebound_rate"] == 0.9020833333333332
    assert a["defensive_rebound_rate"] == 0.7990970654627539
    assert a["net_rating_proxy"] == -1.0 and b["net_rating_proxy"] == 8.6


def test_zero_denominators_give_null_without_error(spark):
    rows = [(2, 48.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    out = PF.add_stage_and_metrics(spark.createDataFrame(rows, GOLDEN_INPUT)).first()
    for m in ("effective_field_goal_pct", "turnover_ratio", "offensive_rebound_rate", "assist_turnover_ratio",
              "three_point_rate", "free_throw_rate", "defensive_rebound_rate"):
        assert out[m] is None, m
    assert out["rebound_rate"] == 0.0


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 1.0, 3.0, 2.0), (2.0, float("inf"), 3.0, None), (3.0, 2.0, 3.0, 1.0), (4.0, 5.0, 3.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation_long(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "b")] == 0.89 and got[("a", "d")] == 0.64 and got[("b", "d")] == 0.92
    assert got[("b", "a")] == got[("a", "b")]
    assert all(got[(x, "c")] is None and got[("c", x)] is None for x in "abcd")
    assert got[("a", "a")] == 1.0


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.575,), (-0.001,)], "x double")
    from courtside.functions.stats import round_half_even

    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[0] == 0.57
    assert str(got[1]) == "0.0"


def test_incomplete_rows_dropped_including_nan(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, float("nan")), (4, float("inf"))], "team_id int, three_point_rate double")
    assert [r.team_id for r in C.drop_incomplete(df).collect()] == [1]


def test_holdout_uses_latest_real_season(spark):
    cols = ["team_id", "season", *PM.S.MODEL_FEATURES, PM.S.LABEL]
    rows = [(1, "2023-24", *[0.1] * 6, 1), (2, "2024-25", *[0.2] * 6, 1), (3, "2024-25-reg", *[0.3] * 6, 0)]
    split = {r.season: r.split for r in PM.holdout_split(spark.createDataFrame(rows, cols)).collect()}
    assert split == {"2023-24": "train", "2024-25": "test", "2024-25-reg": "train"}


def test_augmented_rows_are_tagged_and_labelled_negative(spark):
    cols = ["team_id", "team_name", "season", "playoff_stage", *PM.S.METRICS]
    playoff = spark.createDataFrame([(1, "A", "2024-25", "Champion", *[0.5] * 9)], cols)
    regular = spark.createDataFrame(
        [(1, "A", "2024-25", *[0.4] * 9), (1, "A", "2023-24", *[0.3] * 9)], [c for c in cols if c != "playoff_stage"]
    )
    rows = {r.season: r for r in PF.labelled_rows(playoff, regular).collect()}
    assert set(rows) == {"2024-25", "2024-25-reg"}
    assert rows["2024-25-reg"].playoff_stage == "Unknown" and rows["2024-25-reg"].deep_playoff_run == 0


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,)] * 36 + [(0,)] * 138, "y int")
    w = {r.y: (r.rows, r.weight) for r in balanced_class_weights(df, "y").collect()}
    assert w[1] == (36, 174 / 72) and w[0] == (138, 174 / 276)
    assert abs(sum(n * wt for n, wt in w.values()) - 174) < 1e-9


def test_auc_golden_scores(spark):
    pos = [0.72, 0.56, 0.12, 0.11]
    neg = [0.65, 0.39, 0.21, 0.17, 0.09, 0.07, 0.07, 0.03, 0.01, 0.0, 0.0, 0.0]
    df = spark.createDataFrame([(1, s) for s in pos] + [(0, s) for s in neg], "y int, s double")
    row = exact_auc(df, "y", "s").first()
    assert (row.positives, row.negatives, row.auc) == (4, 12, 0.8125)


def test_auc_ties_and_single_class(spark):
    ties = spark.createDataFrame([(1, 0.3), (0, 0.3), (1, 0.3), (0, 0.3)], "y int, s double")
    assert exact_auc(ties, "y", "s").first().auc == 0.5
    one = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, s double")
    assert exact_auc(one, "y", "s").first().auc is None


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y != 1]
    if not pos or not neg:
        return None
    right = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return right / (len(pos) * len(neg))


@pytest.mark.parametrize("blocks", [1, 3, 7])
def test_blocked_auc_equals_brute_force(spark, blocks):
    rnd = random.Random(blocks)
    rows = [(g, int(rnd.random() < 0.3), float(rnd.randint(0, 25))) for g in ("a", "b", "c") for _ in range(60)]
    rows += [("d", 1, 1.0)]  # a group with one class only
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r.g: r.auc for r in exact_auc(df, "y", "s", by=["g"], blocks=blocks).collect()}
    for g in ("a", "b", "c", "d"):
        want = _brute_auc([(y, s) for gg, y, s in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_auc_is_unchanged_by_increasing_transform(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(int(rnd.random() < 0.4), rnd.random()) for _ in range(200)], "y int, s double")
    a = exact_auc(df, "y", "s").first().auc
    b = exact_auc(df.withColumn("s", F.exp(F.col("s") * 3) + 7), "y", "s").first().auc
    assert a == b


def test_ranking_breaks_ties_by_name_then_id(spark):
    rows = [(5, "Delta", 0.9), (4, "Bravo", 0.5), (3, "Alpha", 0.5), (2, "Echo", 0.7), (1, "Charlie", 0.8)]
    ranked = PM.rank_scores(spark.createDataFrame(rows, "team_id int, team_name string, score double"), "score")
    top = ranked.where("position <= 4").orderBy("position").collect()
    assert [r.team_name for r in top] == ["Delta", "Charlie", "Echo", "Alpha"]


def test_precision_at_k(spark):
    rows = [(1, 1), (2, 0), (3, 1), (4, 0), (5, 1)]
    ranked = spark.createDataFrame(rows, "position int, actual int")
    r = PM.precision_at_k(ranked, 4).first()
    assert (r.k, r.hits, r.precision) == (4, 2, 0.5)
    empty = PM.precision_at_k(ranked.where("position < 0"), 4).first()
    assert empty.hits == 0 and empty.precision is None


def test_union_by_name_aligns_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2, 3.0)], "name string, id int, extra double")
    rows = sorted(C.union_by_name([a, b]).collect(), key=lambda r: r.id)
    assert rows[0].asDict() == {"id": 1, "name": "x", "extra": None}
    assert rows[1].asDict() == {"id": 2, "name": "y", "extra": 3.0}


def test_player_join_null_keys_duplicates_and_left_wins(spark):
    left = spark.createDataFrame(
        [(1, None, "2020-21", "L1", 10), (2, 7, "2020-21", "L2", 20), (2, 7, "2020-21", "L3", 21), (9, 1, "2020-21", "L9", 1)],
        "player_id int, team_id int, season string, player_name string, gp int",
    )
    right = spark.createDataFrame(
        [(1, None, "2020-21", "R1", 0.5), (2, 7, "2020-21", "R2", 0.6), (2, 7, "2020-21", "R3", 0.7)],
        "player_id int, team_id int, season string, player_name string, pie double",
    )
    merged = merge_player_stats(left, right)
    assert merged.columns == ["player_id", "team_id", "season", "player_name", "gp", "pie"]
    rows = merged.collect()
    assert len([r for r in rows if r.player_id == 1]) == 1
    assert len([r for r in rows if r.player_id == 2]) == 4
    assert all(r.player_name.startswith("L") for r in rows)
    gaps = unmatched_left(left, right).collect()
    assert [r.player_id for r in gaps] == [9]


def test_latest_version_wins_and_repeats_collapse(spark):
    rows = [
        (1, "2024-25", 10, "2025-01-01 00:00:00"), (1, "2024-25", 12, "2025-02-01 00:00:00"),
        (1, "2024-25", 12, "2025-02-01 00:00:00"), (None, "2024-25", 3, "2025-01-05 00:00:00"),
        (None, "2024-25", 4, "2025-01-06 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "k int, s string, gp int, t string").withColumn("LOADED_AT", F.to_timestamp_ntz("t"))
    got = {(r.k, r.gp) for r in latest_versions(df, ["k", "s"]).collect()}
    assert got == {(None, 4), (1, 12)}


def test_version_history_opens_on_change_only(spark):
    rows = [(1, 10.0, "2025-01-01"), (1, 10.0, "2025-01-02"), (1, None, "2025-01-03"), (1, None, "2025-01-04"), (1, 11.0, "2025-01-05")]
    df = spark.createDataFrame(rows, "k int, v double, t string").withColumn("LOADED_AT", F.to_timestamp_ntz("t"))
    hist = version_history(df, ["k"], ["v"]).orderBy("version").collect()
    assert [(h.version, h.v, h.is_current) for h in hist] == [(1, 10.0, False), (2, None, False), (3, 11.0, True)]
    assert hist[0].valid_to == hist[1].valid_from


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_global_positions_match_a_full_sort(spark, blocks):
    from courtside.functions.stats import global_positions

    rnd = random.Random(blocks)
    rows = [(i, f"T{rnd.randint(0, 30):02d}", float(rnd.randint(0, 10))) for i in range(300)]
    df = spark.createDataFrame(rows, "team_id int, team_name string, score double")
    order = [F.col("score").desc(), F.col("team_name").asc(), F.col("team_id").asc()]
    got = {r.team_id: r.position for r in global_positions(df, order, blocks=blocks).collect()}
    want = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_malformed_seasons_and_dates_are_reported_not_raised(spark):
    from courtside.operators.players import late_arrivals
    from courtside.operators.validation import team_extract_rules, with_status

    # Made-up malformed rows: seasons that are not YYYY-YY and an impossible game date.
    teams = spark.createDataFrame(
        [(1, "2015-xx", "Playoffs", "PerGame", 1, 1, 0, 1.0, 2.0, 1.0, 2.0, 1.0, 2.0),
         (2, "abcd-16", "Playoffs", "PerGame", 1, 1, 0, 1.0, 2.0, 1.0, 2.0, 1.0, 2.0),
         (3, "2015-16", "Playoffs", "PerGame", 2, 1, 0, 1.0, 2.0, 1.0, 2.0, 1.0, 2.0)],
        "TEAM_ID long, SEASON string, SEASON_TYPE string, PER_MODE string, GP long, W long, L long, "
        "FGM double, FGA double, FG3M double, FG3A double, FTM double, FTA double",
    )
    reasons = {r.TEAM_ID: r.reason for r in with_status(teams, team_extract_rules()).collect()}
    assert reasons == {1: "bad_season", 2: "bad_season", 3: "bad_record"}
    games = spark.createDataFrame(
        [(1, "2016-02-30", "2016-03-01 00:00:00"), (1, "2016-03-01", "2016-03-05 00:00:00")],
        "LEAGUE_ID long, GAME_DATE string, t string",
    ).selectExpr("LEAGUE_ID", "GAME_DATE", "to_timestamp_ntz(t) AS LOADED_AT", "'2015-16' AS SEASON")
    row = late_arrivals(games).first()
    assert (row.rows, row.late_rows, row.max_delay_days) == (2, 1, 4)


def test_positions_and_auc_hold_when_blocks_are_sampled(spark):
    from courtside.functions.stats import exact_auc, global_positions

    n = 400_000
    score = F.pmod(F.xxhash64("id"), F.lit(50_021)).cast("double")
    df = spark.range(n).select("id", score.alias("score"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)).alias("x"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    df = df.withColumn("label", (F.col("x") == 0).cast("int")).repartition(16, "extra")
    placed = global_positions(df, [F.col("score").desc(), F.col("id")], blocks=7).orderBy("position").select("position", "score", "id").toPandas()
    assert (placed["position"] == range(1, n + 1)).all()
    assert placed.sort_values(["score", "id"], ascending=[False, True]).index.is_monotonic_increasing
    rows = df.select("score", "label").toPandas()
    ranks, good = rows["score"].rank(), rows["label"] == 1
    want = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    for blocks in (1, 4, 7):
        assert exact_auc(df, "label", "score", blocks=blocks).first()["auc"] == pytest.approx(want, abs=1e-12)


def test_a_season_beyond_the_first_ten_is_seen(spark, data_dir, tmp_path):
    from courtside.plans import features as PF
    from courtside.schema import LEAGUES, TEAM_EXTRACTS

    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/{TEAM_EXTRACTS}.parquet")
    later = rows.where("SEASON = '2024-25'").withColumn("SEASON", F.lit("2025-26"))
    rows.unionByName(later).write.parquet(str(tmp_path / f"{TEAM_EXTRACTS}.parquet"))
    spark.read.parquet(f"{root}/{LEAGUES}.parquet").write.parquet(str(tmp_path / f"{LEAGUES}.parquet"))
    assert PF.latest_season_query(spark, str(tmp_path)).first()[0] == "2025-26"
    assert PF.playoff_stage(spark, str(tmp_path)).where("season = '2025-26'").count() > 0


def test_bracket_of_four_teams(spark):
    from courtside.operators.games import bracket_progress

    standings = [(9, "2024-25", 1, t, c, 1) for t, c in ((1, "North"), (2, "North"), (3, "South"), (4, "South"))] + [(9, "2024-25", 1, 5, None, None)]
    df = spark.createDataFrame(standings, "LEAGUE_ID long, SEASON string, DIVISION_ID long, TEAM_ID long, CONFERENCE string, PLAYOFF_SEED long")
    leagues = spark.createDataFrame([(9, 4)], "LEAGUE_ID long, PLAYOFF_TEAMS long")
    series = [("2024-25", 1, 2, 1), ("2024-25", 3, 4, 4), ("2024-25", 1, 4, 4), ("2024-25", 4, 5, 4)]
    for played, left in ((series, [4, 2, 1]), (series[:2], [4, 2, 0])):
        won = spark.createDataFrame(played, "SEASON string, team_a long, team_b long, winner long")
        rows = bracket_progress(df, won, leagues).orderBy("round").collect()
        assert [r["teams_left"] for r in rows] == left and [r["expected_teams"] for r in rows] == [4, 2, 1]
        assert {r["bracket_complete"] for r in rows} == {left[-1] == 1}
