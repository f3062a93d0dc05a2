"""Player operators on made-up games, seasons and extracts."""

from __future__ import annotations

from courtside.operators import players as PL
from courtside.operators.complete_players import complete_player_stats


def test_pairs_together_and_apart(spark):
    # Team 1 played three games; 10 and 11 shared two of them, 12 joined 11 in the last.
    games = [("g1", 10, 1, "W"), ("g1", 11, 1, "W"), ("g2", 10, 1, "L"), ("g2", 11, 1, "L"), ("g3", 11, 1, "W"), ("g3", 12, 1, "W"), ("g3", 10, 2, "L")]
    rows = spark.createDataFrame([(*g, "2023-24") for g in games], "GAME_ID string, PLAYER_ID long, TEAM_ID long, WL string, SEASON string")
    got = PL.teammate_pairs(rows).orderBy("player_a", "player_b").collect()
    assert [tuple(r) for r in got] == [("2023-24", 1, 10, 11, 2, 1, 1, 1), ("2023-24", 1, 11, 12, 1, 1, 2, 1)]
    assert PL.teammate_pairs(rows.limit(0)).count() == 0


def test_no_player_is_lost_and_missing_teams_are_recovered(spark):
    logs = [(1, "s", "AAA", 7), (1, "s", "AAA", 7), (2, "s", "BBB", 8), (2, "s", "BBB", 9), (4, "s", "AAA", 7)]
    logs = spark.createDataFrame(logs, "PLAYER_ID long, SEASON string, TEAM_ABBREVIATION string, TEAM_ID long")
    base = [
        (1, None, "s", "AAA", "One", 5, 3, 10.0, 4.0), (1, 7, "s", "AAA", "One", 5, 4, 11.0, 5.0),  # same load time: the landed id wins
        (2, None, "s", "BBB", "Two", 5, 3, 10.0, 4.0),  # two teams are possible
        (3, 6, "s", "CCC", "Three", 5, 3, 10.0, 4.0), (3, 6, "s", "CCC", "Three", 5, 3, 10.0, 4.0),
    ]
    advanced = [(1, None, "s", "AAA", "Uno", 5, 100.0, 90.0, 0.2), (2, None, "s", "BBB", "Due", 5, 101.0, 91.0, 0.1), (4, None, "s", "AAA", None, 6, 99.0, 89.0, 0.3)]
    common = "PLAYER_ID long, TEAM_ID long, SEASON string, TEAM_ABBREVIATION string, PLAYER_NAME string, LOADED_AT long"
    base = spark.createDataFrame(base, f"{common}, GP long, MIN double, PTS double")
    advanced = spark.createDataFrame(advanced, f"{common}, OFF_RATING double, DEF_RATING double, USG_PCT double")
    got = complete_player_stats(base, advanced, logs)
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, "s", "One", True, True, True, 4, 11.0, 5.0, 100.0, 90.0, 0.2),
        (2, None, "s", "Two", True, True, False, 3, 10.0, 4.0, 101.0, 91.0, 0.1),
        (3, 6, "s", "Three", True, False, False, 3, 10.0, 4.0, None, None, None),
        (4, 7, "s", None, False, True, True, None, None, None, 99.0, 89.0, 0.3),
    ]
