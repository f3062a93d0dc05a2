"""Schedule-adjusted ratings against direct solutions on made-up games."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.operators.ratings import schedule_adjusted_ratings
from courtside.plans import games as PG

COLUMNS = "GAME_ID string, TEAM_ID long, SEASON string, LEAGUE_ID long, GAME_DATE string, WL string, PTS long"


def rows_of(games):
    """Two rows for each (season, team, other team, margin)."""
    out = []
    for k, (season, a, b, margin) in enumerate(games):
        for team, won, points in ((a, margin > 0, 100 + margin), (b, margin < 0, 100)):
            out.append((f"{k:06d}", team, season, 1, "2024-05-01", "W" if won else "L", points))
    return out


def direct(games):
    """Least-squares ratings of each linked group, shifted so that games * rating adds up to 0."""
    ratings = {}
    for season in {g[0] for g in games}:
        own = [g for g in games if g[0] == season]
        teams = sorted({t for g in own for t in g[1:3]})
        at = {t: k for k, t in enumerate(teams)}
        system, margins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        for _, a, b, margin in own:
            for x, y, m in ((at[a], at[b], margin), (at[b], at[a], -margin)):
                system[x, x] += 1
                system[x, y] -= 1
                margins[x] += m
        found = np.linalg.lstsq(system, margins, rcond=None)[0]
        linked = np.linalg.matrix_power((system != 0).astype(int), 1) > 0
        for _ in range(len(teams).bit_length()):
            linked = (linked.astype(int) @ linked.astype(int)) > 0
        games_of = np.diag(system)
        for t in teams:
            group = linked[at[t]]
            ratings[t, season] = found[at[t]] - (games_of[group] @ found[group]) / games_of[group].sum()
    return ratings


def random_games(seed):
    rng = np.random.default_rng(seed)
    games = [("2023-24", int(a), int(b), int(rng.integers(-30, 30))) for a, b in rng.integers(0, 25, (60, 2)) if a != b]
    games += [("2022-23", int(a), int(a) + 1, 5) for a in range(12)]  # a chain
    games += [("2023-24", 900, 901, 7), ("2023-24", 901, 900, 3)]  # two teams that met only each other
    return games


@pytest.mark.parametrize("seed", [1, 2])
def test_ratings_equal_a_direct_solution(spark, seed):
    games = random_games(seed)
    rows = rows_of(games) + [("odd1", 5, "2023-24", 1, "2024-05-01", "W", 99)]  # a game with one row doesn't count
    got = {(r["TEAM_ID"], r["SEASON"]): r for r in schedule_adjusted_ratings(spark.createDataFrame(rows, COLUMNS)).collect()}
    want = direct(games)
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row["rating"] == pytest.approx(want[key], abs=1e-3)
        assert row["mean_margin"] + row["opponent_rating"] == pytest.approx(row["rating"], abs=1e-9)
        met = [b if a == key[0] else a for s, a, b, _ in games if s == key[1] and key[0] in (a, b)]
        assert row["games"] == len(met)
        assert row["opponent_rating"] == pytest.approx(np.mean([want[t, key[1]] for t in met]), abs=1e-3)
    assert got[900, "2023-24"]["rating"] == pytest.approx(1.0, abs=1e-6) and got[901, "2023-24"]["rating"] == pytest.approx(-1.0, abs=1e-6)


def test_no_games_and_drawn_games(spark):
    assert schedule_adjusted_ratings(spark.createDataFrame([], COLUMNS)).count() == 0
    drawn = schedule_adjusted_ratings(spark.createDataFrame(rows_of([("2023-24", 1, 2, 0)]), COLUMNS)).collect()
    assert [r["rating"] for r in drawn] == [0.0, 0.0]


def test_ratings_of_landed_logs_solve_their_equations(spark, odd):
    rows = PG.schedule_adjusted_ratings(spark, odd).collect()
    series = PG.series_results(spark, odd).collect()
    rating = {(r["TEAM_ID"], r["SEASON"]): r["rating"] for r in rows}
    met = {}
    for s in series:
        for a, b in ((s["team_a"], s["team_b"]), (s["team_b"], s["team_a"])):
            met.setdefault((a, s["SEASON"]), []).extend([rating[b, s["SEASON"]]] * s["games"])
    assert met.keys() == rating.keys()
    for r in rows:
        assert r["opponent_rating"] == pytest.approx(np.mean(met[r["TEAM_ID"], r["SEASON"]]), abs=1e-3)
