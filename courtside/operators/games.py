"""Team game-log analytics: opponents, series, integrity, ratings, splits, form and streaks.

A game counts when it has exactly two current team rows with different TEAM_IDs. Its
two sides come from one aggregate per game, so there is no self-join of the rows and no task
holding a whole game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _win(wl: str = "WL") -> F.Column:
    return (F.col(wl) == "W").cast("long")


def counted_games(team_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Both sides of every game that has exactly two rows, for two different teams.

    A side has GAME_ID, LEAGUE_ID, SEASON, GAME_DATE and, for itself and with ``opp_`` for the other team, TEAM_ID,
    ``win`` and ``columns``. The rows are read once: a game's lowest and highest TEAM_ID are its two sides,
    picked by an aggregate that starts before the shuffle, so a hot game id sends little.
    """
    game = ["LEAGUE_ID", "SEASON", "GAME_DATE"]
    own = ["TEAM_ID", "win", *columns]
    side = F.struct(*game, *own)
    games = team_rows.where(F.col("GAME_ID").isNotNull()).withColumn("win", _win()).groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(side, "TEAM_ID").alias("_low"), F.max_by(side, "TEAM_ID").alias("_high")
    )

    def seen_from(a: str, b: str) -> F.Column:
        mine = [F.col(f"{a}.{c}").alias(c) for c in (*game, *own)]
        return F.struct(*mine, *[F.col(f"{b}.{c}").alias(f"opp_{c}") for c in own])

    counted = games.where((F.col("_rows") == 2) & (F.col("_low.TEAM_ID") != F.col("_high.TEAM_ID")))
    return counted.select("GAME_ID", F.inline(F.array(seen_from("_low", "_high"), seen_from("_high", "_low"))))


def series_results(team_rows: DataFrame) -> DataFrame:
    """One row per series: counted games between the same two teams in one league and season."""
    games = counted_games(team_rows, []).where(F.col("TEAM_ID") < F.col("opp_TEAM_ID"))
    series = games.groupBy("LEAGUE_ID", "SEASON", F.col("TEAM_ID").alias("team_a"), F.col("opp_TEAM_ID").alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").alias("wins_a"),
        F.sum("opp_win").alias("wins_b"),
        F.min("GAME_DATE").alias("first_date"),
        F.max("GAME_DATE").alias("last_date"),
    )
    winner = (
        F.when((F.col("wins_a") >= 4) & (F.col("wins_a") > F.col("wins_b")), F.col("team_a"))
        .when((F.col("wins_b") >= 4) & (F.col("wins_b") > F.col("wins_a")), F.col("team_b"))
    )
    return series.select(
        "LEAGUE_ID", "SEASON", "team_a", "team_b", "games", "wins_a", "wins_b",
        winner.alias("winner"), "first_date", "last_date",
    )


def bracket_progress(standings: DataFrame, series: DataFrame, leagues: DataFrame) -> DataFrame:
    """Teams left after each round of every bracket, and whether that is as many as there should be.

    A bracket is all seeded teams of a league, season and division. Only series between two of its teams
    count. All but the last round must leave both conferences with the same number of teams.
    """
    bracket = ["LEAGUE_ID", "SEASON", "DIVISION_ID"]
    teams = standings.where(F.col("PLAYOFF_SEED").isNotNull()).select(*bracket, "TEAM_ID", "CONFERENCE")
    place = F.struct("LEAGUE_ID", "DIVISION_ID")
    sides = [teams.select("SEASON", F.col("TEAM_ID").alias(f"team_{x}"), place.alias(f"_{x}")) for x in "ab"]
    inside = series.select("SEASON", "team_a", "team_b", "winner").join(sides[0], ["SEASON", "team_a"]).join(sides[1], ["SEASON", "team_b"])
    won = inside.where(F.col("_a") == F.col("_b")).groupBy("SEASON", F.col("winner").alias("TEAM_ID")).agg(F.count("*").alias("_won"))
    rounds = F.explode(F.sequence(F.lit(0), F.round(F.log2("PLAYOFF_TEAMS")).cast("int"))).alias("round")
    rows = teams.join(won, ["SEASON", "TEAM_ID"], "left").join(leagues.select("LEAGUE_ID", "PLAYOFF_TEAMS"), "LEAGUE_ID")
    left = F.coalesce("_won", F.lit(0)) >= F.col("round")
    progress = rows.select("*", rounds).groupBy(*bracket, "round", "PLAYOFF_TEAMS").agg(
        F.count_if(left).alias("teams_left"),
        F.count_if(left & (F.col("CONFERENCE") == "North")).alias("north_left"),
        F.count_if(left & (F.col("CONFERENCE") == "South")).alias("south_left"),
    )
    expected = F.round(F.col("PLAYOFF_TEAMS") / F.pow(F.lit(2), "round")).cast("long")
    balanced = (expected == 1) | (F.col("north_left") == F.col("south_left"))
    progress = progress.withColumn("expected_teams", expected).withColumn("round_ok", (F.col("teams_left") == expected) & balanced)
    complete = F.min("round_ok").over(Window.partitionBy(*bracket))
    return progress.select(*bracket, "round", "expected_teams", "teams_left", "north_left", "south_left", "round_ok", complete.alias("bracket_complete"))


def game_integrity(team_rows: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Per GAME_ID: team_rows and the first failing check (team_rows, result, score, margin, players) or 'ok'.

    Everything is an aggregate per game (partial, map-side). A row's margin is right when
    PLUS_MINUS - 2*PTS equals minus the game's points, so all rows are right exactly when the
    smallest and largest PLUS_MINUS - 2*PTS both equal -sum(PTS).
    """
    player_pts = player_rows.groupBy("GAME_ID", "TEAM_ID").agg(F.sum("PTS").alias("_player_pts"))
    rows = team_rows.join(player_pts, ["GAME_ID", "TEAM_ID"], "left")
    gap = F.col("PLUS_MINUS") - F.lit(2) * F.col("PTS")
    players_ok = F.coalesce(F.col("_player_pts"), F.lit(0)) == F.col("PTS")
    per_game = rows.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("team_rows"),
        F.count_distinct("TEAM_ID").alias("_teams"),
        F.sum((F.col("WL") == "W").cast("int")).alias("_w"),
        F.sum((F.col("WL") == "L").cast("int")).alias("_l"),
        F.max(F.when(F.col("WL") == "W", F.col("PTS"))).alias("_w_pts"),
        F.max(F.when(F.col("WL") == "L", F.col("PTS"))).alias("_l_pts"),
        F.min(gap).alias("_gap_lo"),
        F.max(gap).alias("_gap_hi"),
        F.count(gap).alias("_gap_n"),
        F.sum("PTS").alias("_pts"),
        F.bool_and(players_ok).alias("_players_ok"),
    )
    margin_ok = (
        (F.col("_gap_n") == F.col("team_rows"))
        & (F.col("_gap_lo") == -F.col("_pts"))
        & (F.col("_gap_hi") == -F.col("_pts"))
    )
    status = (
        F.when((F.col("team_rows") != 2) | (F.col("_teams") != 2), "team_rows")
        .when((F.col("_w") != 1) | (F.col("_l") != 1), "result")
        .when(~(F.col("_w_pts") > F.col("_l_pts")), "score")
        .when(~F.coalesce(margin_ok, F.lit(False)), "margin")
        .when(~F.col("_players_ok"), "players")
        .otherwise("ok")
    )
    return per_game.select("GAME_ID", "team_rows", status.alias("status"))


def opponent_stats(team_rows: DataFrame) -> DataFrame:
    """Per team and season: games, points for and against per game, opponents' shooting."""
    games = counted_games(team_rows, ["PTS", "FGM", "FGA", "FG3M", "FG3A"])
    return games.groupBy("TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("PTS").alias("pts_for"),
        F.avg("opp_PTS").alias("pts_against"),
        F.try_divide(F.sum("opp_FGM").cast("double"), F.sum("opp_FGA")).alias("opp_fg_pct"),
        F.try_divide(F.sum("opp_FG3M").cast("double"), F.sum("opp_FG3A")).alias("opp_fg3_pct"),
    )


def possessions(prefix: str = "") -> F.Column:
    """FGA + 0.44*FTA - OREB + TOV of a row (or of its opponent with prefix 'opp_')."""
    def c(name: str) -> F.Column:
        return F.col(f"{prefix}{name}")

    return c("FGA") + F.lit(0.44) * c("FTA") - c("OREB") + c("TOV")


def team_ratings(team_rows: DataFrame) -> DataFrame:
    """Offensive, defensive and net ratings per 100 possessions; null when a needed OREB is missing."""
    games = counted_games(team_rows, ["PTS", "FGA", "FTA", "OREB", "TOV"])
    agg = games.groupBy("TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("PTS").alias("_pts"),
        F.sum("opp_PTS").alias("_opp_pts"),
        F.sum(possessions()).alias("_poss"),
        F.sum(possessions("opp_")).alias("_opp_poss"),
        F.count("OREB").alias("_own_oreb"),
        F.count("opp_OREB").alias("_opp_oreb"),
    )
    off = F.when(F.col("_own_oreb") == F.col("games"), F.try_divide(F.lit(100.0) * F.col("_pts"), F.col("_poss")))
    dfn = F.when(F.col("_opp_oreb") == F.col("games"), F.try_divide(F.lit(100.0) * F.col("_opp_pts"), F.col("_opp_poss")))
    return agg.select("TEAM_ID", "SEASON", "games", off.alias("off_rating"), dfn.alias("def_rating")).withColumn(
        "net_rating", F.col("off_rating") - F.col("def_rating")
    )


def home_away_splits(team_rows: DataFrame) -> DataFrame:
    """Record and mean margin per team, season and venue (home 'vs.', away '@')."""
    venue = F.when(F.col("MATCHUP").contains(" vs. "), "home").when(F.col("MATCHUP").contains(" @ "), "away")
    return (
        team_rows.withColumn("venue", venue)
        .where(F.col("venue").isNotNull())
        .groupBy("TEAM_ID", "SEASON", "venue")
        .agg(F.count(F.lit(1)).alias("games"), F.sum(_win()).alias("wins"), F.avg("PLUS_MINUS").alias("avg_margin"))
    )


def _team_order() -> Window:
    return Window.partitionBy("TEAM_ID", "SEASON").orderBy("GAME_DATE", "GAME_ID")


def rolling_form(team_rows: DataFrame, games: int = 3) -> DataFrame:
    """Game number and the mean margin over this game and up to ``games - 1`` before it."""
    order = _team_order()
    return team_rows.select(
        "TEAM_ID", "SEASON", "GAME_ID", "GAME_DATE",
        F.row_number().over(order).cast("int").alias("game_number"),
        F.avg("PLUS_MINUS").over(order.rowsBetween(-(games - 1), 0)).alias("rolling_margin"),
    )


def win_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest runs of consecutive wins and losses per team and season (islands of equal WL)."""
    order = _team_order()
    runs = team_rows.select(
        "TEAM_ID", "SEASON", "WL",
        (F.row_number().over(order) - F.row_number().over(Window.partitionBy("TEAM_ID", "SEASON", "WL").orderBy("GAME_DATE", "GAME_ID"))).alias("_island"),
    )
    lengths = runs.groupBy("TEAM_ID", "SEASON", "WL", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return lengths.groupBy("TEAM_ID", "SEASON").agg(
        F.sum("_len").alias("games"),
        F.coalesce(F.max(F.when(F.col("WL") == "W", F.col("_len"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.max(F.when(F.col("WL") == "L", F.col("_len"))), F.lit(0)).cast("int").alias("longest_loss_streak"),
    )
