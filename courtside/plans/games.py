"""Queries over the team and player game logs (current versions unless stated otherwise)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside import schema as S
from courtside.operators import games as G
from courtside.operators import ratings
from courtside.operators.versions import latest_versions
from courtside.sources import ingest
from courtside.sources.tables import read_table


def current_team_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each team's game."""
    return ingest.current_team_game_logs(read_table(spark, root, S.TEAM_GAME_LOGS))


def current_player_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each player's game: corrections applied, repeats removed."""
    return ingest.current_player_game_logs(read_table(spark, root, S.PLAYER_GAME_LOGS))


def series_results(spark: SparkSession, root: str) -> DataFrame:
    """Every playoff series rebuilt from the team game logs, with its winner."""
    return G.series_results(current_team_game_logs(spark, root))


def bracket_progress(spark: SparkSession, root: str) -> DataFrame:
    """Teams remaining after each playoff round of every bracket, to check that each is complete."""
    standings = latest_versions(read_table(spark, root, S.STANDINGS), S.STANDINGS_KEY)
    return G.bracket_progress(standings, series_results(spark, root), read_table(spark, root, S.LEAGUES))


def game_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Per game: two teams, one winner, consistent scores and margins, player points adding up."""
    return G.game_integrity(current_team_game_logs(spark, root), current_player_game_logs(spark, root))


def opponent_stats(spark: SparkSession, root: str) -> DataFrame:
    """Points for and against and opponents' shooting per team and season."""
    return G.opponent_stats(current_team_game_logs(spark, root))


def team_ratings_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Offensive, defensive and net ratings per 100 possessions per team and season."""
    return G.team_ratings(current_team_game_logs(spark, root))


def schedule_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Playoff teams rated by point margin, adjusted for the strength of the opponents they met."""
    return ratings.schedule_adjusted_ratings(current_team_game_logs(spark, root))


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Playoff record and average margin of each team at home and away."""
    return G.home_away_splits(current_team_game_logs(spark, root))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean margin over each team's current and two previous playoff games."""
    return G.rolling_form(current_team_game_logs(spark, root))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest playoff win and loss streaks per team and season."""
    return G.win_streaks(current_team_game_logs(spark, root))
