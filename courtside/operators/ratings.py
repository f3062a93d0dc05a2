"""Team ratings that take the strength of opponents into account.

A team's rating is its mean margin plus the mean rating of the opponents it met. Over all teams this is a
system of linear equations with one unknown for each team and season, and one coefficient for each
pair of teams that met. It is solved in two parts, both as joins and sums over the pairs, which are far fewer than the games:

1. A team that met a single opponent follows from that opponent's rating, so it is set aside, and its margin moves on to
   the opponent. Repeated, this resolves a knockout bracket in as many rounds as it was played in.
2. Teams that are left met in circles. Their ratings come from conjugate gradients: in each step, every team hears its opponents'
   values, and two totals reach the driver.

Ratings are only defined up to a constant for each group of teams that are linked by games. The start
and the steps are chosen such that the sum of games * rating is zero in every group, so the groups need not be known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtside.operators.games import counted_games
from courtside.session import Replaced, stable

TEAM = ["SEASON", "TEAM_ID"]
OPPONENT = ["SEASON", "opp_TEAM_ID"]
#: Teams with one opponent are set aside as long as each round does so for this share of the teams.
WORTHWHILE = 0.05


def _single_opponents(pairs: DataFrame) -> DataFrame:
    """Teams with one opponent, and that opponent; of two teams that only have each other, the one with the greater id."""
    single = pairs.groupBy(*TEAM).agg(F.count(F.lit(1)).alias("_n"), F.min("opp_TEAM_ID").alias("opp_TEAM_ID"), F.sum("met").alias("met")).where("_n = 1")
    back = single.select("SEASON", F.col("opp_TEAM_ID").alias("TEAM_ID"), F.col("TEAM_ID").alias("opp_TEAM_ID"), F.lit(True).alias("_mutual"))
    return single.join(back, [*TEAM, "opp_TEAM_ID"], "left").where("_mutual is null or TEAM_ID > opp_TEAM_ID").drop("_n", "_mutual")


def _set_aside(teams: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """The teams and pairs that are left, and the teams set aside in each round with their ``lead`` over their opponent.

    ``weight``: games of a team and of all that were set aside for it. ``leads``: their leads over it, times their games.
    """
    kept, left, rounds = Replaced(teams.sparkSession, "rated-teams"), Replaced(teams.sparkSession, "rated-pairs"), []
    teams = kept.by(teams)
    count = teams.count()
    while count:
        gone = stable(_single_opponents(pairs).join(teams, TEAM).withColumn("lead", F.col("margin") / F.col("met")))
        found = gone.count()
        if found < WORTHWHILE * count:
            break
        rounds.append(gone)
        count -= found
        told = gone.groupBy("SEASON", F.col("opp_TEAM_ID").alias("TEAM_ID")).agg(
            F.sum("margin").alias("_margin"), F.sum("weight").alias("_weight"), F.sum(F.col("leads") + F.col("weight") * F.col("lead")).alias("_leads")
        )
        sums = {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("margin", "weight", "leads")}
        teams = kept.by(teams.join(gone, TEAM, "left_anti").join(told, TEAM, "left").withColumns(sums).drop("_margin", "_weight", "_leads"))
        ids = gone.select(*TEAM)
        pairs = left.by(pairs.join(ids, TEAM, "left_anti").join(ids.withColumnRenamed("TEAM_ID", "opp_TEAM_ID"), OPPONENT, "left_anti"))
    return teams, pairs, rounds


def _solved(teams: DataFrame, pairs: DataFrame, tolerance: float, most_steps: int) -> DataFrame:
    """SEASON, TEAM_ID and rating of teams by conjugate gradients."""
    kept, zero = Replaced(teams.sparkSession, "team-ratings"), F.lit(0.0)
    met = pairs.groupBy(*TEAM).agg(F.sum("met").alias("met"))
    gap = F.col("missing") / F.col("weight")

    def with_effect(rows: DataFrame, value: F.Column, name: str) -> DataFrame:
        """What a value of each team takes from its margin: for each game, its own less the opponent's."""
        told = rows.select("SEASON", F.col("TEAM_ID").alias("opp_TEAM_ID"), value.alias("_value"))
        heard = pairs.join(told, OPPONENT).groupBy(*TEAM).agg(F.sum(F.col("met") * F.col("_value")).alias("_heard"))
        return rows.join(heard, TEAM, "left").withColumn(name, F.col("met") * value - F.coalesce("_heard", zero)).drop("_heard")

    def measured(rows: DataFrame) -> tuple[DataFrame, dict]:
        """Write the rows with the effect of closing all gaps, and total how large these are and what closing them does."""
        totals = Observation()
        worst = F.max(F.abs(F.try_divide("missing", "met")))
        told = with_effect(rows, gap, "closing").observe(totals, F.sum(F.col("missing") * gap).alias("size"), F.sum(F.col("closing") * gap).alias("bend"), worst.alias("worst"))
        return kept.by(told), totals.get

    start = teams.join(met, TEAM, "left").withColumn("met", F.coalesce("met", F.lit(0))).withColumn("rating", -F.col("leads") / F.col("weight"))
    start = with_effect(start, F.col("rating"), "_taken").withColumn("missing", F.col("margin") - F.col("_taken"))
    state, now = measured(start.select(*TEAM, "met", "weight", "rating", "missing", zero.alias("way"), zero.alias("effect")))
    memory, length = 0.0, None
    for _ in range(most_steps):
        if (now["worst"] or 0.0) <= tolerance:
            return state.select(*TEAM, "rating")
        bend = now["bend"] - (memory * now["size"] / length if length else 0.0)
        length, last = now["size"] / bend, now["size"]
        way, effect = gap + memory * F.col("way"), F.col("closing") + memory * F.col("effect")
        state, now = measured(state.select(
            *TEAM, "met", "weight", (F.col("rating") + length * way).alias("rating"), (F.col("missing") - length * effect).alias("missing"), way.alias("way"), effect.alias("effect")
        ))
        memory = now["size"] / last
    raise ArithmeticError(f"ratings are still {now['worst']} points off after {most_steps} steps")


def schedule_adjusted_ratings(team_rows: DataFrame, tolerance: float = 1e-6, most_steps: int = 1000) -> DataFrame:
    """Per team and season with counted games: games, mean_margin, opponent_rating and rating.

    Steps end when no team's rating differs from what its games and opponents say by more than
    ``tolerance`` points; after ``most_steps`` without that, the call fails.
    """
    sides = counted_games(team_rows, ["PTS"]).withColumn("margin", F.col("PTS") - F.col("opp_PTS"))
    pairs = stable(sides.groupBy(*TEAM, "opp_TEAM_ID").agg(F.count(F.lit(1)).alias("met"), F.sum("margin").alias("margin")))
    teams = pairs.groupBy(*TEAM).agg(F.sum("met").alias("games"), F.sum("margin").cast("double").alias("margin"))
    pairs = pairs.drop("margin")
    left, open_pairs, rounds = _set_aside(teams.select(*TEAM, "margin", F.col("games").alias("weight"), F.lit(0.0).alias("leads")), pairs)
    rated, kept = _solved(left, open_pairs, tolerance, most_steps), Replaced(team_rows.sparkSession, "team-ratings")
    for gone in reversed(rounds):
        known = rated.withColumnsRenamed({"TEAM_ID": "opp_TEAM_ID", "rating": "_rating"})
        rated = kept.by(rated.unionByName(gone.join(known, OPPONENT).select(*TEAM, (F.col("_rating") + F.col("lead")).alias("rating"))))
    mean = F.col("margin") / F.col("games")
    return teams.join(rated, TEAM).select("TEAM_ID", "SEASON", "games", mean.alias("mean_margin"), (F.col("rating") - mean).alias("opponent_rating"), "rating")
