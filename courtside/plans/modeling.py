"""Season holdout, class-balanced random forest, ranking and season-based validation.

The labelled input is the playoff modeling table plus the latest regular season as
training-only rows ('-reg' seasons). Training and test sets are filters on season,
never random splits. Only class counts and the splits of large nodes reach the
driver; the trees stay in files.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.functions.stats import balanced_class_weights, binned_auc, exact_auc, global_positions
from courtside.operators import columns as C
from courtside.operators.forest import Forest, fit
from courtside.plans import features as PF
from courtside.plans.games import series_results
from courtside.session import new_run_dir, stable

PROBABILITY = "probability"


def holdout_split(df: DataFrame, season: str | None = None, keep: Sequence[str | F.Column] = ()) -> DataFrame:
    """Label each row 'test' (the latest real season) or 'train' (all others, '-reg' rows included).

    Projects the key, split, six model features, the label and the columns to ``keep``. The latest season is a
    one-row aggregate broadcast back, so the split is a single narrow pass.
    """
    if season is None:
        latest = PF.latest_season(df).select(F.col("season").alias("_test_season"))
    else:
        latest = df.sparkSession.range(1).select(F.lit(season).alias("_test_season"))
    split = F.when(F.col("season") == F.col("_test_season"), "test").otherwise("train")
    return df.crossJoin(F.broadcast(latest)).select(
        "team_id", "season", split.alias("split"), *S.MODEL_FEATURES, S.LABEL, *keep
    )


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = S.MODEL_FEATURES,
    trees: int = S.FOREST_TREES,
    max_depth: int = S.FOREST_MAX_DEPTH,
    max_bins: int = S.FOREST_MAX_BINS,
    seed: int = S.FOREST_SEED,
) -> Forest:
    """Fit the forest on training rows, with balanced weights computed on those rows only.

    The training rows are cached for the fit, as weights, cuts and draws read them.
    """
    keys = [k for k in ("team_id", "season") if k in train.columns]
    rows = train.select(*keys, *features, S.LABEL).persist()
    try:
        weights = {int(r[S.LABEL]): r["weight"] for r in balanced_class_weights(rows, S.LABEL).collect()}
        both = (weights.get(0, 1.0), weights.get(1, 1.0))
        return fit(rows, features, S.LABEL, both, trees, max_depth, max_bins, S.FOREST_FEATURES_PER_SPLIT, seed)
    finally:
        rows.unpersist()


def score(model: Forest, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Positive-class probability for each row, carrying the ``keep`` columns through."""
    return model.score(rows, keep, PROBABILITY)


def rank_scores(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Position 1.. by descending score, ties by team_name (binary order), then team_id.

    Without groups the ranking spans all rows, so it is numbered by range-partitioned blocks
    rather than a single-partition window; per group, a window per group does the numbering.
    """
    order = [F.col(score_col).desc_nulls_last(), F.col("team_name").asc(), F.col("team_id").asc()]
    if not by:
        return global_positions(df, order)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def precision_at_k(ranked: DataFrame, k: int = 4, actual: str = "actual") -> DataFrame:
    """Share of the top k that made a deep run: hits / min(k, rows); null precision with no rows."""
    return ranked.agg(
        F.coalesce(F.sum(F.when((F.col("position") <= k) & (F.col(actual) == 1), 1)), F.lit(0))
        .cast("long").alias("hits"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        F.lit(k).cast("int").alias("k"),
        "hits",
        F.when(F.col("_rows") > 0, F.col("hits") / F.least(F.lit(k), F.col("_rows"))).alias("precision"),
    )


# ---------------------------------------------------------------- the latest-season forecast


def split_rows(spark: SparkSession, root: str, keep: Sequence[str | F.Column] = ()) -> DataFrame:
    """The labelled rows, built once and kept, with their split."""
    return holdout_split(stable(PF.labelled(spark, root)), keep=keep)


def predict_latest(labelled: DataFrame, **forest_params) -> tuple[DataFrame, Forest, DataFrame]:
    """Train on all but the latest real season; return ranked test rows, the model, and the split.

    Ranked rows: team_id, team_name, actual, predicted_probability, position.
    """
    split = holdout_split(stable(labelled), keep=["team_name"])
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = fit_forest(train, **forest_params)
    scored = score(model, test, ["team_id", "team_name", "season", S.LABEL])
    ranked = rank_scores(
        scored.select(
            "team_id",
            "team_name",
            F.col(S.LABEL).alias("actual"),
            F.col(PROBABILITY).alias("predicted_probability"),
        ),
        "predicted_probability",
    )
    return ranked, model, split


def forecast_report(ranked: DataFrame) -> dict[str, DataFrame]:
    """What a forecast reports: the top 4, the actual deep runs, and the holdout ROC-AUC."""
    return {
        "top_contenders": ranked.where(F.col("position") <= 4),
        "actual_deep_runs": ranked.where(F.col("actual") == 1),
        "roc_auc": exact_auc(ranked, "actual", "predicted_probability"),
    }


def write_reports(ranked: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the forecast's reports (top 4, actual deep runs, holdout ROC-AUC); returns their paths."""
    paths = {}
    for name, report in forecast_report(ranked).items():
        paths[name] = f"{out_dir}/{name}"
        report.write.mode("overwrite").parquet(paths[name])
    return paths


def predict_latest_season(spark: SparkSession, root: str, out_dir: str | None = None, append_regular: bool = True) -> DataFrame:
    """Ranked deep-run probabilities of the latest real season's complete playoff teams.

    ``append_regular``: learn from the latest regular season's rows too, as examples without a deep run.

    The ranking is checkpointed once, and its reports (top 4, actual deep runs, ROC-AUC)
    are written from those same rows under ``out_dir`` (a fresh run folder by default).
    """
    ranked, _, _ = predict_latest(PF.labelled(spark, root, append_regular))
    ranked = stable(ranked)
    write_reports(ranked, out_dir or new_run_dir(spark, "predict_latest_season"))
    return ranked


def season_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Every complete labelled row marked train or test, with the six features and the label."""
    return split_rows(spark, root)


def balanced_class_weights_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows and balanced weight of each label among the training rows."""
    train = split_rows(spark, root).where(F.col("split") == "train")
    return balanced_class_weights(train, S.LABEL).select(
        F.col(S.LABEL).cast("int").alias(S.LABEL), "rows", "weight"
    )


def actual_deep_runs(spark: SparkSession, root: str) -> DataFrame:
    """The latest season's test teams that made a deep run."""
    rows = split_rows(spark, root, keep=["team_name"])
    return rows.where((F.col("split") == "test") & (F.col(S.LABEL) == 1)).select("team_id", "team_name", "season")


def forest_fit(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training rows, save it, and describe it with its training AUC."""
    train = split_rows(spark, root).where(F.col("split") == "train")
    model = fit_forest(train)
    path = model_dir or f"{new_run_dir(spark, 'forest_fit')}/model"
    model.save(path)
    scored = score(model, train, ["team_id", "season", S.LABEL])
    auc = exact_auc(scored, S.LABEL, PROBABILITY)
    return auc.select(
        F.lit(model.trees).cast("int").alias("trees"),
        F.lit(len(model.features)).cast("int").alias("features"),
        (F.col("positives") + F.col("negatives")).alias("training_rows"),
        F.col("positives"),
        F.col("auc").alias("train_auc"),
    )


def forest_score(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class probability of every test row from the forest fitted on the training rows."""
    split = split_rows(spark, root)
    model = fit_forest(split.where(F.col("split") == "train"))
    return score(model, split.where(F.col("split") == "test"), ["team_id", "season", S.LABEL])


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Normalised mean impurity decrease of each model input, ranked."""
    model = fit_forest(split_rows(spark, root).where(F.col("split") == "train"))
    df = spark.createDataFrame(list(zip(model.features, model.importances)), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- stand-in score reports


def scored_test_rows(spark: SparkSession, root: str, score_col: str = "net_rating_proxy") -> DataFrame:
    """Test rows with a given metric in the role of the score, for checking ranking and AUC."""
    rows = split_rows(spark, root, keep=["team_name", F.col(score_col).alias("score")])
    return rows.where(F.col("split") == "test").select(
        "team_id", "team_name", "season", "score", F.col(S.LABEL).alias("actual")
    )


def rank_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test rows ranked by descending score, ties by team name, then team id."""
    return rank_scores(scored_test_rows(spark, root), "score").select(
        "team_id", "team_name", "score", "actual", "position"
    )


def top_contenders(spark: SparkSession, root: str) -> DataFrame:
    """The first four rows of the ranking."""
    return rank_predictions(spark, root).where(F.col("position") <= 4)


def precision_at_k_query(spark: SparkSession, root: str) -> DataFrame:
    """Share of the top four ranked teams that made a deep run."""
    return precision_at_k(rank_predictions(spark, root), 4)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC-AUC of the test season's score against the deep-run label."""
    rows = scored_test_rows(spark, root)
    return exact_auc(rows, "actual", "score", by=["season"]).select("season", "positives", "negatives", "auc")


def roc_auc_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC-AUC of the stand-in score for every real season."""
    rows = PF.labelled(spark, root).where(~F.col("season").contains(S.REG_TAG))
    return exact_auc(rows, S.LABEL, "net_rating_proxy", by=["season"])


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Binned ROC-AUC of the stand-in score over all real seasons together."""
    rows = PF.labelled(spark, root).where(~F.col("season").contains(S.REG_TAG))
    return binned_auc(rows, S.LABEL, "net_rating_proxy", bins=1000)


# ---------------------------------------------------------------- season-based validation


def fold_scores(
    folds: list[tuple[str, DataFrame, DataFrame]], parallelism: int = 5, features: Sequence[str] = S.MODEL_FEATURES
) -> DataFrame:
    """Fit one forest per fold of (name, train, test), several at once, and union the out-of-fold scores."""

    def run(fold):
        name, train, test = fold
        model = fit_forest(train, features)
        return score(model, test, ["team_id", "season", S.LABEL]).withColumn("fold", F.lit(name))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(run, folds))
    return C.union_by_name(parts)


def real_seasons(labelled: DataFrame) -> list[str]:
    """Distinct real seasons (a handful of strings), needed to plan one fit per fold."""
    rows = labelled.where(~F.col("season").contains(S.REG_TAG)).select("season").distinct().collect()
    return sorted(r["season"] for r in rows)


def leave_one_season_out(labelled: DataFrame, parallelism: int = 5) -> DataFrame:
    """Hold out each real season in turn; '-reg' rows always train. Per-season AUC plus a 'mean' row."""
    labelled = stable(labelled)
    folds = []
    for s in real_seasons(labelled):
        folds.append((s, labelled.where(F.col("season") != s), labelled.where(F.col("season") == s)))
    scores = fold_scores(folds, parallelism)
    per = exact_auc(scores, S.LABEL, PROBABILITY, by=["fold"]).select(
        F.col("fold").alias("season"),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        "positives",
        "auc",
    )
    mean = per.agg(
        F.lit("mean").alias("season"),
        F.sum("test_rows").alias("test_rows"),
        F.sum("positives").alias("positives"),
        F.avg("auc").alias("auc"),
    )
    return per.unionByName(mean)


def rolling_origin(labelled: DataFrame, parallelism: int = 5) -> DataFrame:
    """For each real season after the first, train only on earlier seasons ('-reg' stripped) and score it."""
    labelled = stable(labelled)
    base = F.regexp_replace(F.col("season"), S.REG_TAG + "$", "")
    seasons = real_seasons(labelled)
    folds = []
    for s in seasons[1:]:
        train = labelled.where(base < F.lit(s))
        folds.append((s, train, labelled.where(F.col("season") == s)))
    scores = fold_scores(folds, parallelism)
    per = exact_auc(scores, S.LABEL, PROBABILITY, by=["fold"])
    counts = labelled.withColumn("_base", base).groupBy("_base").agg(F.count(F.lit(1)).alias("_n"))
    cumulative = counts.withColumn(
        "training_rows",
        F.sum("_n").over(Window.orderBy("_base").rowsBetween(Window.unboundedPreceding, -1)),
    )
    return per.join(cumulative, per["fold"] == cumulative["_base"]).select(
        F.col("fold").alias("season"),
        F.col("training_rows").cast("long"),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        "positives",
        "auc",
    )


def loso_validation(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-season-out ROC-AUC of the forest, per real season and on average."""
    return leave_one_season_out(PF.labelled(spark, root))


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each season from earlier seasons only, with that season's ROC-AUC."""
    return rolling_origin(PF.labelled(spark, root))


REG_FEATURES = [f"{S.REG_PREFIX}{m}" for m in S.MODEL_FEATURES]


def complete_regular_rows(spark: SparkSession, root: str) -> DataFrame:
    """The forecast table's teams that have all regular-season metrics, built once and kept."""
    table = PF.regular_playoff_features_query(spark, root)
    return stable(C.drop_incomplete(table.select(*S.ID_COLUMNS, *[f"{S.REG_PREFIX}{m}" for m in S.METRICS], S.LABEL)))


def regular_season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the latest season's deep runs from regular-season metrics alone, trained on earlier seasons."""
    complete = complete_regular_rows(spark, root)
    latest = complete.agg(F.max("season").alias("_latest"))
    marked = complete.crossJoin(F.broadcast(latest))
    train = marked.where(F.col("season") < F.col("_latest"))
    test = marked.where(F.col("season") == F.col("_latest"))
    model = fit_forest(train, features=REG_FEATURES)
    scored = score(model, test, ["team_id", "team_name", S.LABEL])
    return rank_scores(
        scored.select(
            "team_id",
            "team_name",
            F.col(S.LABEL).alias("actual"),
            F.col(PROBABILITY).alias("predicted_probability"),
        ),
        "predicted_probability",
    )


def preseason_odds(complete: DataFrame) -> DataFrame:
    """team_id, season and probability of a deep run, each season scored by a forest trained on all earlier ones.

    ``complete``: rows as ``complete_regular_rows`` gives them. The first season has no earlier one and gets no scores.
    """
    seasons = real_seasons(complete)
    folds = [(s, complete.where(F.col("season") < s), complete.where(F.col("season") == s)) for s in seasons[1:]]
    if not folds:
        return complete.limit(0).select("team_id", "season", F.lit(0.0).alias(PROBABILITY))
    return fold_scores(folds, features=REG_FEATURES).select("team_id", "season", PROBABILITY)


def judged_series(series: DataFrame, odds: DataFrame) -> DataFrame:
    """Both teams' odds next to every series, the team that they favour, and whether it won."""
    sides = [
        odds.select(F.col("season").alias("SEASON"), F.col("team_id").alias(f"team_{x}"), F.col(PROBABILITY).alias(f"prob_{x}")) for x in "ab"
    ]
    rows = series.select("LEAGUE_ID", "SEASON", "team_a", "team_b", "winner")
    rows = rows.join(sides[0], ["SEASON", "team_a"], "left").join(sides[1], ["SEASON", "team_b"], "left")
    favourite = F.when(F.col("prob_a") > F.col("prob_b"), F.col("team_a")).when(F.col("prob_b") > F.col("prob_a"), F.col("team_b"))
    return rows.select(
        "LEAGUE_ID", "SEASON", "team_a", "team_b", "prob_a", "prob_b", favourite.alias("favourite"), "winner", (favourite == F.col("winner")).alias("favourite_won")
    )


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every playoff series with both teams' odds as known before the playoffs, and whether the favourite won."""
    return judged_series(series_results(spark, root), stable(preseason_odds(complete_regular_rows(spark, root))))
