"""Aggregate statistics: pairwise correlation, exact and binned ROC-AUC, balanced class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import stable


def _finite(col_name: str) -> F.Column:
    c = F.col(col_name).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def round_half_even(x: F.Column, digits: int) -> F.Column:
    """Round the binary double half to even at ``digits`` places (0.575 gives 0.57); no negative zero."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def correlation_long(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    digits: int | None = 2,
) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered column pair, in long form.

    Each pair uses the rows where both values are present and finite. The result is null
    with fewer than two such rows or when either column is constant there.

    Every row is expanded into one (pair, x, y) entry per unordered pair right before a
    partial aggregation in the same stage, so the expansion never reaches a shuffle: each
    task sends one running moment per pair and group. ``regr_sxy``/``regr_sxx``/``regr_syy``
    skip entries where either side is null and are numerically stable (centred updates).
    Each unordered pair is computed once and emitted in both orders, so the matrix is
    exactly symmetric. Returns ``(*by, feature_a, feature_b, corr)``.
    """
    columns = list(columns)
    by = list(by)
    clean = df.select(*by, *[_finite(c).alias(c) for c in columns])
    entries = [
        F.struct(F.lit(a).alias("_a"), F.lit(b).alias("_b"), F.col(a).alias("_x"), F.col(b).alias("_y"))
        for i, a in enumerate(columns)
        for b in columns[i:]
    ]
    moments = (
        clean.select(*by, F.inline(F.array(*entries)))
        .groupBy(*by, "_a", "_b")
        .agg(
            F.regr_sxy("_y", "_x").alias("_sxy"),
            F.regr_sxx("_y", "_x").alias("_sxx"),
            F.regr_syy("_y", "_x").alias("_syy"),
            F.regr_count("_y", "_x").alias("_n"),
        )
    )
    corr = F.when(
        (F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))),
    )
    if digits is not None:
        corr = round_half_even(corr, digits)
    both_orders = F.array_distinct(
        F.array(
            F.struct(F.col("_a").alias("feature_a"), F.col("_b").alias("feature_b"), corr.alias("corr")),
            F.struct(F.col("_b").alias("feature_a"), F.col("_a").alias("feature_b"), corr.alias("corr")),
        )
    )
    return moments.select(*by, F.inline(both_orders))


def wide_correlation(long: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The correlation matrix with a row label column, one column per feature, rows in feature order."""
    order = {c: i for i, c in enumerate(columns)}
    position = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(order[c]))])
    wide = long.groupBy("feature_a").pivot("feature_b", list(columns)).agg(F.first("corr"))
    return wide.select(
        F.col("feature_a").alias("feature"), position[F.col("feature_a")].cast("int").alias("row"), *columns
    )


def _label_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    pos = (F.col(label) == 1).cast("long")
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("_score"))
        .agg(F.sum(pos).alias("_pos"), F.sum(F.lit(1) - pos).alias("_neg"))
    )


def exact_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Exact ROC-AUC per group: the share of (positive, negative) pairs ranked right, ties counting half.

    Returns ``(*by, positives, negatives, auc)``; auc is null when a class is absent.
    Rows with a null score or label are left out.

    The work is distributed even for one huge group: rows collapse to distinct scores
    (map-side), a range partitioning splits each group's scores into contiguous blocks,
    each block's negatives are totalled (a table of at most groups + blocks rows), and
    the negatives below a score are that block's offset plus a running sum inside the block.
    """
    by = list(by)
    spark = df.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = _label_counts(df, label, score, by)
    # Both branches below must see the same blocks, so the ranges are drawn once.
    ranged = stable(counts.repartitionByRange(n_blocks, *by, "_score").withColumn("_block", F.spark_partition_id()))
    block_totals = ranged.groupBy(*by, "_block").agg(F.sum("_neg").alias("_block_neg"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.withColumn("_offset", F.coalesce(F.sum("_block_neg").over(earlier), F.lit(0)))
    within = Window.partitionBy(*by, "_block").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    below = (
        ranged.join(offsets.select(*by, "_block", "_offset"), [*by, "_block"])
        .withColumn("_neg_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    )
    return (
        below.groupBy(*by)
        .agg(
            F.sum("_pos").alias("positives"),
            F.sum("_neg").alias("negatives"),
            F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("_right"),
        )
        .withColumn(
            "auc",
            F.when(
                (F.col("positives") > 0) & (F.col("negatives") > 0),
                F.col("_right") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
            ),
        )
        .drop("_right")
    )


def binned_auc(df: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """ROC-AUC from at most ``bins`` score bins, for score sets too large to rank exactly.

    Uses MLlib's evaluator, which sorts distinct scores across the cluster and
    down-samples the ROC curve to ``bins`` points. Returns one row: positives, negatives, auc.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    )
    counts = rows.agg(
        F.coalesce(F.sum((F.col("_label") == 1).cast("long")), F.lit(0)).alias("positives"),
        F.coalesce(F.sum((F.col("_label") != 1).cast("long")), F.lit(0)).alias("negatives"),
    )
    first = counts.first()
    auc = None
    if first["positives"] > 0 and first["negatives"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=bins
        )
        auc = float(evaluator.evaluate(rows))
    return counts.withColumn("auc", F.lit(auc).cast("double"))


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label present: rows and weight = n / (classes * n_class), so each class weighs n / classes.

    Returns one row per label (at most as many rows as classes), small enough to broadcast back.
    """
    per_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = Window.partitionBy()
    return per_label.withColumn(
        "weight",
        F.sum("rows").over(totals).cast("double")
        / (F.count(F.lit(1)).over(totals).cast("double") * F.col("rows").cast("double")),
    )


def global_positions(df: DataFrame, order: Sequence[F.Column], name: str = "position", blocks: int | None = None) -> DataFrame:
    """Number rows 1.. in a total ``order`` without gathering them into one task.

    A range partitioning splits the ordered rows into contiguous blocks; each block's row
    count is totalled (one row per block), an offset per block is the count of all earlier
    blocks, and a row's position is its block offset plus its row number inside the block.
    ``order`` must be a total order (break ties down to a key) for positions to repeat.
    """
    spark = df.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below must see the same blocks, so the ranges are drawn once.
    ranged = stable(df.repartitionByRange(n_blocks, *order).withColumn("_block", F.spark_partition_id()))
    sizes = ranged.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_block")
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
        .drop("_block", "_offset")
    )
