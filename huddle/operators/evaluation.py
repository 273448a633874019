"""Classifier evaluation: confusion counts, metrics, ROC curve and AUC.

Counts come from one aggregate per question.  The ROC curve and the exact
AUC need running sums over scores in descending order; a window over the
whole table would run in one task, so scores are aggregated per distinct
value first and then cut into ranges by approximate quantiles.  Each range
gets its running sums in parallel, plus an offset from the per-range totals
(a table of at most ``ranges`` rows).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rate(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_counts(df: DataFrame, pred: str = "prediction", label: str = "Class") -> DataFrame:
    """tp, fp, tn, fn with class 1 as the positive class, in one aggregate."""
    p, y = F.col(pred), F.col(label)
    return df.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, accuracy, F1, TPR and TNR from confusion counts;
    a zero denominator makes that metric NULL."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _rate(tp, tp + fp)
    recall = _rate(tp, tp + fn)
    return counts.select(
        "*",
        precision.alias("precision"),
        recall.alias("recall"),
        _rate(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
        recall.alias("tpr"),
        _rate(tn, tn + fp).alias("tnr"),
    )


def binary_metrics(df: DataFrame, pred: str = "prediction", label: str = "Class") -> DataFrame:
    """One row of precision, recall, accuracy, F1, TPR and TNR."""
    m = metrics_from_counts(confusion_counts(df, pred, label))
    return m.select("precision", "recall", "accuracy", "f1", "tpr", "tnr")


def confusion_matrix(df: DataFrame, pred: str = "prediction", label: str = "Class") -> DataFrame:
    """Two rows, actual 0 and actual 1; columns predicted_0 and predicted_1;
    empty cells are 0."""
    counts = confusion_counts(df, pred, label)
    return counts.selectExpr(
        "stack(2, 0, tn, fp, 1, fn, tp) AS (actual, predicted_0, predicted_1)"
    ).select(F.col("actual").cast("int"), "predicted_0", "predicted_1")


def weighted_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 over classes 0
    and 1 from confusion counts; a zero denominator counts 0."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn

    def zdiv(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    p1, r1 = zdiv(tp, tp + fp), zdiv(tp, tp + fn)
    p0, r0 = zdiv(tn, tn + fn), zdiv(tn, tn + fp)
    f1 = zdiv(2 * p1 * r1, p1 + r1)
    f0 = zdiv(2 * p0 * r0, p0 + r0)
    w1, w0 = zdiv(tp + fn, total), zdiv(tn + fp, total)
    return counts.select(
        "*",
        F.try_divide(tp + tn, total).alias("accuracy"),
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
        (w0 * f0 + w1 * f1).alias("weighted_f1"),
    )


def weighted_metrics(df: DataFrame, pred: str = "prediction", label: str = "Class") -> DataFrame:
    """One row of accuracy and support-weighted precision, recall and F1."""
    w = weighted_from_counts(confusion_counts(df, pred, label))
    return w.select("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def score_counts(df: DataFrame, score: str = "score", label: str = "Class") -> DataFrame:
    """Positive and negative rows per distinct score; NULL and NaN scores and
    unlabelled rows are left out."""
    s = F.col(score)
    kept = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))
    return kept.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _range_splits(counts: DataFrame, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile("score", probs, 0.001))) if ranges > 1 else []
    return [float("-inf"), *cuts, float("inf")]


def cumulative_counts(counts: DataFrame, ranges: int = 256) -> DataFrame:
    """Add ``cum_pos``/``cum_neg`` (rows with score >= this score) and the
    class totals ``P``/``N`` to a per-score table from :func:`score_counts`.

    Only the ``ranges`` quantile cut points reach the driver.
    """
    splits = _range_splits(counts, ranges)
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="keep").transform(counts)
    else:
        bucketed = counts.withColumn("_range", F.lit(0.0))
    totals = bucketed.groupBy("_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    # Higher ranges hold higher scores: offset = totals of all higher ranges.
    above = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(above), F.lit(0)).alias("_on"),
        F.sum("_rp").over(everything).alias("P"),
        F.sum("_rn").over(everything).alias("N"),
    )
    within = Window.partitionBy("_range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    joined = bucketed.join(F.broadcast(offsets), "_range")
    return joined.select(
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).alias("cum_neg"),
        "P",
        "N",
    )


def roc_curve(df: DataFrame, score: str = "score", label: str = "Class", ranges: int = 256) -> DataFrame:
    """One ROC point per distinct score: threshold, fpr and tpr counting rows
    with score >= threshold.  A rate is NULL when its class is absent."""
    cum = cumulative_counts(score_counts(df, score, label), ranges)
    return cum.select(
        F.col("score").alias("threshold"),
        _rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _rate(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )


def area_under_roc(df: DataFrame, score: str = "score", label: str = "Class", ranges: int = 256) -> DataFrame:
    """Exact AUC: the share of (positive, negative) pairs ranked correctly,
    tied scores counting one half; NULL when a class is absent."""
    return area_of_counts(score_counts(df, score, label), ranges)


def share_won(won: str, positives: str, negatives: str) -> Column:
    """Pairs ranked correctly as a share of all; doubles, as the pairs can pass 64 bits."""
    return _rate(F.col(won), F.col(positives).cast("double") * F.col(negatives))


def area_of_counts(counts: DataFrame, ranges: int = 256) -> DataFrame:
    """The exact AUC of a per-score table (score, pos, neg)."""
    pairs = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    out = cumulative_counts(counts, ranges).agg(F.sum(pairs).alias("_won"), F.max("P").alias("P"), F.max("N").alias("N"))
    return out.select(share_won("_won", "P", "N").alias("auc"))


def area_under_roc_binned(df: DataFrame, score: str = "score", label: str = "Class", bins: int = 1000) -> DataFrame:
    """Approximate AUC with scores grouped into at most ``bins`` bins of
    consecutive values and about equal numbers of rows; a bin counts as one tied
    score.  NULL when a class is absent."""
    return binned_area_of_counts(score_counts(df, score, label), bins)


def binned_area_of_counts(counts: DataFrame, bins: int = 1000) -> DataFrame:
    """The approximate AUC of a per-score table (score, pos, neg)."""
    cum = cumulative_counts(counts)
    above = F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")
    binned = cum.withColumn("_bin", -F.floor(above * bins / (F.col("P") + F.col("N"))))
    per_bin = binned.groupBy("_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    higher = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bin.withColumn("_above", F.coalesce(F.sum("pos").over(higher), F.lit(0)))
    out = above.agg(
        F.sum(F.col("neg") * (F.col("_above") + F.col("pos") / 2.0)).alias("_won"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return out.select(share_won("_won", "P", "N").alias("auc"))


def evaluate_binary(
    scored: DataFrame, score: str = "score", label: str = "Class", pred: str = "prediction", with_auc: bool = True
) -> dict:
    """Confusion counts, binary and weighted metrics and the exact AUC of
    scored rows, as one dict of scalars.

    One aggregate builds a per-score table (positives, negatives and the four
    confusion counts per distinct score); it is kept in memory while the
    counts and the AUC are read from it, so the scored rows are scanned once.
    """
    p, y = F.col(pred), F.col(label)
    by = F.col(score).cast("double") if score in scored.columns else F.lit(None).cast("double")
    per_score = scored.groupBy(by.alias("score")).agg(
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    ).persist()
    try:
        counts = per_score.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])
        out = weighted_from_counts(metrics_from_counts(counts)).first().asDict()
        out["auc"] = None
        if with_auc:
            usable = per_score.where(F.col("score").isNotNull() & ~F.isnan("score"))
            out["auc"] = area_of_counts(usable.select("score", "pos", "neg")).first()[0]
        return out
    finally:
        per_score.unpersist()


def rank_by_magnitude(df: DataFrame, value: str, name: str, k: int = 3, partition_by: list[str] | None = None) -> DataFrame:
    """Rank rows by absolute ``value`` descending (ties to ``name``), and mark
    the first and last ``k`` as 'top' and 'bottom'."""
    parts = partition_by or []
    order = [F.desc_nulls_last(F.abs(F.col(value))), F.asc(name)]
    w = Window.partitionBy(*parts).orderBy(*order)
    n = Window.partitionBy(*parts)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("_n", F.count(F.lit(1)).over(n))
    pos = F.when(F.col("rank") <= k, "top").when(F.col("rank") > F.col("_n") - k, "bottom")
    return ranked.withColumn("position", pos).drop("_n")
