"""Model evaluation as aggregates: regression error, ROC, confusion, class report.

Every metric is a one- or few-row aggregate over a table of (label, score or
prediction) rows, so it runs where the scores are.  AUC and the ROC curve reduce
rows to one row per distinct score first, then use the distributed prefix helper,
never a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RISK_TIERS
from ..session import materialize
from .ordering import prefix_sums

RISK_BANDS = (0.0, 0.4, 0.7, 1.0)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows``, ``rmse`` and ``mae`` (null without rows)."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def baseline_comparison(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE against constant predictors built from the mean label.

    ``baseline_mae`` predicts the mean truncated toward zero (an integer count,
    as the demand report has always stated it); ``baseline_mae_exact`` uses the
    mean itself.
    """
    y = F.col(label).cast("double")
    mean = df.agg(F.avg(y)).scalar()
    return df.agg(
        F.avg(F.abs(y - F.col(prediction).cast("double"))).alias("mae"),
        F.avg(F.abs(y - F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast("double"))).alias(
            "baseline_mae"
        ),
        F.avg(F.abs(y - mean)).alias("baseline_mae_exact"),
    ).withColumn(
        "improvement_pct",
        F.when(
            F.col("baseline_mae") != 0,
            (F.col("baseline_mae") - F.col("mae")) / F.col("baseline_mae") * F.lit(100.0),
        ),
    )


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows of each class per score, stored once: ranges, offsets and totals all read them."""
    return materialize(
        df.groupBy(F.col(score).cast("double").alias("_s")).agg(
            F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
        )
    )


def roc_auc(df: DataFrame, label: str, score: str, **kw) -> DataFrame:
    """One row: ``positives``, ``negatives`` and the AUC with ties counting half.

    AUC = sum over scores s of pos(s) x (negatives below s + neg(s) / 2) / (P N),
    from per-score class counts; null when a class is empty.
    """
    counts = _score_counts(df, label, score)
    below = prefix_sums(counts, ["_s"], weight="_neg", out="_neg_below", **kw)
    return below.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2)).alias("_wins"),
    ).select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def roc_curve(df: DataFrame, label: str, score: str, **kw) -> DataFrame:
    """One row per distinct score t (rates of rows scoring >= t) plus a start row
    with null threshold at (0, 0); collinear points are kept."""
    counts = _score_counts(df, label, score)
    totals = counts.agg(F.struct(F.sum("_pos").alias("p"), F.sum("_neg").alias("n"))).scalar()
    above = prefix_sums(counts, [("_s", False)], weight="_pos", out="_pos_above", **kw)
    above = prefix_sums(above, [("_s", False)], weight="_neg", out="_neg_above", **kw)
    points = above.select(
        F.col("_s").alias("threshold"),
        F.try_divide((F.col("_neg_above") + F.col("_neg")).cast("double"), totals["n"]).alias("fpr"),
        F.try_divide((F.col("_pos_above") + F.col("_pos")).cast("double"), totals["p"]).alias("tpr"),
    )
    start = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(totals["n"] > 0, F.lit(0.0)).alias("fpr"),
        F.when(totals["p"] > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes=(0, 1), out: str = "customers") -> DataFrame:
    """Rows per (actual, predicted) over a fixed class grid, empty cells as 0."""
    spark: SparkSession = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias(out)
    )
    return (
        grid.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out))
        .orderBy("actual", "predicted")
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _f1(precision: Column, recall: Column) -> Column:
    return F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class 0 and 1, then accuracy and the
    macro and weighted averages; any 0/0 is 0."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, tn, fp, fn = F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")
    n = tp + tn + fp + fn
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    sup0, sup1 = tn + fp, tp + fn
    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", prec0, rec0, _f1(prec0, rec0), sup0),
        row("1", prec1, rec1, _f1(prec1, rec1), sup1),
        row("accuracy", none, none, _ratio(tp + tn, n), n),
        row("macro avg", (prec0 + prec1) / 2, (rec0 + rec1) / 2, (_f1(prec0, rec0) + _f1(prec1, rec1)) / 2, n),
        row(
            "weighted avg",
            _ratio(prec0 * sup0 + prec1 * sup1, n),
            _ratio(rec0 * sup0 + rec1 * sup1, n),
            _ratio(_f1(prec0, rec0) * sup0 + _f1(prec1, rec1) * sup1, n),
            n,
        ),
    )
    return c.select(F.inline(rows))


def risk_tier(probability: Column | str, bands=RISK_BANDS, labels=tuple(RISK_TIERS)) -> Column:
    """Right-closed probability bands: (0, .4] Low, (.4, .7] Medium, (.7, 1] High;
    a probability of exactly the lowest edge (or outside all bands) is null."""
    p = F.col(probability) if isinstance(probability, str) else probability
    tier = None
    for lo, hi, lab in zip(bands[:-1], bands[1:], labels):
        cond = (p > F.lit(lo)) & (p <= F.lit(hi))
        tier = F.when(cond, F.lit(lab)) if tier is None else tier.when(cond, F.lit(lab))
    return tier
