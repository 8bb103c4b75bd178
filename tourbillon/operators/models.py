"""Customer models on MLlib: segmentation, churn and lifetime value.

Features come from the RFM mart.  Model fits are distributed MLlib jobs;
feature tables are persisted for the duration of a fit because every
iteration re-reads them.  Both supervised targets are functions of the
features (churn is recency > 365 days, value is past spend), so the scores
describe the present customer base and are not forecasts.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourbillon.functions.columns import SEGMENT_LABELS
from tourbillon.operators.scoring import MART_RFM_SQL

RFM_COLUMNS = ("recency", "frequency", "monetary")
CHURN_FEATURES = ("recency", "frequency", "monetary", "r_score", "f_score", "m_score")
LTV_FEATURES = ("recency", "frequency", "first_order_value", "r_score", "f_score", "m_score")
CHURN_DAYS = 365
SEED = 42


#: A learner keeps about half a kilobyte of each row in memory, so a task holds some 25 MB.
ROWS_PER_TASK = 50_000


def spread_rows(df: DataFrame, key: str = "customer_id", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt over as many tasks as its rows need; few rows are left where they are.

    Stored feature tables are small for their number of rows, so Spark reads
    them in a few large partitions, and every pass of a fit would run in those
    few tasks.  Rows are ordered within a task because learners draw samples
    by position.
    """
    tasks = -(-df.count() // rows_per_task)
    return df if tasks <= 1 else df.repartition(tasks, key).sortWithinPartitions(key)


# Segmentation ----------------------------------------------------------------------

def scaler_stats(rfm: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_sd")]
    return rfm.agg(*aggs)


def standardize(rfm: DataFrame, stats: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """z-scores (x - mean) / sd, dividing by 1 where sd is 0; null rows dropped.

    ``stats`` is the one-row output of ``scaler_stats``; its values enter
    as scalar subqueries, so no join is planned.
    """
    kept = rfm.dropna(subset=list(columns))
    zs = []
    for c in columns:
        mean = stats.select(f"{c}_mean").scalar()
        sd = stats.select(f"{c}_sd").scalar()
        divisor = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        zs.append(((F.col(c).cast("double") - mean) / divisor).alias(f"z_{c}"))
    return kept.select("customer_id", *zs)


@dataclass
class Clustering:
    model: KMeansModel
    cost: float
    seed: int


def fit_clusters(z: DataFrame, k: int = 4, restarts: int = 10, seed: int = SEED,
                 max_iter: int = 300, tol: float = 1e-9) -> Clustering:
    """K-means on the z-scored features; the best of ``restarts`` seeded starts.

    The starts are independent jobs, submitted concurrently so the cluster
    runs them side by side; the lowest total squared distance wins (ties by
    lower seed).
    """
    features = VectorAssembler(inputCols=[f"z_{c}" for c in RFM_COLUMNS],
                               outputCol="features").transform(spread_rows(z)).select("customer_id", "features")
    features = features.persist()
    try:
        distinct = features.select("features").distinct().limit(k).count()
        k_eff = max(1, min(k, distinct))

        def fit(s: int) -> Clustering:
            km = KMeans(k=k_eff, seed=s, maxIter=max_iter, tol=tol, featuresCol="features")
            model = km.fit(features)
            return Clustering(model, float(model.summary.trainingCost), s)

        seeds = [seed + i for i in range(restarts)]
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            fits = list(pool.map(fit, seeds))
    finally:
        features.unpersist()
    return min(fits, key=lambda f: (f.cost, f.seed))


def assign_clusters(model: KMeansModel, z: DataFrame) -> DataFrame:
    """(customer_id, cluster) by nearest center."""
    features = VectorAssembler(inputCols=[f"z_{c}" for c in RFM_COLUMNS],
                               outputCol="features").transform(z)
    return model.transform(features).select("customer_id", F.col("prediction").cast("int").alias("cluster"))


def cluster_labels(clustered_rfm: DataFrame) -> DataFrame:
    """(cluster, segment_label): clusters by falling mean spend get the labels in order.

    One row per cluster, so the ordered window covers at most k rows.
    """
    means = clustered_rfm.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("m"))
    ordered = Window.orderBy(F.desc("m"), F.asc("cluster"))
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS])
    ranked = means.select("cluster", F.row_number().over(ordered).alias("pos"))
    return ranked.select("cluster", F.element_at(labels, F.col("pos").cast("int")).alias("segment_label"))


def customer_segments(rfm: DataFrame, clusters: DataFrame) -> DataFrame:
    """Segmentation table: RFM values, cluster and label per customer."""
    base = rfm.select("customer_id", *RFM_COLUMNS).join(clusters, "customer_id", "inner")
    labels = F.broadcast(cluster_labels(base))
    return base.join(labels, "cluster", "left").select(
        "customer_id", *RFM_COLUMNS, "cluster", "segment_label")


# Churn -------------------------------------------------------------------------------

def churn_labels(rfm: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """RFM features with churned = 1 when the last order is more than ``days`` old."""
    return rfm.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.col("recency").alias("days_since_last"),
        (F.col("recency") > days).cast("int").alias("churned"),
    ).dropna()


def train_test_split(df: DataFrame, key: str = "customer_id", test: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """Seeded, unstratified split: is_test from a hash of (seed, key).

    Depends only on seed and key, so reruns and repartitioning agree.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return df.withColumn("is_test", bucket < F.lit(int(round(test * 1_000_000))))


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _as_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def fit_churn(train: DataFrame, features: Sequence[str] = CHURN_FEATURES, seed: int = SEED,
              num_trees: int = 100, max_depth: int = 30) -> PipelineModel:
    """100-tree random forest, unlimited depth (MLlib's 30) unless given, 2 features per split."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="churned", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="2", seed=seed, maxBins=64, minInstancesPerNode=1)
    data = _as_double(spread_rows(train), features).withColumn("churned", F.col("churned").cast("double"))
    return Pipeline(stages=[_assembler(features), forest]).fit(data)


def score_churn(model: PipelineModel, df: DataFrame, features: Sequence[str] = CHURN_FEATURES
                ) -> DataFrame:
    """Class-1 probability and predicted class for every row."""
    scored = model.transform(_as_double(df, features))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*df.columns, p.alias("churn_probability"),
                         (p > 0.5).cast("int").alias("churn_prediction"))


def classification_report(scored_test: DataFrame, label: str = "churned",
                          prediction: str = "churn_prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and macro/weighted means.

    Built from one confusion-count aggregate; a division by zero gives 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored_test.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    classes = []
    for name, hit, false_pos, miss in (("Active", tn, fn, fp), ("Churned", tp, fp, fn)):
        prec = safe(hit, hit + false_pos)
        rec = safe(hit, hit + miss)
        f1 = safe(2 * prec * rec, prec + rec)
        classes.append(F.struct(F.lit(name).alias("label"), prec.alias("precision"), rec.alias("recall"),
                                f1.alias("f1"), (hit + miss).cast("bigint").alias("support")))
    n = tp + fp + fn + tn
    acc = safe(tp + tn, n)
    a, b = classes
    macro = F.struct(F.lit("macro avg").alias("label"),
                     ((a["precision"] + b["precision"]) / 2).alias("precision"),
                     ((a["recall"] + b["recall"]) / 2).alias("recall"),
                     ((a["f1"] + b["f1"]) / 2).alias("f1"), n.cast("bigint").alias("support"))

    def weighted(field):
        return safe(a[field] * a["support"] + b[field] * b["support"], n)

    weighted_row = F.struct(F.lit("weighted avg").alias("label"), weighted("precision").alias("precision"),
                            weighted("recall").alias("recall"), weighted("f1").alias("f1"),
                            n.cast("bigint").alias("support"))
    accuracy = F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                        n.cast("bigint").alias("support"))
    rows = c.select(F.explode(F.array(a, b, accuracy, macro, weighted_row)).alias("r"))
    return rows.select("r.label", "r.precision", "r.recall", "r.f1", "r.support")


def feature_importances(model: PipelineModel, features: Sequence[str] = CHURN_FEATURES) -> DataFrame:
    """Impurity importances of the forest, normalised, 3 decimals, ranked from 1.

    The vector has one entry per feature, a handful of values held by the
    fitted model itself.
    """
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    spark = SparkSession.getActiveSession()
    rows = [(name, float(v) / total) for name, v in zip(features, values)]
    df = spark.createDataFrame(rows, "feature string, importance double").select(
        "feature", F.bround("importance", 3).alias("importance"))
    ordered = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(ordered).cast("int").alias("rank"))


# Lifetime value --------------------------------------------------------------------------

def ltv_features(orders: DataFrame, rfm: DataFrame) -> DataFrame:
    """First order value, past spend and order count per customer, with RFM features.

    ``orders`` is ``shop_orders`` (key ``id``) or ``fact_orders`` (``order_id``).

    One grouped aggregate computes all three: ``min_by`` picks the earliest
    order (lower id on ties) without a window.
    """
    key = "order_id" if "order_id" in orders.columns else "id"
    timed = orders.where(F.col("created_at").isNotNull())
    per = timed.groupBy("customer_id").agg(
        F.min_by("total_chf", F.struct("created_at", key)).alias("first_order_value"),
        F.sum("total_chf").alias("ltv"),
        F.count(F.lit(1)).alias("total_orders"))
    return per.join(rfm.select("customer_id", "recency", "frequency", "r_score", "f_score", "m_score"),
                    "customer_id", "inner").select(
        "customer_id", "first_order_value", "ltv", "total_orders",
        "recency", "frequency", "r_score", "f_score", "m_score")


def fit_ltv(train: DataFrame, features: Sequence[str] = LTV_FEATURES, seed: int = SEED,
            rounds: int = 100) -> PipelineModel:
    """Gradient-boosted trees: 100 rounds, step 0.1, depth 3, squared loss."""
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=rounds, stepSize=0.1,
                       maxDepth=3, lossType="squared", seed=seed, maxBins=64)
    data = _as_double(spread_rows(train), features).withColumn("label", F.col("ltv").cast("double"))
    return Pipeline(stages=[_assembler(features), gbt]).fit(data)


def score_ltv(model: PipelineModel, df: DataFrame, features: Sequence[str] = LTV_FEATURES) -> DataFrame:
    """Predicted value for every row."""
    scored = model.transform(_as_double(df, features))
    return scored.select(*df.columns, F.col("prediction").cast("double").alias("predicted_ltv"))


def regression_metrics(scored_test: DataFrame, actual: str = "ltv",
                       predicted: str = "predicted_ltv") -> DataFrame:
    """Test rows, mean absolute error and R^2 = 1 - SSE / SST."""
    y = F.col(actual).cast("double")
    e = y - F.col(predicted)
    agg = scored_test.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"), F.var_pop(y).alias("var"))
    return agg.select(
        "n_test", "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n_test"))).alias("r2"))


# Reference SQL (DuckDB) for the model inputs.

CHURN_LABELS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       recency AS days_since_last, (recency > 365)::INT AS churned
FROM ({MART_RFM_SQL})
"""

LTV_FEATURES_SQL = f"""
WITH t AS (SELECT * FROM shop_orders WHERE created_at IS NOT NULL),
per AS (SELECT customer_id, arg_min(total_chf, (created_at, id)) AS first_order_value,
               sum(total_chf)::DECIMAL(28,2) AS ltv, count(*)::BIGINT AS total_orders
        FROM t GROUP BY customer_id)
SELECT per.customer_id, first_order_value, ltv, total_orders, recency, frequency, r_score, f_score, m_score
FROM per JOIN ({MART_RFM_SQL}) r USING (customer_id)
"""

STANDARDIZE_RFM_SQL = f"""
WITH r AS ({MART_RFM_SQL}),
s AS (SELECT avg(recency::DOUBLE) AS mr, stddev_pop(recency::DOUBLE) AS sr,
             avg(frequency::DOUBLE) AS mf, stddev_pop(frequency::DOUBLE) AS sf,
             avg(monetary::DOUBLE) AS mm, stddev_pop(monetary::DOUBLE) AS sm FROM r)
SELECT customer_id,
       (recency - mr) / CASE WHEN sr IS NULL OR sr = 0 THEN 1 ELSE sr END AS z_recency,
       (frequency - mf) / CASE WHEN sf IS NULL OR sf = 0 THEN 1 ELSE sf END AS z_frequency,
       (monetary::DOUBLE - mm) / CASE WHEN sm IS NULL OR sm = 0 THEN 1 ELSE sm END AS z_monetary
FROM r, s
"""
