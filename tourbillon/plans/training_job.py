"""Model training: four model tables and the fitted models from the warehouse.

Each model is fitted independently on the completed warehouse tables.  The
fitted pieces are saved next to the tables: the k-means model with its
scaler statistics and cluster label map, the churn and value pipelines (which
carry their feature lists), and the product similarities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.operators import models, recommend
from tourbillon.session import pin, prepare
from tourbillon.sources import tables

MODEL_TABLES = ("ml_segments", "ml_churn", "ml_ltv", "ml_recommendations")


def model_dir(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/models/{name}"


def train_segmentation(rfm: DataFrame, out_root: str) -> DataFrame:
    """Fit and save the segmentation; returns the ``ml_segments`` table."""
    stats = pin(models.scaler_stats(rfm))
    z = pin(models.standardize(rfm, stats))
    fitted = models.fit_clusters(z)
    segments = pin(models.customer_segments(rfm, models.assign_clusters(fitted.model, z)))
    path = model_dir(out_root, "segmentation")
    fitted.model.write().overwrite().save(f"{path}/kmeans")
    stats.write.mode("overwrite").parquet(f"{path}/scaler.parquet")
    segments.select("cluster", "segment_label").distinct().write.mode("overwrite").parquet(
        f"{path}/labels.parquet")
    rfm.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(models.RFM_COLUMNS)], "position int, feature string"
    ).write.mode("overwrite").parquet(f"{path}/features.parquet")
    return segments


def load_segmentation(spark: SparkSession, out_root: str) -> tuple[DataFrame, KMeansModel, DataFrame]:
    """(scaler statistics, k-means model, cluster label map) as saved."""
    path = model_dir(out_root, "segmentation")
    return (spark.read.parquet(f"{path}/scaler.parquet"), KMeansModel.load(f"{path}/kmeans"),
            spark.read.parquet(f"{path}/labels.parquet"))


def segment_with_saved(spark: SparkSession, out_root: str, rfm: DataFrame) -> DataFrame:
    """Segment customers with a saved segmentation, without refitting."""
    stats, model, labels = load_segmentation(spark, out_root)
    clusters = models.assign_clusters(model, models.standardize(rfm, stats))
    return (rfm.select("customer_id", *models.RFM_COLUMNS).join(clusters, "customer_id")
            .join(F.broadcast(labels), "cluster", "left")
            .select("customer_id", *models.RFM_COLUMNS, "cluster", "segment_label"))


def train_churn(rfm: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Fit and save the churn forest; returns (``ml_churn``, holdout report)."""
    labelled = pin(models.train_test_split(models.churn_labels(rfm)))
    model = models.fit_churn(labelled.where(~F.col("is_test")))
    model.write().overwrite().save(model_dir(out_root, "churn"))
    scored = pin(models.score_churn(model, labelled))
    report = models.classification_report(scored.where("is_test"))
    return scored.select("customer_id", "churn_probability", "churn_prediction"), report


def train_ltv(orders: DataFrame, rfm: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Fit and save the value model; returns (``ml_ltv``, holdout metrics)."""
    features = pin(models.train_test_split(models.ltv_features(orders, rfm)))
    model = models.fit_ltv(features.where(~F.col("is_test")))
    model.write().overwrite().save(model_dir(out_root, "ltv"))
    scored = pin(models.score_ltv(model, features))
    return (scored.select("customer_id", "ltv", "predicted_ltv"),
            models.regression_metrics(scored.where("is_test")))


def load_pipeline(out_root: str, name: str) -> PipelineModel:
    return PipelineModel.load(model_dir(out_root, name))


def load_models(spark: SparkSession, out_root: str) -> dict:
    """Every saved piece: segmentation (scaler, k-means, labels), churn and value
    pipelines, and the product similarities."""
    stats, kmeans, labels = load_segmentation(spark, out_root)
    return {
        "scaler": stats, "kmeans": kmeans, "labels": labels,
        "churn": load_pipeline(out_root, "churn"), "ltv": load_pipeline(out_root, "ltv"),
        "product_similarity": spark.read.parquet(model_dir(out_root, "product_similarity.parquet")),
    }


def train_recommendations(item_facts: DataFrame, out_root: str) -> DataFrame:
    """Similarities (saved) and the top-3 table ``ml_recommendations``."""
    matrix = pin(recommend.purchase_matrix(item_facts))
    similarity, path = recommend.product_similarity(matrix), model_dir(out_root, "product_similarity.parquet")
    similarity.write.mode("overwrite").parquet(path)
    return recommend.top_similar_products(item_facts.sparkSession.read.schema(similarity.schema).parquet(path), matrix)


def train_models(spark: SparkSession, warehouse_root: str, out_root: str) -> DataFrame:
    """Fit all four models on the warehouse; write their tables; return row counts.

    Holdout reports are written as ``ml_churn_report`` and ``ml_ltv_metrics``.
    """
    prepare(spark)
    rfm = pin(spark.read.parquet(tables.table_path(warehouse_root, "mart_rfm")))
    orders = spark.read.parquet(tables.table_path(warehouse_root, "fact_orders"))
    items = spark.read.parquet(tables.table_path(warehouse_root, "fact_order_items"))
    # the four fits are independent Spark jobs; submitting them together lets
    # the scheduler run them side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        seg_f = pool.submit(train_segmentation, rfm, out_root)
        churn_f = pool.submit(train_churn, rfm, out_root)
        ltv_f = pool.submit(train_ltv, orders, rfm, out_root)
        recs_f = pool.submit(train_recommendations, items, out_root)
        segments, (churn, report), (ltv, metrics), recs = (
            seg_f.result(), churn_f.result(), ltv_f.result(), recs_f.result())
    tables.write_tables({
        "ml_segments": segments, "ml_churn": churn, "ml_ltv": ltv, "ml_recommendations": recs,
        "ml_churn_report": report, "ml_ltv_metrics": metrics,
    }, out_root)
    return tables.table_row_counts(
        {n: spark.read.parquet(tables.table_path(out_root, n)) for n in MODEL_TABLES})
