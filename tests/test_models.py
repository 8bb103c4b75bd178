"""Model properties and reloading saved models."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tourbillon.operators import models
from tourbillon.plans import jobs, training_job, warehouse_job


@pytest.fixture(scope="module")
def trained(spark, small_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("trained")
    wh, ml = str(root / "wh"), str(root / "ml")
    warehouse_job.build_warehouse(spark, small_root, wh)
    counts = {r["table_name"]: r["row_count"] for r in training_job.train_models(spark, wh, ml).collect()}
    return wh, ml, counts


def test_model_tables_cover_every_buyer(spark, trained):
    wh, ml, counts = trained
    buyers = spark.read.parquet(f"{wh}/mart_rfm.parquet").count()
    assert counts["ml_segments"] == counts["ml_churn"] == counts["ml_ltv"] == buyers
    products = spark.read.parquet(f"{wh}/fact_order_items.parquet").select("product_id").distinct().count()
    assert counts["ml_recommendations"] == products * min(3, products - 1)


def test_segment_labels_follow_spend(spark, trained):
    _, ml, _ = trained
    seg = spark.read.parquet(f"{ml}/ml_segments.parquet")
    per_cluster = seg.groupBy("cluster").agg(F.countDistinct("segment_label").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_cluster)
    means = {r["segment_label"]: r["m"] for r in
             seg.groupBy("segment_label").agg(F.avg(F.col("monetary").cast("double")).alias("m")).collect()}
    order = [label for label in ("High Value", "Mid Tier", "Occasional", "Dormant") if label in means]
    assert [means[x] for x in order] == sorted(means.values(), reverse=True)


def test_churn_quality_and_reload(spark, trained):
    wh, ml, _ = trained
    report = {r["label"]: r for r in spark.read.parquet(f"{ml}/ml_churn_report.parquet").collect()}
    assert report["accuracy"]["f1"] >= 0.95
    churn = spark.read.parquet(f"{ml}/ml_churn.parquet")
    assert churn.where("churn_probability < 0 or churn_probability > 1").count() == 0
    rfm = spark.read.parquet(f"{wh}/mart_rfm.parquet")
    reloaded = PipelineModel.load(training_job.model_dir(ml, "churn"))
    rescored = models.score_churn(reloaded, models.churn_labels(rfm))
    a = {r["customer_id"]: r["churn_probability"] for r in churn.collect()}
    b = {r["customer_id"]: r["churn_probability"] for r in rescored.collect()}
    assert a == pytest.approx(b)


def test_value_model_beats_the_mean(spark, trained):
    _, ml, _ = trained
    metrics = spark.read.parquet(f"{ml}/ml_ltv_metrics.parquet").first()
    assert metrics["r2"] > 0 and metrics["mae"] >= 0


def test_saved_segmentation_reproduces_labels(spark, trained):
    wh, ml, _ = trained
    rfm = spark.read.parquet(f"{wh}/mart_rfm.parquet")
    again = {r["customer_id"]: r["segment_label"] for r in training_job.segment_with_saved(spark, ml, rfm).collect()}
    saved = {r["customer_id"]: r["segment_label"] for r in spark.read.parquet(f"{ml}/ml_segments.parquet").collect()}
    assert again == saved


def test_importances_sum_to_one(spark, small_root):
    imp = jobs.feature_importances(spark, small_root).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) <= 0.005
    ranks = {r["feature"]: r["rank"] for r in imp}
    assert ranks["recency"] < ranks["frequency"]


def test_cluster_assignment_is_nearest(spark, small_root):
    z = jobs.standardize_rfm(spark, small_root)
    fitted = models.fit_clusters(z)
    centers = fitted.model.clusterCenters()
    assigned = models.assign_clusters(fitted.model, z).join(z, "customer_id").collect()
    distinct = z.select("z_recency", "z_frequency", "z_monetary").distinct().count()
    assert len({r["cluster"] for r in assigned}) == min(4, distinct)
    for r in assigned:
        x = (r["z_recency"], r["z_frequency"], r["z_monetary"])
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
        assert d[r["cluster"]] <= min(d) * (1 + 1e-6) + 1e-12


def test_split_is_stable_and_near_a_fifth(spark, small_root):
    a = jobs.train_test_split(spark, small_root)
    b = jobs.train_test_split(spark, small_root).repartition(3)
    assert {r["customer_id"]: r["is_test"] for r in a.collect()} == \
        {r["customer_id"]: r["is_test"] for r in b.collect()}
    n = a.count()
    tested = a.where("is_test").count()
    assert abs(tested - 0.2 * n) <= 3 * (0.16 * n) ** 0.5 + 1


def test_reloaded_value_model_predicts_the_same(spark, trained):
    wh, ml, _ = trained
    saved = training_job.load_models(spark, ml)
    assert set(saved) == {"scaler", "kmeans", "labels", "churn", "ltv", "product_similarity"}
    rfm = spark.read.parquet(f"{wh}/mart_rfm.parquet")
    orders = spark.read.parquet(f"{wh}/fact_orders.parquet")
    again = models.score_ltv(saved["ltv"], models.ltv_features(orders, rfm))
    a = {r["customer_id"]: r["predicted_ltv"] for r in spark.read.parquet(f"{ml}/ml_ltv.parquet").collect()}
    b = {r["customer_id"]: r["predicted_ltv"] for r in again.collect()}
    assert a == pytest.approx(b)


def test_dashboard_over_trained_models(spark, trained, tmp_path):
    from tourbillon.plans import refresh

    wh, ml, counts = trained
    out = str(tmp_path / "dash")
    written = {r["element"]: r["row_count"] for r in refresh.dashboard_refresh(spark, wh, ml, out).collect()}
    assert written["churn_histogram"] == 20
    hist = spark.read.parquet(f"{out}/churn_histogram.parquet")
    assert hist.agg(F.sum("customers")).first()[0] == counts["ml_churn"]
    shares = spark.read.parquet(f"{out}/segment_distribution.parquet").agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
    assert written["customer_risk_value"] == counts["ml_segments"]
    assert written["recommendation_map"] == counts["ml_recommendations"]


def test_training_rows_are_spread_over_tasks_by_their_number(spark):
    rows = spark.range(1000).coalesce(1).toDF("customer_id")
    spread = models.spread_rows(rows, rows_per_task=100)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert spread.rdd.getNumPartitions() == 10 and max(r["count"] for r in sizes) < 200
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))
    assert models.spread_rows(rows).rdd.getNumPartitions() == 1
