"""Cleaning and mixing of a document corpus, stage by stage.

Every stage takes the documents that the one before it kept and returns what it
keeps itself.  Results are written and read again between stages, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.llm.decontaminate import remove_overlaps
from tourbillon.llm.jobs import MIN_QUALITY
from tourbillon.llm.line_quality import fit_line_model, score_quality
from tourbillon.llm.mixing import draw_mix
from tourbillon.llm.near_copies import keep_one_per_group
from tourbillon.llm.personal_data import mask_personal_data
from tourbillon.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars brought up to date after their texts changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines look good, by a model fitted on the labelled ones."""
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "_".join(["score", *docs.columns])  # no column of the documents has this name
    return score_quality(docs, model, score=score).where(F.col(score) >= MIN_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _measured(remove_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents of all sources at their target weights, once per epoch."""
    return _measured(draw_mix(docs))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; return the training mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
