"""Session settings and shared folders.

The caller owns the SparkSession.  Jobs only pin what their results depend on
(UTC time zone) and find the shared folder used for checkpoints and job
output: the one named by ``spark.checkpoint.dir``.  A private folder is made
only when that setting is absent on a local master, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Years that one task writes at a time; Spark sorts the rows of any further ones.
OPEN_YEARS = 16


def prepare(spark: SparkSession) -> SparkSession:
    """Pin what results depend on: UTC for date parts, and the last of repeated JSON keys.

    A task also writes the years of a fact table side by side; else it would
    first sort all its rows by year, in memory that grows with the table.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_YEARS)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Uses the session's checkpoint folder, which Spark takes from
    ``spark.checkpoint.dir``.  When that is unset and the master is local, a
    fresh private folder is registered instead; on a cluster an unset value is
    an error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = _configured_dir(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="tourbillon-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tourbillon-runs/{name}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and cut its lineage.

    Used where a plan contains sampled or order-dependent steps (range
    partition bounds, partition ids) that must read the same on every use and
    after a lost executor.  Writes to the shared checkpoint folder.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
