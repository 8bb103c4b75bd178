"""Streaming jobs over growing request and event logs.

Each job reads a folder of Parquet files as a stream (new files are new
input) with a fixed schema.  Outputs go through ``foreachBatch`` into run
folders keyed by the micro-batch id: if a batch is replayed after a failure
it rewrites the same folders from the same state, so nothing is written
twice, and its commit marker makes all of its tables visible at once.
Progress and deduplication state live in the checkpoint folder, so a
restart resumes where the last completed batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tourbillon.operators import intake
from tourbillon.plans import intake_jobs
from tourbillon.session import prepare
from tourbillon.sources import schemas
from tourbillon.sources.runs import RunFolder


def read_log(spark: SparkSession, source_dir: str, schema, glob: str = "*.parquet",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, in file order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB unless a state store is configured.

    Every request id ever taken stays in the state, so it must be able to
    outgrow executor memory.
    """
    try:
        configured = spark.conf.get(_STATE_STORE, None)
    except Exception:
        configured = None
    if not configured or configured.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _once(folder: RunFolder, handle):
    """``handle`` for batches without a committed run, whose files readers may be using.

    A replayed batch is only read through, so that the stream's state moves on.
    """
    def handle_once(batch: DataFrame, batch_id: int) -> None:
        if folder.is_committed(batch_id):
            batch.write.format("noop").mode("overwrite").save()
        else:
            handle(batch, batch_id)
    return handle_once


def stream_events(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                  event_id_base: Column | int, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Continuous event intake: parse, append accepted events, quarantine the rest.

    A request id already taken by an earlier batch is dropped by streaming
    deduplication (its state is checkpointed with the offsets).
    """
    prepare(spark)
    use_disk_state(spark)
    folder = RunFolder(spark, out_root)
    log = read_log(spark, source_dir, schemas.REQUESTS, glob, max_files_per_trigger)
    if not isinstance(event_id_base, int):
        event_id_base = int(spark.range(1).select(event_id_base.alias("b")).first()["b"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in intake_jobs.process_events(None, event_id_base, parsed=batch).items():
                folder.write(df, name, batch_id)
            folder.commit(batch_id)
        finally:
            batch.unpersist()

    # parsed row by row, so the deduplication shuffle carries typed fields
    parsed = intake.parse_event_requests(log, keep_rejected_body=True, dedupe=False)
    return _start(parsed.dropDuplicates(["request_id"]), _once(folder, handle), checkpoint, available_now)


PARSED_ORDERS = "parsed_orders"


def stream_orders(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                  base_products: DataFrame, base_customers: DataFrame, base_orders: DataFrame,
                  base_items: DataFrame, base_events: DataFrame, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Continuous order intake with stock and customers carried between batches.

    Each batch reads the remaining stock and the customers created so far
    from the committed batches before it, so a replayed batch sees the same
    state it saw the first time.
    """
    prepare(spark)
    use_disk_state(spark)
    log = read_log(spark, source_dir, schemas.REQUESTS, glob, max_files_per_trigger)
    folder = RunFolder(spark, out_root)
    bases = intake_jobs.id_bases(base_customers, base_orders, base_items, base_events)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a stream's own plans keep their number of partitions; read back, the many steps of intake adapt theirs
        folder.write(batch, PARSED_ORDERS, batch_id)
        parsed_batch = spark.read.schema(batch.schema).parquet(folder.path(PARSED_ORDERS, batch_id))
        intake_jobs.ingest_orders(spark, None, out_root, base_products, base_customers,
                                  base_orders, base_items, base_events, run=batch_id, bases=bases,
                                  parsed=parsed_batch)

    parsed = intake.parse_order_requests(log, keep_rejected_body=True, dedupe=False)
    return _start(parsed.dropDuplicates(["request_id"]), _once(folder, handle), checkpoint, available_now)


FUNNEL_COUNTS = "funnel_counts"


def monthly_stage_counts(events: DataFrame) -> DataFrame:
    """Event count per UTC (year, month) and exact funnel stage, timed events only."""
    timed = events.where(F.col("created_at").isNotNull()
                         & F.col("event_type").isin(*schemas.FUNNEL_STAGES))
    return (timed.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                          "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def stream_funnel(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                  glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the monthly funnel counts current while the event table grows.

    Complete-mode aggregation: the state is one row per month and stage, so
    it stays small without a watermark, and late events still count in their
    own month.  Every batch writes the whole table as a new committed run.
    """
    prepare(spark)
    folder = RunFolder(spark, out_root)
    counts = monthly_stage_counts(read_log(spark, source_dir, schemas.WEB_EVENTS, glob,
                                           max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder.write(batch, FUNNEL_COUNTS, batch_id)
        folder.commit(batch_id)

    return _start(counts, _once(folder, handle), checkpoint, available_now, output_mode="complete")


def current_funnel_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts written by the newest committed batch."""
    latest = RunFolder(spark, out_root).latest(FUNNEL_COUNTS)
    if latest is None:
        return spark.createDataFrame([], "year int, month int, event_type string, events bigint")
    return latest.select("year", "month", "event_type", "events")
