"""Continuous loads of lab drops: result facts and hourly counts.

Lab results are stored in buckets of patients, so a micro-batch looks for stored keys only in the
buckets of its own patients.  In each bucket a batch writes its own ``batch_id`` partition with
dynamic partition overwrite.  If a batch is replayed after a stop (Spark
replays the last uncommitted batch), it replaces exactly what its first
attempt wrote, so nothing is lost or stored twice.

Hourly counts are the state of the stream itself, which Spark keeps beside the checkpoint and compacts.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera import schemas
from tessera.functions.dates import hour_start
from tessera.functions.text import non_blank
from tessera.operators.loads import overwrite_partitions, read_table, stored_beside
from tessera.plans.clinical.load import lab_result_table, rejected
from tessera.plans.clinical.staging import lab_rows

LAB_KEY = ["patient_id", "admission_id", "lab_test_id", "lab_datetime"]
RESULTS = schemas.CLINICAL["admission_lab_results"]
RESULTS_BY_BATCH = T.StructType(RESULTS.fields + [T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])
BUCKETS = 32
#: What Spark says of a checkpoint without a finished batch.
_NO_STATE = "STDS_COMMITTED_BATCH_UNAVAILABLE"


def patient_bucket(patient_id: Column) -> Column:
    """The bucket that holds a patient's results."""
    return F.pmod(F.xxhash64(patient_id), F.lit(BUCKETS)).cast("int")


def _start(df: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_lab_results(labs: DataFrame, lab_tests: DataFrame, admissions: DataFrame,
                      results_path: str, quarantine_path: str, checkpoint_path: str,
                      available_now: bool = False) -> StreamingQuery:
    """Load a stream of ``stage_labs`` rows into lab result facts, insert-if-absent.

    Rows are resolved, dropped or quarantined by the rules of the batch load
    (``lab_tests`` and ``admissions`` come from a full clinical load).  In a
    batch, each key takes the row of its earliest drop; a key already
    stored by an earlier batch is skipped, so a later drop never replaces a
    stored result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = lab_rows(batch, lab_tests, admissions).persist()
        stored = read_table(spark, results_path, RESULTS_BY_BATCH)
        valid = rows.where(F.col("reason").isNull()).withColumn("bucket", patient_bucket(F.col("PatientID")))
        # Only these buckets' folders are listed and read: one number for each of at most BUCKETS.
        touched = [r["bucket"] for r in valid.select("bucket").distinct().collect()]
        earlier = stored.where(F.col("bucket").isin(touched) & (F.col("batch_id") != F.lit(batch_id))).select(*LAB_KEY)
        if batch_id:
            earlier = stored_beside(valid.select(F.col("PatientID").alias("patient_id"), "admission_id"), earlier, LAB_KEY[:2], LAB_KEY)
        # Results of a bucket lie together, so each bucket gets one file or a few.
        fresh = lab_result_table(valid, within=["bucket"]).join(earlier, LAB_KEY, "left_anti").select(
            *(F.col(f.name).cast(f.dataType) for f in RESULTS.fields), "bucket", F.lit(batch_id).alias("batch_id"))
        overwrite_partitions(fresh, results_path, ["bucket", "batch_id"])
        bad = rejected(rows, "stage_labs", [c for c in batch.columns])
        overwrite_partitions(bad.withColumn("batch_id", F.lit(batch_id)), quarantine_path,
                             ["batch_id"])  # a replayed batch replaces its own rejects
        rows.unpersist()

    return _start(labs, handle, checkpoint_path, available_now)


def read_lab_results(spark, results_path: str) -> DataFrame:
    """The lab result facts written by ``start_lab_results``."""
    return read_table(spark, results_path, RESULTS_BY_BATCH).select(*RESULTS.fieldNames())


def start_hourly_lab_counts(labs: DataFrame, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Count staged lab rows per test name and hour as drops stream in.

    A late row adds to its old hour, however late it is.  The state grows with the hours that hold results, not with
    the rows or batches; for very large states choose Spark's RocksDB state store.
    """
    counts = labs.where(non_blank("LabName") & F.col("LabDateTime").isNotNull()).select(
        F.col("LabName").alias("lab_name"), hour_start(F.col("LabDateTime")).alias("window_start")).groupBy("lab_name", "window_start").count()
    writer = counts.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_lab_counts(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """The hourly counts as of the last finished batch."""
    try:
        state = spark.read.format("statestore").load(checkpoint_path)
    except PySparkException as error:
        if error.getCondition() != _NO_STATE:
            raise
        return spark.createDataFrame([], "lab_name string, window_start timestamp_ntz, n_rows bigint")
    return state.select("key.lab_name", "key.window_start", F.col("value.count").alias("n_rows"))
