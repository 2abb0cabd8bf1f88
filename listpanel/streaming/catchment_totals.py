"""Patients per practice and snapshot month, kept current as catchment rows stream in.

A Structured Streaming aggregation keeps, per practice and month, the sum of
sizes, the number of rows and the latest load time.  There is no watermark:
late rows, however late, update their own month, and the state holds one
entry per practice-month, which grows with practices and months, not rows.

Each micro-batch's updated totals are written to their own ``batch_id``
folder, overwriting it if the batch is replayed after a restart, and the
stream's checkpoint holds the state and the source offsets.  A restart
therefore resumes without counting any row twice.  The current table is
the newest emitted row per key.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.operators.best import best_per_key
from listpanel.sources.schemas import PRACTICE_CATCHMENT
from listpanel.streaming.state import start_with_small_state

KEY = ["GP_Practice_Code", "Effective_Snapshot_Date"]
# Files read per micro-batch: a backlog is worked through in bounded batches,
# without one batch per file.  The totals do not depend on the batch size.
FILES_PER_BATCH = 1000


def running_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy(*KEY).agg(
        F.sum("Size").alias("patients"),
        F.count(F.lit(1)).alias("rows"),
        F.max("Load_Ts").alias("last_load"),
    )


def _write_changes(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(sink_dir, f"batch_id={batch_id}"))

    return write


def run_totals_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process every catchment file under ``source_dir`` that has arrived, then stop."""
    stream = (
        spark.readStream.schema(PRACTICE_CATCHMENT)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    changes = (
        running_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_write_changes(sink_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    start_with_small_state(spark, changes).awaitTermination()


def current_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest emitted totals per practice and month."""
    # batch_id is the folder's partition value; cast it so its type never rests on inference.
    changes = spark.read.parquet(sink_dir).withColumn("batch_id", F.col("batch_id").cast("long"))
    latest = best_per_key(changes.select(*KEY, "batch_id", "patients", "rows", "last_load"), KEY, [("batch_id", True)])
    return latest.select(
        *KEY, F.col("patients").cast("long"), F.col("rows").cast("long"), F.col("last_load")
    )
