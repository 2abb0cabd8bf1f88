"""Practice-months for which both the patient list and the catchment have arrived.

Both deliveries are read as one stream, and the state holds one entry per
practice-month: the earliest load of either side.  A join of two streams would
have to keep every row of one side until the other arrives, or drop what comes
later than some limit; here a side may be late by any time at no cost.

Changed entries are written per micro-batch, and a batch that is replayed after a
restart replaces itself.  Entries only ever move to earlier loads, so the least
of all written ones is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.sources.schemas import PATIENT_LIST, PRACTICE_CATCHMENT
from listpanel.sources.sinks import read_deliveries, write_delivery
from listpanel.streaming.state import start_with_small_state

KEY = ["GP_Practice_Code", "Effective_Snapshot_Date"]
SIDES = ["list_arrived", "catchment_arrived"]
FILES_PER_BATCH = 1000


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest load of each side per practice-month."""
    return rows.groupBy(*KEY).agg(*[F.min(side).alias(side) for side in SIDES])


def run_pairs_stream(spark: SparkSession, lists_dir: str, catchments_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Take in every file that has arrived under both folders, then stop."""

    def arrivals(folder: str, schema, side: str) -> DataFrame:
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        loads = [(F.col("Load_Ts") if s == side else F.lit(None).cast("timestamp_ntz")).alias(s) for s in SIDES]
        return files.select(*KEY, *loads)

    both = arrivals(lists_dir, PATIENT_LIST, SIDES[0]).unionByName(arrivals(catchments_dir, PRACTICE_CATCHMENT, SIDES[1]))
    changes = (
        first_arrivals(both)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_delivery(batch, sink_dir, f"batch {batch_id}", []))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    start_with_small_state(spark, changes).awaitTermination()


def complete_pairs(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Practice-months with both sides, when each arrived first and when the pair was ready."""
    found = first_arrivals(read_deliveries(spark, sink_dir))
    return found.dropna(subset=SIDES).select(*KEY, *SIDES, F.greatest(*SIDES).alias("ready_at"))
