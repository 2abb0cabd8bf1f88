"""Merging patient-list deliveries into one current row per key.

Each delivery is reduced to its own latest row per key and written as a
partition of the target table, so merging costs as much as the delivery, however
large the table is.  Readers take the latest load of each key (then the larger
size) over all deliveries, which gives the same rows in whatever order or
batches they arrive.  Merging a delivery again replaces its partition.

Deliveries arrive as files; ``merge_delivery_stream`` merges every new file
through Structured Streaming, so restarts resume from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.session import partitions_for
from listpanel.sources.schemas import PATIENT_LIST
from listpanel.sources.sinks import read_deliveries, write_delivery
from listpanel.sources.tables import conform

KEY = ["GP_Practice_Code", "Effective_Snapshot_Date", "Age", "SEX"]
PARTITION = "Effective_Snapshot_Date"
COLUMNS = [f.name for f in PATIENT_LIST.fields]
# Delivery files merged per micro-batch; several deliveries merge in one batch
# to the same table as one by one, since the latest load per key wins.
FILES_PER_BATCH = 1000


def current_rows(deliveries: DataFrame) -> DataFrame:
    """One row per key (null age is one key value): latest ``Load_Ts``, then larger ``Size``."""
    # Compared as they are, load times keep their order whatever the session's time zone.
    best = conform(deliveries, PATIENT_LIST).groupBy(*KEY).agg(F.max(F.struct("Load_Ts", "Size")).alias("best"))
    return best.select(*KEY, "best.Size", "best.Load_Ts").select(*COLUMNS)


def merge_delivery(rows: DataFrame, target: str, delivery: str) -> None:
    """Merge one delivery into the table at ``target``."""
    write_delivery(current_rows(rows), target, delivery, [PARTITION])


def merge_delivery_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Merge every delivery file under ``source_dir`` into ``target``, then stop.

    Batches are numbered in ``checkpoint``, so a target belongs to one
    checkpoint; a batch that is replayed after a stop replaces itself.
    """
    stream = (
        spark.readStream.schema(PATIENT_LIST)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_delivery(df, target, f"batch {batch_id}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per key.  A filter on the snapshot date skips the partitions of other dates.

    Most keys are in one delivery only, so rows are dealt out by key before they
    are compared, over as many tasks as their number needs.
    """
    deliveries = read_deliveries(spark, target)
    return current_rows(deliveries.repartition(*partitions_for(deliveries), *KEY))
