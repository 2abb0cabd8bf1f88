"""Starting streams whose state is small next to the rows they read."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Partitions of a stream's state at most.  Every batch commits each of them, with
# files of its own, even where nothing changed, so their number follows the state
# (an entry per practice-month) and not the rows that pass by.
STATE_PARTITIONS = 24
_PARTITIONS = "spark.sql.shuffle.partitions"
_starting = Lock()


def start_with_small_state(spark: SparkSession, stream: DataStreamWriter) -> StreamingQuery:
    """Start ``stream`` with the session's shuffle partitions, but no more than its state needs.

    A stream copies the session's settings when it starts, and a checkpoint keeps
    the number it began with, so the session has its own number back afterwards.
    """
    with _starting:
        session_partitions = spark.conf.get(_PARTITIONS)
        spark.conf.set(_PARTITIONS, min(int(session_partitions), STATE_PARTITIONS))
        try:
            return stream.start()
        finally:
            spark.conf.set(_PARTITIONS, session_partitions)
