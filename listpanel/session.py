"""Where jobs keep intermediate and published data.

Jobs never pick a machine-local folder: lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``, and
job outputs that need a home without an explicit path go beneath it too.
"""

from __future__ import annotations

import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that a task should hold at a time.
TASK_ROWS = 1_000_000
# Up to this many partitions (spark.shuffle.sort.bypassMergeThreshold) a shuffle
# writes rows straight to their partition's file; beyond, it gathers them in memory.
MOST_PARTITIONS = 200


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured.

    A folder named only in the session's ``spark.checkpoint.dir`` is handed to
    the SparkContext too, since reliable checkpoints write where it points.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        sc.setCheckpointDir(named)
        d = sc.getCheckpointDir() or named
    return d


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return posixpath.join(shared_dir(spark), "listpanel", name, uuid.uuid4().hex)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so later reads see the same rows.

    Used where a plan holds a non-deterministic column (row positions) that
    must not be recomputed differently, and to cut long lineages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def enough_partitions(rows: int, session_partitions: int) -> list[int]:
    """Leading arguments for ``repartition``: a number if ``rows`` need more partitions than the session's, else none.

    Small tables thus keep the session's number, which the runtime planner may reduce.
    """
    needed = min(MOST_PARTITIONS, math.ceil(rows / TASK_ROWS))
    return [needed] if needed > session_partitions else []


def partitions_for(df: DataFrame) -> list[int]:
    """``enough_partitions`` for a table in files, whose rows are counted from the files' footers."""
    return enough_partitions(df.count(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
