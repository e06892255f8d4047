"""Session-level helpers shared by every job.

Jobs never invent storage locations of their own: anything they persist
(quarantined lines, written tables, stream checkpoints) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parameter tables (fractions, expected shares, cut points, weight matrices)
# are broadcast only when a count proves them at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a scratch folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their "
                "tables and stream checkpoints under it"
            )
        folder = tempfile.mkdtemp(prefix="cairn-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_folder(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, a new folder, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    For small intermediate results that are used twice (for example a
    table of cells whose totals are needed before its statistic): the input
    is scanned once, and a lost executor never recomputes the lineage.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small.

    Above the bound the plain DataFrame is returned and the join falls back
    to a shuffle (or to adaptive execution's own runtime-checked choice).
    Meant for parameter tables whose count is cheap (a Parquet footer or a
    small literal table), not for input-sized intermediate results.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def guard(value, bad, message: str):
    """``value``, but fail the job with ``message`` on rows where ``bad`` holds.

    Checks are folded into an output column on purpose: a check column that
    nothing reads would be pruned by the optimizer and never run.
    """
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)
