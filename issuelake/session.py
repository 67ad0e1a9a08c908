"""Session settings the jobs rely on, and where they keep work files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Make the session render and bucket times in UTC.

    Export times carry their own offsets, so parsing does not depend on the
    session zone, but months, weeks and days derived from an instant do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must store tables when the caller gives no location put them
    under this folder, which every executor can reach, and ``checkpoint()``
    cuts lineage into it. A session running in local mode without the
    setting gets a temporary folder on its one machine; a cluster session
    without it is an error, since a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared checkpoint folder for the cluster "
                "or pass an explicit warehouse path"
            )
        configured = tempfile.mkdtemp(prefix="issuelake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/issuelake/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts the plan, so later steps don't repeat the work, a lost executor
    costs only the step at hand, and Spark knows the table's size when it
    chooses a join.
    """
    folder = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
