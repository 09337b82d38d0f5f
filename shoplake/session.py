"""Where jobs put the tables and state they write.

Jobs that write take an explicit target path.  When the caller gives none, they write
below the shared folder the session names in ``spark.checkpoint.dir`` (the same folder
used to cut lineage), each run in a fresh sub-folder so nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and job output"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/shoplake/{label}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of one Parquet table below a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"
