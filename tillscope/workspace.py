"""Where jobs put the tables they write.

Jobs that write (day tables, merges, streaming checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors and survives the loss of any one of them.  Only when the setting
is absent *and* Spark runs in local mode does a private temporary folder stand
in, since a single machine is then the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="tillscope-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tillscope/{name}/{uuid.uuid4().hex}"
