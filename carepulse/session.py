"""Session helpers: the shared work folder and reliable checkpoints.

Jobs that must cut lineage or write intermediate tables do so under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a real cluster), never in a machine-local temporary folder; without that
setting they use the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Only when none is set does it fall
    back to a ``_checkpoints`` folder in the session's warehouse directory,
    which lives on the same shared storage as the session's tables.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-specific folder name under the checkpoint folder.

    Nothing is created here; writers create the folder.  Each call gives a new
    name, so concurrent or repeated runs never share output.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/carepulse/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Later stages read the saved partitions, so a lost executor recomputes
    nothing upstream and nondeterministic columns keep their values.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
