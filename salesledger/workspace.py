"""Where jobs put the tables they write and the data they checkpoint.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
so any executor can read it back and a lost executor never loses a cut lineage.  Only a
local session without that setting (a laptop, a test) falls back to a fresh temporary
folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered as its checkpoint directory."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="salesledger-")
        sc.setCheckpointDir(_LOCAL_FOLDERS[app] + "/checkpoints")
    return _LOCAL_FOLDERS[app]


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one job's tables and stream checkpoints."""
    return f"{shared_folder(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy.

    Used where one result feeds two branches that must see the very same rows, and to
    keep long incremental plans short.  The copy survives the loss of any executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
