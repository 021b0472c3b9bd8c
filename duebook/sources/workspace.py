"""The shared directory for checkpoints and for outputs with no explicit path."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    The directory must be accessible to all executors. It may be left unset only in local mode,
    where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        if urlparse(configured_dir).path not in (sc.getCheckpointDir() or ""):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/duebook-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
