"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from earshot.session import is_local_mode
from earshot.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="earshot-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"earshot-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage for reuse by multiple downstream steps."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    Like a checkpoint, the copy survives executor loss. It is also compressed, supports column pruning,
    and has size statistics that Spark uses to choose join strategies.
    """
    location = new_scratch_path(df.sparkSession)
    df.write.parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location)
