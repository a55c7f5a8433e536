"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics for choosing broadcast joins.
"""

import re
import tempfile
import threading
from collections.abc import Mapping
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_concurrently
from tillstar.sources import files

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='tillstar-')}")
        return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


class ScratchDir:
    """A uniquely named temporary directory under the checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
        self._file_system, self._own_folder = files.resolve_hadoop_path(
            spark, self.path
        )
        self._file_system.mkdirs(self._own_folder)
        self._file_system.deleteOnExit(self._own_folder)

    def keep(self, rows: DataFrame, **write_options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet in this directory and read the result back."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.options(**write_options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(files.escape_glob(path))

    def keep_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize several tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.keep(tables[name]), tables
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that is deleted when the application exits."""
    return ScratchDir(rows.sparkSession, prefix).keep(rows)
