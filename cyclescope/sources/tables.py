"""Reading the raw input tables and locating shared storage.

Every input is a Parquet table named after its dataset inside one folder. The
folder is always an argument; the library knows no fixed location.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the study and the dimension tables they reference.
INPUT_TABLES = (
    "economies",
    "series_catalog",
    "observations",
    "index_quotes",
    "yield_curves",
    "housing_sheets",
    "html_pages",
    "outlook_wide",
    "recession_flags",
    "roster",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for reliable checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local-mode
    session without that setting gets a fresh temporary folder; a cluster must
    name a shared folder, because executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="cyclescope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    token = uuid.uuid4().hex[:12]
    return f"{base.rstrip('/')}/{name}-{os.getpid()}-{token}"


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their keyed tables when no target is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
