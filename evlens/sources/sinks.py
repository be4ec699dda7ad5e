"""Where results are written, and how.

Output tables live under one shared root so that every executor, and a job
restarted on another machine, sees the same files. The root is, in order:
the session setting `evlens.output.dir`, else an `evlens` folder inside the
folder named by `spark.checkpoint.dir`. There is no machine-local fallback:
a job without a shared folder stops with an explanation.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_SETTING = "evlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registering it if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "No shared folder for intermediate tables: set spark.checkpoint.dir "
        f"(or {OUTPUT_DIR_SETTING}) to a folder every executor can reach."
    )


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/evlens"


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    path = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = os.path.basename(path.rstrip("/")) or "data"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of output table `name` for the input folder `data_dir`."""
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{name}"


def work_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh folder for an intermediate table of one run.

    Intermediate tables cut lineage inside a job. Each run gets its own
    folder, so a DataFrame read from an earlier run's table stays valid.
    """
    return table_location(spark, data_dir, f"work/{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and return the table read back.

    Reading the written files back cuts the lineage: later steps start from the
    stored table instead of recomputing the plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_work(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this run wrote and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_version(path: str) -> str:
    """A fresh folder inside `path`; later ones have greater names."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the new current version of the output table at `path` and return that version.

    A rerun replaces the output instead of appending to it, yet results of
    earlier runs stay readable: each version has a folder of its own, and a row
    naming it is added to the `versions` table beside it only once it is
    complete. A run that stops half-way leaves the old version current. Old
    versions are left to the retention rules of the storage.
    """
    folder = new_version(path)
    table = write_table(df, folder)
    named = df.sparkSession.createDataFrame([(folder.rsplit("/", 1)[1],)], "version string")
    named.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return table


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the output table at `path`."""
    version = spark.read.parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/{version}")
