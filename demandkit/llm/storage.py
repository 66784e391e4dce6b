"""Intermediate tables and folders on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.session import checkpoint_dir

#: Tables with more rows are never collected in the driver for a join.
BROADCAST_ROWS = 1_000_000

_SALT = "__salt"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder under the shared checkpoint folder, deleted when the session's JVM exits."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)  # the folder was created by this call
    return path


def file_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path inside; for use in tasks."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = f"file://{path[5:]}"
    return pafs.FileSystem.from_uri(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: a lost executor repeats no earlier work."""
    path = f"{new_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(table: DataFrame, copies: int = 1) -> DataFrame:
    """Have joins shuffle ``table`` when it has many rows, each taken ``copies`` times.

    Left alone, Spark sends a table to all executors by way of the driver if its
    files are small. Compressed ids take many times that space in memory. The
    table's rows are counted, so it should be a stored one.
    """
    return table.hint("merge") if table.count() * copies > BROADCAST_ROWS else table


def salted_join(many: DataFrame, one: DataFrame, key: str, spread: Column | str, how: str = "inner",
                salts: int = 16) -> DataFrame:
    """Equi-join on ``key`` where a few keys may hold a large share of the rows of ``many``.

    ``one`` is a stored table with one row per key. It is repeated once per salt, and the
    rows of a hot key in ``many`` are spread over ``salts`` tasks by the hash of ``spread``.
    """
    left = many.withColumn(_SALT, F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    right = bounded(one, salts).withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [key, _SALT], how).drop(_SALT)
