"""Typed reads and atomic replacement of the demand tables.

A table is either a plain Parquet path or a *versioned table folder*:

    <table>/v-<version>-<token>/part-*.parquet    one folder per written version
    <table>/_commits/<version>                    one small marker per committed version

A writer puts the new contents in a fresh version folder, checks them, and only
then creates the commit marker with an exclusive create. Readers resolve the
highest committed version, so they see either the old or the new contents and
never a mix, and a failed write leaves the previous version in place. Old
versions are kept; removing them is a retention decision for the table owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandkit import schemas

_COMMITS = "_commits"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _join(path: str, *parts: str) -> str:
    return "/".join([path.rstrip("/"), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return fs.exists(jpath)


def committed_versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Versions with a complete commit marker; with ``complete=False`` also those whose writer died over it.

    A marker gets its contents in one write, so an empty one belongs to a
    commit that is still under way or was broken off, and readers pass it by.
    """
    fs, jpath = _hadoop_path(spark, _join(path, _COMMITS))
    if not fs.exists(jpath):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(jpath)
                  if s.getPath().getName().isdigit() and (s.getLen() > 0 or not complete))


def current_location(spark: SparkSession, path: str) -> str:
    """Folder holding the committed contents of ``path`` (itself if unversioned)."""
    versions = committed_versions(spark, path)
    if not versions:
        return path
    fs, jpath = _hadoop_path(spark, _join(path, _COMMITS, f"{versions[-1]:020d}"))
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        folder = reader.readLine()
    finally:
        stream.close()
    return _join(path, folder.strip())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema, never an inferred one."""
    return spark.read.schema(schema).parquet(current_location(spark, path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.HISTORY)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PREDICTIONS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LINES)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRODUCTS)


class TableCheckError(ValueError):
    """Raised when contents fail a check before they are committed."""


class TableConflictError(RuntimeError):
    """Raised when a table has changed since the contents to commit were derived from it."""


def replace_table(df: DataFrame, path: str,
                  check: Callable[[DataFrame], None] | None = None,
                  sort_within_partitions: list[str] | None = None, based_on: int | None = None) -> DataFrame:
    """Replace the contents of a versioned table with ``df`` in one commit.

    ``based_on`` names the version that ``df`` was derived from (0 for none). If
    another writer has committed since, the call raises ``TableConflictError``
    and leaves that writer's rows in place.

    The new version is written to its own folder, ``check`` runs on the
    written files, and only then the commit marker appears. Write and check
    errors propagate; the previous version stays current.
    """
    spark = df.sparkSession
    version = max(committed_versions(spark, path, complete=False), default=0) + 1
    folder = f"v-{version:020d}-{uuid.uuid4().hex[:12]}"
    location = _join(path, folder)
    writer_df = df.sortWithinPartitions(*sort_within_partitions) if sort_within_partitions else df
    writer_df.write.mode("errorifexists").parquet(location)
    written = spark.read.schema(df.schema).parquet(location)
    if check is not None:
        try:
            check(written)
        except Exception:
            fs, jpath = _hadoop_path(spark, location)
            fs.delete(jpath, True)  # the folder was created by this call
            raise
    _commit_version(spark, path, version, folder, based_on)
    return written


_COMMIT_ATTEMPTS = 20


def _commit_version(spark: SparkSession, path: str, version: int, folder: str, based_on: int | None = None) -> int:
    """Create the commit marker for ``folder`` with an exclusive create.

    With ``based_on``, the commit fails unless that is still the newest version.

    If another writer committed the same version number first, the next free
    number is taken, so concurrent replacements serialise and the last commit
    wins; readers always see one whole version.
    """
    for _ in range(_COMMIT_ATTEMPTS):
        if based_on is not None and max(committed_versions(spark, path), default=0) != based_on:
            raise TableConflictError(f"{path} has changed since version {based_on}; derive the new contents again")
        fs, jmarker = _hadoop_path(spark, _join(path, _COMMITS, f"{version:020d}"))
        try:
            out = fs.create(jmarker, False)
        except Exception as error:
            if "AlreadyExists" not in str(error) and not fs.exists(jmarker):
                raise
            if based_on is not None:
                raise TableConflictError(f"another writer is committing to {path}; derive the new contents again") from error
            version = max([version, *committed_versions(spark, path, complete=False)]) + 1
            continue
        try:
            out.write(bytearray(folder.encode("utf-8")))
        finally:
            out.close()
        return version
    raise RuntimeError(f"could not commit a new version of {path} after {_COMMIT_ATTEMPTS} attempts")


class DemandTables:
    """The four demand tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("demand_history"))

    def predictions(self) -> DataFrame:
        return read_predictions(self.spark, self.path("demand_predictions"))

    def lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("demand_lines"))

    def products(self) -> DataFrame:
        return read_products(self.spark, self.path("products"))

    def register_views(self) -> None:
        """Expose the four tables to ``spark.sql`` as temporary views under their names."""
        self.history().createOrReplaceTempView("demand_history")
        self.predictions().createOrReplaceTempView("demand_predictions")
        self.lines().createOrReplaceTempView("demand_lines")
        self.products().createOrReplaceTempView("products")


# Catalog ------------------------------------------------------------------

def create_tables(spark: SparkSession, database: str) -> None:
    """Create the catalog database for the demand tables if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def publish_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Point catalog table ``name`` at the committed contents of ``path``.

    The first call creates an external Parquet table; later calls move its
    location to the newest committed version in one catalog operation, so SQL
    readers switch from the old to the new contents without seeing a mix.
    """
    location = current_location(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
