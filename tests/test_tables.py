import pytest
from pyspark.sql import functions as F

from demandkit import schemas
from demandkit.sources.tables import (
    TableCheckError,
    TableConflictError,
    committed_versions,
    read_history,
    replace_table,
)


def test_replace_keeps_old_contents_until_commit(spark, scratch, tiny_history):
    target = f"{scratch}/tables/history_replace"
    replace_table(tiny_history, target)
    assert read_history(spark, target).count() == 7
    replace_table(tiny_history.limit(2), target)
    assert read_history(spark, target).count() == 2

    def refuse(df):
        raise TableCheckError("refused")

    with pytest.raises(TableCheckError):
        replace_table(tiny_history, target, check=refuse)
    assert read_history(spark, target).count() == 2
    assert committed_versions(spark, target) == [1, 2]


def test_write_errors_propagate(spark, scratch, tiny_history):
    target = f"{scratch}/tables/history_bad"
    with pytest.raises(Exception):
        replace_table(tiny_history.select((F.col("Units_Sold") / F.lit(0)).alias("x")), target)
    assert committed_versions(spark, target) == []


def test_history_read_uses_declared_schema(spark, data_dir):
    df = read_history(spark, f"{data_dir}/sf0.001/demand_history.parquet")
    assert df.schema == schemas.HISTORY


def test_published_table_follows_commits(spark, scratch, tiny_history):
    from demandkit.sources.tables import create_tables, publish_table

    target = f"{scratch}/tables/published_history"
    create_tables(spark, "demand_test")
    replace_table(tiny_history, target)
    publish_table(spark, "demand_test.demand_history", target, schemas.HISTORY)
    assert spark.sql("SELECT count(*) AS n FROM demand_test.demand_history").first().n == 7
    replace_table(tiny_history.where("Product = 'A'"), target)
    publish_table(spark, "demand_test.demand_history", target, schemas.HISTORY)
    assert spark.sql("SELECT count(*) AS n FROM demand_test.demand_history").first().n == 3
    assert spark.table("demand_test.demand_history").schema == schemas.HISTORY


def test_racing_commit_takes_the_next_version(spark, scratch, tiny_history):
    from demandkit.sources.tables import _commit_version, current_location

    target = f"{scratch}/tables/racing"
    replace_table(tiny_history, target)
    # A competing writer already took version 2: this commit lands as version 3.
    replace_table(tiny_history.limit(1), target)
    assert _commit_version(spark, target, 2, "v-racing") == 3
    assert committed_versions(spark, target) == [1, 2, 3]
    assert current_location(spark, target).endswith("/v-racing")


def test_unfinished_commit_is_passed_by(spark, scratch, tiny_history):
    """A writer that dies over its marker leaves an empty one; readers and later writers carry on."""
    target = f"{scratch}/tables/unfinished"
    replace_table(tiny_history, target)
    open(f"{target}/_commits/{2:020d}", "w").close()
    assert read_history(spark, target).count() == 7
    assert committed_versions(spark, target) == [1]
    replace_table(tiny_history.limit(2), target)
    assert read_history(spark, target).count() == 2
    assert committed_versions(spark, target) == [1, 3]


def test_merge_of_an_outdated_version_is_refused(spark, scratch, tiny_history):
    target = f"{scratch}/tables/outdated"
    replace_table(tiny_history.limit(3), target)
    # Two writers start from version 1; the second to finish must not undo the first.
    replace_table(tiny_history, target, based_on=1)
    with pytest.raises(TableConflictError):
        replace_table(tiny_history.limit(1), target, based_on=1)
    assert read_history(spark, target).count() == 7
