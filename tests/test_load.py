import pytest

from demandkit.plans import load
from tests.oracle import duck, rows_match


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_matches_sql(spark, data_dir, scratch, scale):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    result = load.run_load(spark, t.lines(), t.products(), f"{scratch}/load-{scale}/history",
                           f"{scratch}/load-{scale}/quarantine")
    got = [tuple(r) for r in result.history.collect()]
    ok, msg = rows_match(got, duck(root).execute(load.LOAD_DAILY_HISTORY_SQL).fetchall())
    assert ok, msg
    assert sum(result.reasons.get(k, 0) for k in result.reasons if k is not None) == result.quarantine.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_matches_sql_and_is_idempotent(spark, data_dir, scratch, scale):
    from demandkit.sources import DemandTables
    from demandkit.sources.tables import read_history

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    target = f"{scratch}/merge-{scale}/history"
    first = load.run_merge(spark, t.history(), t.lines(), t.products(), target, f"{scratch}/merge-{scale}/q").history
    got = [tuple(r) for r in first.collect()]
    ok, msg = rows_match(got, duck(root).execute(load.MERGE_DAILY_HISTORY_SQL).fetchall())
    assert ok, msg
    again = load.run_merge(spark, read_history(spark, target), t.lines(), t.products(), target,
                           f"{scratch}/merge-{scale}/q").history
    ok, msg = rows_match([tuple(r) for r in again.collect()], got)
    assert ok, msg


def test_history_check_refuses_long_names(spark, scratch, tiny_history):
    from pyspark.sql import functions as F

    from demandkit.sources.tables import TableCheckError, committed_versions, replace_table

    long = tiny_history.withColumn("Product", F.lit("x" * 51))
    target = f"{scratch}/refused/history"
    with pytest.raises(TableCheckError):
        replace_table(long, target, check=load.check_history)
    assert committed_versions(spark, target) == []


def test_validation_job_quarantines_failures(spark, data_dir, scratch):
    from demandkit.sources import DemandTables
    from demandkit.sources.tables import read_table
    from demandkit.operators.lines import VALIDATE_DEMAND_LINES_SQL
    from tests.oracle import compare

    root = f"{data_dir}/odd"
    t = DemandTables(spark, root)
    result = load.run_validation(spark, t.lines(), t.products(), f"{scratch}/validate/quarantine")
    ok, msg = compare(result.history, duck(root), VALIDATE_DEMAND_LINES_SQL)
    assert ok, msg
    failed = result.history.where("Reason IS NOT NULL").count()
    assert result.quarantine.count() == failed == sum(v for k, v in result.reasons.items() if k is not None)
    assert sum(result.reasons.values()) == t.lines().count()
    assert read_table(spark, f"{scratch}/validate/quarantine", result.quarantine.schema).count() == failed


def test_create_demand_tables_twice(spark, data_dir):
    from demandkit import schemas
    from demandkit.plans.load import create_demand_tables

    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, create_demand_tables(spark, root, "demand_created").collect()))
    assert first == sorted(map(tuple, create_demand_tables(spark, root, "demand_created").collect()))
    assert len(first) == len(schemas.HISTORY.fields) + len(schemas.PREDICTIONS.fields)
    for name, schema in (("demand_history", schemas.HISTORY), ("demand_predictions", schemas.PREDICTIONS)):
        table, stored = spark.table(f"demand_created.{name}"), spark.read.parquet(f"{root}/{name}.parquet")
        assert table.schema == schema and table.exceptAll(stored).isEmpty() and table.count() == stored.count()
