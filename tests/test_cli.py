import json

from demandkit.__main__ import main


def test_report_prints_rows(spark, data_dir, capsys):
    assert main(["report", "record_count", "--root", f"{data_dir}/sf0.001"]) == 0
    assert "Total_Records" in capsys.readouterr().out


def test_report_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/cli/revenue"
    assert main(["report", "revenue_by_product", "--root", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_load_reports_reason_counts(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.001"
    assert main(["load", "--root", root, "--target", f"{scratch}/cli/history",
                 "--quarantine", f"{scratch}/cli/quarantine"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert sum(counts.values()) == spark.read.parquet(f"{root}/demand_lines.parquet").count()
