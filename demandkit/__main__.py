"""Command line: run a report or a job against a folder of demand tables.

    python -m demandkit report revenue_by_product --root /data/demand --output /out/revenue
    python -m demandkit load --root /data/demand --target /tables/demand_history \
        --quarantine /tables/demand_lines_quarantine
    python -m demandkit merge --root /data/demand --target /tables/demand_history_merged \
        --quarantine /tables/demand_lines_quarantine
    python -m demandkit forecast --root /data/demand --target /tables/demand_predictions
    python -m demandkit stream-daily --source /landing/lines --products /data/demand/products.parquet \
        --state /state/daily --checkpoint /checkpoints/daily --output /out/daily_demand
    python -m demandkit stream-upsert --source /landing/lines --products /data/demand/products.parquet \
        --history /data/demand/demand_history.parquet --target /tables/demand_history \
        --state /state/upsert --checkpoint /checkpoints/upsert
    python -m demandkit stream-audit --source /landing/lines --products /data/demand/products.parquet \
        --predictions /tables/demand_predictions --first-day 2024-09-01 --last-day 2024-12-31 \
        --state /state/audit --checkpoint /checkpoints/audit

On a cluster, submit the module file with the same arguments
(``spark-submit demandkit/__main__.py report ...``); the session takes its
master, memory and checkpoint folder from the submit configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

from demandkit.session import build_session


def _report_names() -> list[str]:
    from demandkit.plans import reports

    return sorted(n for n, f in vars(reports).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == reports.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demandkit", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one report over the stored tables")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--root", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--output", help="write the report as Parquet here instead of printing it")
    rep.add_argument("--show", type=int, default=50, help="rows to print when no output is given")

    for name, help_text in (("load", "rebuild the history from the sale lines"),
                            ("merge", "upsert the sale lines' daily roll-up into the history")):
        job = sub.add_parser(name, help=help_text)
        job.add_argument("--root", required=True)
        job.add_argument("--target", required=True, help="versioned history table folder")
        job.add_argument("--quarantine", required=True, help="versioned quarantine table folder")

    fc = sub.add_parser("forecast", help="train, evaluate and replace the predictions table")
    fc.add_argument("--root", required=True)
    fc.add_argument("--target", required=True, help="versioned predictions table folder")
    fc.add_argument("--max-depth", type=int, default=None)

    sd = sub.add_parser("stream-daily", help="streaming daily demand from delivery files")
    sd.add_argument("--source", required=True)
    sd.add_argument("--products", required=True)
    sd.add_argument("--state", required=True)
    sd.add_argument("--checkpoint", required=True)
    sd.add_argument("--output", help="write the daily result as Parquet here")

    su = sub.add_parser("stream-upsert", help="streaming upsert of delivery files into the history")
    su.add_argument("--source", required=True)
    su.add_argument("--products", required=True)
    su.add_argument("--history", required=True, help="history the stream starts from")
    su.add_argument("--target", required=True, help="versioned history table folder for the outcome")
    su.add_argument("--state", required=True)
    su.add_argument("--checkpoint", required=True)

    sa = sub.add_parser("stream-audit", help="forecast errors per product and month while deliveries arrive")
    sa.add_argument("--source", required=True)
    sa.add_argument("--products", required=True)
    sa.add_argument("--predictions", required=True, help="stored forecasts; the latest run's are audited")
    sa.add_argument("--state", required=True)
    sa.add_argument("--checkpoint", required=True)
    sa.add_argument("--first-day", required=True, type=dt.date.fromisoformat, help="first sale day to compare")
    sa.add_argument("--last-day", required=True, type=dt.date.fromisoformat, help="last sale day to compare")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()

    if args.command == "report":
        from demandkit.plans import reports

        df = getattr(reports, args.name)(spark, args.root)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    elif args.command in ("load", "merge"):
        from demandkit.plans import load
        from demandkit.sources import DemandTables

        t = DemandTables(spark, args.root)
        if args.command == "load":
            result = load.run_load(spark, t.lines(), t.products(), args.target, args.quarantine)
        else:
            result = load.run_merge(spark, t.history(), t.lines(), t.products(), args.target, args.quarantine)
        print(json.dumps({str(k): v for k, v in result.reasons.items()}))
    elif args.command == "forecast":
        from demandkit.plans import forecast
        from demandkit.sources import DemandTables

        depth = args.max_depth or forecast.DEFAULT_MAX_DEPTH
        run = forecast.run_forecast_job(DemandTables(spark, args.root).history(), args.target, max_depth=depth)
        print(json.dumps(run.metrics))
    elif args.command == "stream-daily":
        from demandkit.sources import read_products
        from demandkit.streaming import daily_demand

        out = daily_demand.run(spark, args.source, read_products(spark, args.products), args.state,
                               args.checkpoint)
        if args.output:
            out.write.mode("errorifexists").parquet(args.output)
        else:
            out.orderBy("Date", "Product").show(50, truncate=False)
    elif args.command == "stream-upsert":
        from demandkit.sources import read_history, read_products
        from demandkit.streaming import history_upsert

        base = read_history(spark, args.history)
        history_upsert.run(spark, args.source, read_products(spark, args.products), base, args.state, args.checkpoint)
        history_upsert.compact(spark, base, args.state, args.target)
    elif args.command == "stream-audit":
        from demandkit.operators.predictions import latest_run_predictions
        from demandkit.sources import read_predictions, read_products
        from demandkit.streaming import forecast_audit

        forecasts = latest_run_predictions(read_predictions(spark, args.predictions))
        forecast_audit.run(spark, args.source, read_products(spark, args.products), forecasts, args.state,
                           args.checkpoint, args.first_day, args.last_day).orderBy("Product", "Month_Year") \
            .show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
