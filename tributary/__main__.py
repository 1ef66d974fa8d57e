"""Run one named query and store its result.

    python -m tributary QUERY BASE_DIR OUTPUT [--format parquet|json|csv] [--master local[8]]

``BASE_DIR`` holds the input tables as ``<table>.parquet``; the query is looked
up by name in the plan modules.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["cards", "ticks", "employees", "text", "files", "staff", "ledger", "limits", "offers", "audit", "custom"]


def find_query(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"tributary.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, such as stock_window_average")
    parser.add_argument("base_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("output", help="where to write the result (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from tributary.session import build_session
    spark = build_session(f"tributary-{args.query}", master=args.master)
    df = find_query(args.query)(spark, args.base_dir)
    df.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
