"""Command line: run a named query or job.

  python -m caratflow list
  python -m caratflow query revenue_analysis /data/shop [--show 20] [--out /shared/out]
  python -m caratflow job publish_star_schema /data/shop /shared/star

Queries print rows (or write Parquet with --out); jobs write to their
output folder.  The session comes from :func:`caratflow.session.build_session`
(pass --master for a local run).
"""
from __future__ import annotations

import argparse
import inspect

from caratflow.plans import crawl, jobs, queries
from caratflow.session import build_session

JOBS = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:3] == ["spark", "data_dir", "out_dir"]}
JOBS["run_product_crawl"] = crawl.run_product_crawl
QUERIES = {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
           if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main() -> None:
    p = argparse.ArgumentParser(prog="caratflow")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("data_dir")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out")
    j = sub.add_parser("job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("data_dir")
    j.add_argument("out_dir")
    args = p.parse_args()
    if args.cmd == "list":
        print("queries:", " ".join(sorted(QUERIES)))
        print("jobs:", " ".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    if args.cmd == "query":
        df = QUERIES[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        result = JOBS[args.name](spark, args.data_dir, args.out_dir)
        if isinstance(result, dict):
            print(result)


if __name__ == "__main__":
    main()
