"""Run one job from the command line.

    python -m orderstar <job> <tables_dir> [--out PATH] [--master local[8]]

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from orderstar import jobs
from orderstar.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv=None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m orderstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    df = catalogue[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
