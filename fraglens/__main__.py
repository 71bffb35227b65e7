"""Run one job from the command line.

    python -m fraglens JOB BASE [--out PATH] [--show N] [--master URL] [--set NAME=VALUE ...]

JOB is a function of ``fraglens.runs`` (for example ``scouting_report`` or
``refresh_results``), BASE the folder holding the tables. With ``--out`` the
result is written there as Parquet; otherwise the first N rows are shown.
``--set`` gives a job's parameter, where commas
separate the items of a list: ``--set teams=1777,20000000 --set date=2017-01-01``.
Without ``--master`` the session is used as ``spark-submit`` configured it.
"""

from __future__ import annotations

import argparse

from fraglens import runs
from fraglens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fraglens")
    parser.add_argument("job")
    parser.add_argument("base")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    job = getattr(runs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    given = dict(item.split("=", 1) for item in args.set)
    df = job(spark, args.base, **{k: v.split(",") if "," in v else v for k, v in given.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
