"""Run one job from the command line.

    python -m hearth list
    python -m hearth run withdrawal_history /data/weekly --show 20
    python -m hearth run solds_summary /data/weekly --out /reports/solds_summary
    python -m hearth init /warehouse /data/weekly
    python -m hearth load /warehouse /incoming/*.csv --load-day 2025-07-05
    python -m hearth run withdrawal_state_stats /warehouse --week 2025-07-04 --market TX

``run`` reads the stored tables of a data folder or a warehouse, runs the job and
shows rows or writes them as a headed CSV folder.  Each parameter of a job is an
option; ``list`` names them.  ``init`` creates a warehouse (date-partitioned tables)
from the stored tables of a data folder, or with empty tables; ``load`` applies
delivered CSV files to it, ``mapping`` and ``names`` replace its ZIP mapping and the
display names, and ``delete-week`` removes one date of a table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hearth.plans import loads
from hearth.plans.catalog import JOBS
from hearth.schemas import SCHEMAS
from hearth.session import build_session
from hearth.sources.sinks import write_csv
from hearth.sources.tables import Tables
from hearth.sources.warehouse import Warehouse


def job_options(name: str) -> argparse.ArgumentParser:
    """A parser for the parameters that the job takes besides session and folder."""
    parser = argparse.ArgumentParser(prog=f"python -m hearth run {name}", allow_abbrev=False)
    for key, parameter in list(inspect.signature(JOBS[name]).parameters.items())[2:]:
        kind = ({"action": argparse.BooleanOptionalAction} if isinstance(parameter.default, bool)
                else {"type": int if isinstance(parameter.default, int) else str})
        parser.add_argument(f"--{key.replace('_', '-')}", default=parameter.default, **kind)
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hearth")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job", allow_abbrev=False)
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the stored tables, or a warehouse")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as a headed CSV folder here")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the cluster")
    init = sub.add_parser("init", help="create a warehouse from a data folder")
    init.add_argument("warehouse")
    init.add_argument("data_dir", nargs="?", help="copy these tables; without it they stay empty")
    init.add_argument("--master")
    load = sub.add_parser("load", help="load delivered CSV files into a warehouse")
    load.add_argument("warehouse")
    load.add_argument("paths", nargs="+")
    load.add_argument("--load-day", help="stamp for load_date (default today)")
    load.add_argument("--master")
    for command, text in (("mapping", "replace the ZIP mapping with a CSV file"),
                          ("names", "set display names from a CSV file")):
        one = sub.add_parser(command, help=text)
        one.add_argument("warehouse")
        one.add_argument("path")
        one.add_argument("--master")
    delete = sub.add_parser("delete-week", help="delete one date of a table")
    delete.add_argument("warehouse")
    delete.add_argument("table")
    delete.add_argument("day")
    delete.add_argument("--master")
    args, rest = parser.parse_known_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(" ".join([name, *(a.option_strings[0] for a in job_options(name)._actions[1:])]))
        return 0
    if args.command != "run" and rest:
        parser.error(f"unknown arguments: {' '.join(rest)}")
    if args.command == "init":
        spark = build_session(master=args.master, app_name="hearth-init")
        if args.data_dir:
            wh, src = Warehouse(spark, args.warehouse), Tables(spark, args.data_dir)
            for name in SCHEMAS:
                wh.create(name, src[name])
        else:
            loads.create_empty_tables(spark, args.warehouse)
        print(f"warehouse created at {args.warehouse}")
        return 0
    if args.command == "load":
        spark = build_session(master=args.master, app_name="hearth-load")
        loads.load_files(spark, args.warehouse, args.paths, args.load_day).show(truncate=False)
        return 0
    if args.command in ("mapping", "names"):
        spark = build_session(master=args.master, app_name=f"hearth-{args.command}")
        change = loads.import_mapping_file if args.command == "mapping" else loads.assign_names_file
        print(f"{change(spark, args.warehouse, args.path).count()} mapping rows stored")
        return 0
    if args.command == "delete-week":
        spark = build_session(master=args.master, app_name="hearth-delete-week")
        loads.delete_snapshot_week(spark, args.warehouse, args.table, args.day,
                                   warehouse=args.warehouse).show(truncate=False)
        return 0
    options = vars(job_options(args.job).parse_args(rest))
    spark = build_session(master=args.master, app_name=f"hearth-{args.job}")
    df = JOBS[args.job](spark, args.data_dir, **options)
    if args.out:
        print(f"{write_csv(df, args.out)} rows written to {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
