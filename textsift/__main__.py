"""Run one job from the command line.

    python -m textsift <job> <root> [--out PATH] [--show N]

<root> is the folder holding the input tables as <name>.parquet. The result is
written as Parquet to --out (overwriting it), or shown when --out is absent.
Run without arguments to list the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from textsift.plans import campaign_jobs, filter_jobs, history_jobs, io_jobs, mail_jobs, model_jobs, search_jobs
from textsift.streaming import stream_jobs

MODULES = (mail_jobs, campaign_jobs, history_jobs, filter_jobs, io_jobs, model_jobs, search_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job function of (spark, root), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m textsift", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(known))
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is absent")
    args = parser.parse_args(argv)
    if not args.job or not args.root:
        print("\n".join(sorted(known)))
        return 0
    from textsift.session import build_session

    spark = build_session(f"textsift-{args.job}")
    result = known[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
