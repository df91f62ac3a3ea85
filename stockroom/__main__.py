"""Run one job from the command line and write its result as parquet.

    python -m stockroom weekly_fact --root /data/retail --out /out/weekly_fact
    spark-submit stockroom/__main__.py daily_etl_run --root /data/retail --as-of 2024-06-30 --out /out/run

Keyword parameters of a job (``as_of``, ``last_train_week`` ...) are passed as
``--name value`` options; dates are ISO strings.
"""

from __future__ import annotations

import argparse
import inspect

from stockroom import jobs
from stockroom.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockroom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="parquet output folder (overwritten)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for intermediate tables, unless Spark's settings name one")
    args, extra = parser.parse_known_args(argv)
    func = getattr(jobs, args.job)
    params = inspect.signature(func).parameters
    kwargs = {}
    for flag, value in zip(extra[::2], extra[1::2]):
        name = flag.lstrip("-").replace("-", "_")
        if name not in params:
            parser.error(f"{args.job} takes no option --{flag.lstrip('-')}")
        kwargs[name] = int(value) if value.isdigit() else value
    spark = build_session(f"stockroom-{args.job}", master=args.master,
                          checkpoint_dir=args.checkpoint_dir)
    func(spark, args.root, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
