"""Run one job from the command line, e.g. under spark-submit.

    python -m tessera region_totals /data/in               # print the result
    python -m tessera clinical_load /data/in --output /data/out/counts

The job name is any function of ``tessera.jobs`` (sales, clinical, assistant
and streams); ``source_dir`` holds the input tables.  With ``--output`` the
result is written as Parquet (replacing that folder); otherwise up to
``--rows`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tessera.jobs import assistant, clinical, sales, streams


def available_jobs() -> dict:
    jobs = {}
    for module in (sales, clinical, assistant, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
