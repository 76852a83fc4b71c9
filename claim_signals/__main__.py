"""Run one job from the command line.

    spark-submit --py-files claim_signals.zip -m claim_signals JOB DATA_DIR [--out PATH] [--format parquet|csv]

Without ``--out`` the first rows are printed. Job names are the functions of
:mod:`claim_signals.jobs`.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from claim_signals import jobs


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="claim_signals", description="Run one claims screening job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"claim_signals {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
