"""Run one job from the command line.

    python -m jobscope salary_by_category /data/postings --show 20
    python -m jobscope process_postings /data/postings
    python -m jobscope top_skills /data/postings --output /data/reports/top_skills

The job is any public function of jobscope.plans.jobs taking (spark, data_dir).
The result is shown, or written as Parquet to a new --output folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from jobscope.plans import jobs


def job_names() -> list[str]:
    """Public functions of jobscope.plans.jobs that take (spark, data_dir) and return a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m jobscope", description="Run a job-postings job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding job_postings.parquet, posting_feed.parquet, skill_vocabulary.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"jobscope {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
