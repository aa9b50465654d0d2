"""Command line: run one named summary load over a warehouse folder.

    python -m roadpulse <job> <warehouse-folder> <serving-folder>

``job`` is 'date_and_type', 'date_and_city' or 'hotspots'.  The load
cleans the warehouse's snapshot archive and upserts the summary into
``<serving-folder>/<job>``.  An unknown job name fails before a Spark
session is started.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    from roadpulse.plans.serving import JOBS

    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    job, root, serving_root = argv
    if job not in JOBS:
        print(f"unknown job {job!r}; expected one of {', '.join(JOBS)}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from roadpulse.plans.serving import run_batch_job_into

    spark = SparkSession.builder.appName(f"roadpulse-{job}").getOrCreate()
    rows = run_batch_job_into(spark, root, job, serving_root).count()
    print(f"{job}: {rows} rows in {serving_root.rstrip('/')}/{job}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
