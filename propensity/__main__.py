"""Command line: ``python -m propensity <job> ...`` (or through spark-submit).

Jobs:

* ``train RECORDS OUT`` - train and tune on labelled records.
* ``score MODEL_DIR REQUESTS OUT`` - score requests with a trained model folder.
* ``run RECORDS REQUESTS OUT`` - train, then score.
* ``rank MODEL_DIR REQUESTS OUT`` - rank customers by how likely they are to respond.
* ``retrain RECORDS REQUESTS OUTCOMES OUT`` - retrain with observed outcomes, keep the better model.
* ``load-csv INPUT OUT`` - load delivered CSV lines.
* ``run-csv INPUT OUT`` - train on labelled CSV deliveries, score the customers in the others.
* ``export-positional MODEL_DIR REQUESTS TARGET`` - one positional prediction file.

INPUT is a Parquet table of lines or, with ``--files``, CSV files.

The Spark session comes from the environment (spark-submit settings or
defaults); the jobs set nothing cluster-specific.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="propensity")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("train")
    p.add_argument("records")
    p.add_argument("out")
    p = sub.add_parser("score")
    p.add_argument("model_dir")
    p.add_argument("requests")
    p.add_argument("out")
    p.add_argument("--cr", action="store_true", help="end lines in a carriage return")
    p = sub.add_parser("run")
    p.add_argument("records")
    p.add_argument("requests")
    p.add_argument("out")
    p = sub.add_parser("rank")
    p.add_argument("model_dir")
    p.add_argument("requests")
    p.add_argument("out")
    p = sub.add_parser("retrain")
    p.add_argument("records")
    p.add_argument("requests")
    p.add_argument("outcomes")
    p.add_argument("out")
    for job in ("load-csv", "run-csv"):
        p = sub.add_parser(job)
        p.add_argument("lines")
        p.add_argument("out")
        p.add_argument("--files", action="store_true", help="the input is CSV files, not a table of their lines")
    p = sub.add_parser("export-positional")
    p.add_argument("model_dir")
    p.add_argument("requests")
    p.add_argument("target")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from propensity.plans import runs

    spark = SparkSession.builder.appName(f"propensity-{args.job}").getOrCreate()
    if args.job == "train":
        runs.train_response_model_job(spark, args.records, args.out).show(truncate=False)
    elif args.job == "score":
        runs.score_customers_job(spark, args.model_dir, args.requests, args.out,
                                 line_sep="\r" if args.cr else "\n")
    elif args.job == "run":
        _, metrics = runs.train_and_score_job(spark, args.records, args.requests, args.out)
        metrics.show(truncate=False)
    elif args.job == "load-csv":
        runs.load_csv_drops_job(spark, args.lines, args.out, files=args.files)
    elif args.job == "run-csv":
        runs.train_and_score_csv_job(spark, args.lines, args.out, files=args.files)
    elif args.job == "rank":
        runs.rank_customers_job(spark, args.model_dir, args.requests, args.out)
    elif args.job == "retrain":
        runs.retrain_with_outcomes_job(spark, args.records, args.requests, args.outcomes, args.out).show(truncate=False)
    elif args.job == "export-positional":
        runs.export_positional_job(spark, args.model_dir, args.requests, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
