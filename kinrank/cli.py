"""Run the four text-file jobs from the command line.

    spark-submit --py-files kinrank.zip kinrank/cli.py mutual-friends <adjacency> <out> [--pair A,B ...]
    python -m kinrank.cli top-pairs <adjacency> <out>
    python -m kinrank.cli top-rated <reviews> <businesses> <out>
    python -m kinrank.cli area-ratings <reviews> <out> <businesses> [--area "Palo Alto"]

Inputs are raw text files or folders of them (adjacency lines
``user<TAB>friend,friend``, reviews ``review::user::business::stars``,
businesses ``business::address::categories``). Results are written as
tab-separated text: ``<out>/pairs`` (mutual friends), ``<out>/pairs`` and
``<out>/pairs/top10`` (top pairs), ``<out>/average``, ``<out>/sort`` and
``<out>/join`` (top rated), ``<out>/ratings`` (area ratings); unreadable lines
go to ``<out>/quarantine``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kinrank.plans import text_jobs
from kinrank.sources.tables import PAIR_REQUESTS
from kinrank.sources.text_lines import read_line_files


# The pairs whose mutual friends are reported when none are given.
DEFAULT_PAIRS = [(0, 4), (20, 22939), (1, 29826), (6222, 19272), (28041, 28056)]


def _pair(text: str) -> tuple[int, int]:
    a, b = text.split(",")
    return int(a), int(b)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kinrank", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    mf = sub.add_parser("mutual-friends", help="mutual friends of requested pairs")
    mf.add_argument("adjacency")
    mf.add_argument("out")
    mf.add_argument("--pair", action="append", type=_pair, help="a requested pair as A,B (repeatable)")
    tp = sub.add_parser("top-pairs", help="the ten pairs of friends sharing the most friends")
    tp.add_argument("adjacency")
    tp.add_argument("out")
    tp.add_argument("--k", type=int, default=10)
    tr = sub.add_parser("top-rated", help="the ten best-rated businesses with details")
    tr.add_argument("reviews")
    tr.add_argument("businesses")
    tr.add_argument("out")
    tr.add_argument("--k", type=int, default=10)
    ar = sub.add_parser("area-ratings", help="each user's average rating of businesses in an area")
    ar.add_argument("reviews")
    ar.add_argument("out")
    ar.add_argument("businesses")
    ar.add_argument("--area", default="Palo Alto")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"kinrank-{args.job}").getOrCreate()
    if args.job == "mutual-friends":
        pairs = args.pair or DEFAULT_PAIRS
        requests = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], PAIR_REQUESTS)
        text_jobs.run_mutual_friends_from_lines(read_line_files(spark, args.adjacency), requests, args.out)
    elif args.job == "top-pairs":
        text_jobs.run_top_pairs_from_lines(read_line_files(spark, args.adjacency), args.out, args.k)
    elif args.job == "top-rated":
        text_jobs.run_top_rated_from_lines(
            read_line_files(spark, args.reviews), read_line_files(spark, args.businesses), args.out, args.k)
    else:
        text_jobs.run_user_ratings_in_area_from_lines(
            read_line_files(spark, args.reviews), read_line_files(spark, args.businesses), args.out, args.area)


if __name__ == "__main__":
    main(sys.argv[1:])
