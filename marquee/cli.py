"""Command-line jobs over delivered text files, for ``spark-submit`` or ``python -m marquee``.

Each job reads ``::``-separated files (files or folders), sets invalid lines
aside, and writes its result to an output folder that must not exist::

    python -m marquee active-users   IN... OUT [--n 50]
    python -m marquee genres         IN... OUT --request "Title (1995),Other (1990)"
    python -m marquee youngest-zips  IN... OUT [--k 105]
    python -m marquee top-raters     IN... OUT [--k 10]
    python -m marquee rating-band    IN... OUT

Files are routed to users, movies or ratings by their base name
(``users.dat``, ``movies.dat``, ``ratings.dat``); ``--as SOURCE`` reads every
given file as that source instead.  Checked lines are kept under
``OUT/loaded`` (typed rows and quarantine, partitioned by source and outcome).
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.catalog import DEFAULT_REQUEST
from marquee.session import build_session
from marquee.sources.delivered import scan_lines

COMMANDS = ("active-users", "genres", "youngest-zips", "top-raters", "rating-band")


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("paths", nargs="+", help="input files or folders, then the output folder")
    parser.add_argument("--n", type=int, default=50, help="activity threshold (active-users)")
    parser.add_argument("--k", type=int, default=None, help="rows to keep (top-raters, youngest-zips)")
    parser.add_argument("--request", default=DEFAULT_REQUEST, help="request string (genres)")
    parser.add_argument("--as", dest="source", choices=("users", "movies", "ratings"),
                        help="read every input file as this source")
    args = parser.parse_args(argv)
    if len(args.paths) < 2:
        parser.error("give at least one input and the output folder")
    return args


def run(spark, args: argparse.Namespace):
    """Run one job and return its result DataFrame (already written)."""
    inputs, out = args.paths[:-1], args.paths[-1]
    lines = scan_lines(spark, inputs)
    if args.source:
        lines = lines.withColumn("source", F.lit(args.source))
    if args.command == "active-users":
        return jobs.active_users_report(spark, lines, out, args.n)
    if args.command == "genres":
        return jobs.genres_of_titles_report(spark, lines, out, args.request)
    if args.command == "youngest-zips":
        return jobs.youngest_zipcodes_report(spark, lines, out, args.k or 105)
    if args.command == "top-raters":
        return jobs.top_raters_lines(spark, lines, out, args.k or 10)
    return jobs.rating_band_lines(spark, lines, out)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"marquee-{args.command}")
    run(spark, args)
