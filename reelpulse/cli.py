"""Command-line jobs.

    python -m reelpulse.cli export-movies-by-genre --input movies.csv --output out/ [--genre Drama]
    python -m reelpulse.cli load-movies-csv --input movies.csv --output movies_table/
    python -m reelpulse.cli load-ratings-csv --input ratings.csv --output ratings_table/

The session comes from ``spark-submit`` settings; run locally it uses every core.
"""

from __future__ import annotations

import argparse
import sys

from reelpulse.plans import files
from reelpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelpulse")
    sub = parser.add_subparsers(dest="job", required=True)
    export = sub.add_parser("export-movies-by-genre")
    export.add_argument("--input", required=True)
    export.add_argument("--output", required=True)
    export.add_argument("--genre", default="Drama")
    for name in ("load-movies-csv", "load-ratings-csv"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        if args.job == "export-movies-by-genre":
            files.export_movies_by_genre(spark, args.input, args.output, args.genre)
        elif args.job == "load-movies-csv":
            files.load_movies_csv(spark, args.input, args.output)
        else:
            files.load_ratings_csv(spark, args.input, args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
