"""Command-line entry point for the scheduled jobs.

    python -m blendwise daily --tables <dir> --work <dir> [--run-date 2026-11-29]
        [--publish-time <epoch s>] [--ttl <s>] [--product <name> [--existing]] [--catalogs <dir>]
    python -m blendwise backfill --tables <dir> --work <dir> --dump 2026-11-28=<path>
        [--dump 2026-11-29=<path> ...] [--ttl <s>] [--product <name>] [--catalogs <dir>]
    python -m blendwise correct --tables <dir> --work <dir> --product <name> [--product <name> ...]
        [--run-date 2026-11-29] [--publish-time <epoch s>] [--ttl <s>] [--catalogs <dir>]
    python -m blendwise ingest --tables <dir> --scores <dir>
    python -m blendwise validate --tables <dir>

``daily`` validates the configuration, blends every valid product, writes the
dated snapshots under ``<work>/snapshots`` and commits a new serving version
under ``<work>/serving``; rerunning it with the same arguments after a failure
finishes the same run.  ``--product`` does this for one product, and with
``--existing`` publishes its snapshot of that date as written.  ``--catalogs``
reads the seed catalogs from text files (``song.txt``, ``album.txt``,
``singer.txt``) instead of the table.  ``backfill`` makes up for missed days, one
run per score dump in date order.  ``correct`` publishes some products' lists of a
date again, side by side, as if the faulty run had never touched them.  ``ingest``
stores the score dump by model; ``daily`` and ``correct`` with ``--scores`` then read
only the folders that their products need.  ``validate`` prints every rejected
configuration item.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import time

from blendwise.session import build_session


def dated_path(text: str) -> tuple[dt.date, str]:
    """``2026-11-28=<path>`` as date and path."""
    day, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected <date>=<path>")
    return dt.date.fromisoformat(day), path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blendwise")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="validate, blend, snapshot and publish")
    missed = sub.add_parser("backfill", help="catch up missed daily runs in date order")
    missed.add_argument("--dump", required=True, action="append", type=dated_path, metavar="DATE=PATH")
    correct = sub.add_parser("correct", help="publish products again from corrected data")
    correct.add_argument("--product", required=True, action="append")
    for job in (daily, missed, correct):
        job.add_argument("--tables", required=True)
        job.add_argument("--work", required=True)
        job.add_argument("--ttl", type=int, default=None)
        job.add_argument("--catalogs", help="folder of text catalogs, one file per entity class")
    for job in (daily, missed):
        job.add_argument("--product", help="this product only")
    for job in (daily, correct):
        job.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
        job.add_argument("--publish-time", type=int, default=None)
        job.add_argument("--scores", help="folder of an ingested score dump")
    ingest = sub.add_parser("ingest", help="store the score dump by model")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--scores", required=True)
    daily.add_argument("--existing", action="store_true", help="publish the product's written snapshot")
    validate = sub.add_parser("validate", help="list rejected configuration items")
    validate.add_argument("--tables", required=True)
    args = parser.parse_args(argv)
    if args.command == "daily" and args.existing and not args.product:
        parser.error("--existing needs --product")

    spark = build_session()
    from blendwise.operators.config_checks import rejections
    from blendwise.plans import blending, publishing
    from blendwise.sources.catalog import read_catalog_folder
    from blendwise.sources.tables import Tables

    if args.command == "validate":
        for row in rejections(Tables(spark, args.tables)).collect():
            print(f"{row['item_type']}\t{row['item_id']}\t{row['reason']}")
        return 0
    if args.command == "ingest":
        blending.write_ingested(Tables(spark, args.tables), args.scores)
        return 0
    ttl = args.ttl if args.ttl is not None else publishing.TTL_SECONDS
    folders = publishing.WorkFolders(args.work.rstrip("/"))
    instead = {"catalog_lines": read_catalog_folder(spark, args.catalogs)} if args.catalogs else {}
    if getattr(args, "scores", None):
        instead["score_entries"] = blending.read_ingested(spark, args.scores)
    if args.command == "backfill":
        publishing.backfill(spark, args.tables, folders, dict(args.dump), ttl, args.product, instead)
        print(f"published {len(dict(args.dump))} run dates under {folders.serving}")
        return 0
    publish_time = args.publish_time if args.publish_time is not None else int(time.time())
    if args.command == "correct":
        publishing.correct_products(spark, args.tables, folders, args.product, args.run_date, publish_time, ttl, instead)
    elif args.existing:
        publishing.publish_written_snapshot(spark, args.tables, folders, args.product, args.run_date, publish_time, ttl)
    elif args.product:
        publishing.refresh_product(spark, args.tables, folders, args.product, args.run_date, publish_time, ttl, instead)
    else:
        publishing.run_daily(spark, args.tables, folders, args.run_date, publish_time, ttl, instead=instead)
    print(f"published as of {publish_time} under {folders.serving}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
