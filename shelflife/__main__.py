"""The command line: build the panel, run the exit study, and look at or export any stored table."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from shelflife.models.search import Budget
from shelflife.plans.panel_build import DATA_PATH_ENV_VAR, build_panel
from shelflife.plans.study import run_study
from shelflife.session import build_session
from shelflife.sources.csv_files import publish_csv
from shelflife.sources.store import Table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelflife", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    panel_parser = subparsers.add_parser(
        "panel", help="turn the three CSV exports into the five stage tables"
    )
    study_parser = subparsers.add_parser(
        "study", help="tune, fit and explain the exit models on the stored panel"
    )
    for field in fields(Budget):
        option = "--" + field.name.replace("_", "-")
        study_parser.add_argument(
            option, type=int, default=field.default, help="default: %(default)s"
        )
    for subparser in (panel_parser, study_parser):
        subparser.add_argument(
            "folder", nargs="?", help=f"the data folder; default: ${DATA_PATH_ENV_VAR}"
        )

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a stored table"
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--rows", type=int, default=20)
    export_parser = subparsers.add_parser(
        "export", help="write a stored table as CSV and print the folder of the files"
    )
    export_parser.add_argument("table")
    export_parser.add_argument("target")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master URL and all cluster settings come from the Spark configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelflife").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "panel":
        build_panel(spark, args.folder).show(truncate=False)
    elif args.command == "study":
        budget = Budget(
            **{field.name: getattr(args, field.name) for field in fields(Budget)}
        )
        run_study(spark, args.folder, budget).show(truncate=False)
    elif args.command == "show":
        Table(spark, args.table).read().show(args.rows, truncate=False)
    else:
        print(publish_csv(Table(spark, args.table).read(), args.target))


if __name__ == "__main__":
    main()
