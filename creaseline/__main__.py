"""Command-line interface; see ``python -m creaseline --help``."""

import argparse
import sys
from collections.abc import Sequence

from creaseline.catalog import JOBS, STEPS
from creaseline.plans.data_tests import run_data_tests
from creaseline.plans.warehouse import Warehouse, describe_models
from creaseline.session import create_session
from creaseline.sources.readers import CatalogTable


def _run_build(options: argparse.Namespace) -> int:
    source = CatalogTable(options.source) if options.table else options.source
    models = Warehouse(create_session(), options.target).build(
        source, options.full_refresh, options.database
    )
    describe_models(models).show(truncate=False)
    return 0


def _run_compaction(options: argparse.Namespace) -> int:
    for path in Warehouse(create_session(), options.target).compact(
        options.megabytes * 1024 * 1024
    ):
        print(path)
    return 0


def _run_tests(options: argparse.Namespace) -> int:
    report = run_data_tests(Warehouse(create_session(), options.target).open())
    report.results.orderBy("model", "test_name").show(truncate=False)
    return 0 if report.passed else 1


def _list_queries(_: argparse.Namespace) -> int:
    print("\n".join(f"{name:28}{job.__doc__}" for name, job in (JOBS | STEPS).items()))
    return 0


def _run_query(options: argparse.Namespace) -> int:
    result = (JOBS | STEPS)[options.job](create_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creaseline", description="A ball-by-ball cricket warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser(
        "build", help="build the models, for the first time or again"
    )
    build_parser.add_argument(
        "source", help="a Parquet path with the cumulative deliveries"
    )
    build_parser.add_argument("target", help="the warehouse's folder")
    build_parser.add_argument(
        "--table",
        action="store_true",
        help="the source is the name of a table, not a path",
    )
    build_parser.add_argument(
        "--full-refresh", action="store_true", help="replace the incremental models too"
    )
    build_parser.add_argument(
        "--database",
        help="a catalog database in which this and all later runs show the models",
    )
    build_parser.set_defaults(command=_run_build)

    compact_parser = subparsers.add_parser(
        "compact",
        help="merge the fact's small files, and list the paths no longer used",
    )
    compact_parser.add_argument("target", help="the warehouse's folder")
    compact_parser.add_argument(
        "--megabytes", type=int, default=128, help="the file size to aim for"
    )
    compact_parser.set_defaults(command=_run_compaction)

    test_parser = subparsers.add_parser(
        "test", help="check the stored models' keys, and exit with 1 if a test fails"
    )
    test_parser.add_argument("target", help="the warehouse's folder")
    test_parser.set_defaults(command=_run_tests)

    subparsers.add_parser(
        "jobs", help="list the jobs and what each returns"
    ).set_defaults(command=_list_queries)

    run_parser = subparsers.add_parser("run", help="run one job over a data folder")
    run_parser.add_argument(
        "job",
        choices=list(JOBS | STEPS),
        metavar="job",
        help="a name that 'jobs' lists",
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


if __name__ == "__main__":
    sys.exit(main())
