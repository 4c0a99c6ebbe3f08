"""The command line: run the stages, one job on curated chunks, or one ready-made query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis.maps import MapValue
from kerbline.models.design import EARNINGS_DESIGN
from kerbline.models.linear import LASSO, Penalty
from kerbline.operators.outliers import DEFAULT_RANK_ERROR
from kerbline.plans.analyse import analyse
from kerbline.plans.modelling import (
    COMPARED_PENALTIES,
    ModelSettings,
    compare_models_from_chunks,
)
from kerbline.plans.stages import STAGES, run_stages
from kerbline.queries import (
    cleaning,
    conditions,
    earnings,
    features,
    files,
    jobs,
    maps,
    models,
    outliers,
    samples,
    streams,
)
from kerbline.session import session_builder
from kerbline.sources.curated import CuratedChunks, CuratedTableNotReady
from kerbline.sources.folder import DataFolder
from kerbline.sources.reports import read_report_metrics
from kerbline.sources.results import ResultFolder
from kerbline.study import DEFAULT_STUDY, Month, Period, Study

_AMOUNT_COLUMNS = ("earnings", "earnings_per_hour")

_QUERY_MODULES = (
    files,
    cleaning,
    outliers,
    samples,
    conditions,
    maps,
    earnings,
    features,
    models,
    jobs,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        CuratedTableNotReady,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"kerbline: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="run the stages that are not finished"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument(
        "input", help="folder of the trip, weather, holiday and zone files"
    )
    run_parser.add_argument(
        "output", help="folder for the curated table and the results"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="default: all"
    )
    run_parser.add_argument(
        "--rerun", action="store_true", help="run finished stages too"
    )
    period = DEFAULT_STUDY.period
    run_parser.add_argument(
        "--start", type=date.fromisoformat, default=period.start, help="first day"
    )
    run_parser.add_argument(
        "--end", type=date.fromisoformat, default=period.end, help="not included"
    )
    run_parser.add_argument(
        "--rank-error",
        type=float,
        default=DEFAULT_RANK_ERROR,
        help="of the quartiles; 0 is exact",
    )

    pattern_help = "path pattern of curated chunks, such as 'curated/year=*/month=*'"
    analyse_parser = subparsers.add_parser(
        "analyse", help="write the map and chart tables of some chunks"
    )
    analyse_parser.set_defaults(action=_analyse)
    analyse_parser.add_argument("pattern", help=pattern_help)
    analyse_parser.add_argument("input", help="folder of the zone files")
    analyse_parser.add_argument("output", help="folder for the results")

    model_parser = subparsers.add_parser(
        "model", help="fit and score the models on some chunks"
    )
    model_parser.set_defaults(action=_model)
    model_parser.add_argument("pattern", help=pattern_help)
    model_parser.add_argument("output", help="folder for the results")

    for subparser in (run_parser, analyse_parser):
        subparser.add_argument(
            "--map", action="append", choices=_AMOUNT_COLUMNS, help="a further map"
        )
        subparser.add_argument(
            "--log-scale", action="store_true", help="for the further maps"
        )
    for subparser in (run_parser, model_parser):
        subparser.add_argument(
            "--label", choices=_AMOUNT_COLUMNS, default=EARNINGS_DESIGN.label
        )
        subparser.add_argument(
            "--features", nargs="+", choices=EARNINGS_DESIGN.features
        )
        subparser.add_argument(
            "--train", nargs=2, type=Month.parse, metavar=("FIRST", "LAST")
        )
        subparser.add_argument("--test", type=Month.parse, help="a month, like 2023-11")
        subparser.add_argument(
            "--strength", type=float, default=LASSO.strength, help="of the lasso"
        )
        subparser.add_argument(
            "--l1-share", type=float, default=LASSO.l1_share, help="0 is ridge"
        )

    report_parser = subparsers.add_parser(
        "report", help="show the figures that jobs have saved"
    )
    report_parser.set_defaults(action=_report)
    report_parser.add_argument(
        "folders", nargs="+", help="such as OUTPUT/curated and OUTPUT/models"
    )

    query_parser = subparsers.add_parser(
        "query", help="show or store the result of one query"
    )
    query_parser.set_defaults(action=_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'kerbline list'"
    )
    query_parser.add_argument(
        "input", help="folder of the trip, weather, holiday and zone files"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )
    query_parser.add_argument(
        "--report", help="folder for the report of a query that makes one"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)
    return parser


def _run(options: argparse.Namespace) -> None:
    study = Study(period=Period(options.start, options.end))
    run_stages(
        session_builder().getOrCreate(),
        options.input,
        options.output,
        stages=options.stage or STAGES,
        study=study,
        rank_error=options.rank_error,
        rerun=options.rerun,
        map_values=_parse_map_metrics(options),
        modelling=_parse_model_settings(options),
    )


def _analyse(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    chunks = CuratedChunks(spark, options.pattern)
    results = ResultFolder(spark, options.output)
    analyse(
        chunks,
        results,
        DataFolder(spark, options.input),
        map_values=_parse_map_metrics(options),
    )


def _model(options: argparse.Namespace) -> None:
    settings = _parse_model_settings(options)
    spark = session_builder().getOrCreate()
    chunks = CuratedChunks(spark, options.pattern)
    results = ResultFolder(spark, options.output)
    compare_models_from_chunks(chunks, results, settings).show()


def _parse_map_metrics(options: argparse.Namespace) -> list[MapValue]:
    return [MapValue(amount_col, options.log_scale) for amount_col in options.map or ()]


def _parse_model_settings(options: argparse.Namespace) -> ModelSettings:
    return ModelSettings(
        design=EARNINGS_DESIGN.choose(
            options.label, options.features or EARNINGS_DESIGN.features
        ),
        penalties=COMPARED_PENALTIES
        | {"lasso": Penalty(options.strength, options.l1_share)},
        train_months=Month.through(*options.train) if options.train else (),
        test_month=options.test,
    )


def _report(options: argparse.Namespace) -> None:
    metrics = read_report_metrics(session_builder().getOrCreate(), *options.folders)
    for subject, metric, value in metrics.collect():
        print(f"{subject:24}{metric:16}{value}")


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    report_kwargs = {"report_folder": options.report} if options.report else {}
    if not report_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(f"{options.name} makes no report")
    result = query(session_builder().getOrCreate(), options.input, **report_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
