"""The command line: `python -m facetrank <command> --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from facetrank import schemas
from facetrank.dataset import build, evaluation, inspection, queries, refresh
from facetrank.dataset.store import Dataset
from facetrank.operators import audits
from facetrank.plans.registry import discover_jobs
from facetrank.runtime import scratch
from facetrank.runtime.session import session_builder
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import DEFAULT_K, Search
from facetrank.sources import parquet

_MAX_DISPLAY_ROWS = 30
_SEARCH_OPTIONS = {
    "all_names": "only movies that credit every name",
    "all_genres": "only movies that have every genre",
    "cast_only": "in explanations, count as actors only the names that act",
    "aliases": "let every spelling in the stored Identities find the whole career",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {_get_docstring_summary(job)}")
        return
    builder = session_builder(f"facetrank {args.command}")
    if args.shuffle_partitions:
        builder = builder.config(
            "spark.sql.shuffle.partitions", args.shuffle_partitions
        )
    spark = builder.getOrCreate()
    try:
        with scratch.scope(spark):
            args.handler(spark, args).show(
                max(_MAX_DISPLAY_ROWS, getattr(args, "top_k", 0)), truncate=False
            )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"facetrank {args.command}: {error}") from error


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a dataset from CSV exports."""
    built = build.build_dataset(
        spark,
        args.movies_csv,
        args.credits_csv,
        args.dataset,
        ratings_csv=args.ratings_csv,
        with_people=args.people,
        limit=args.limit,
        partitions=args.partitions or None,
        escape=args.escape,
    )
    return inspection.get_table_sizes(built.dataset)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each table's row count and a few of its rows."""
    return inspection.preview(Dataset(spark, args.dataset), args.rows)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the movies that best fit people and genres."""
    weights = _resolve_weights(spark, args)
    return queries.search_movies(
        spark,
        args.dataset,
        args.names,
        args.genres,
        args.top_k,
        weights,
        **_get_search_options(args),
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of requests (query_id, actors, genres, top_k) in one job."""
    requests = spark.read.parquet(args.requests)
    return queries.answer_requests(
        spark,
        args.dataset,
        requests,
        args.answers,
        _resolve_weights(spark, args),
        **_get_search_options(args),
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply Parquet tables of movie and credit updates to a dataset."""
    dataset = Dataset(spark, args.dataset)
    for feed, path in (
        (refresh.MOVIE_FEED, args.movies),
        (refresh.CREDIT_FEED, args.credits),
    ):
        if path:
            refresh.apply_updates(
                dataset, feed, parquet.read_table(spark, path, feed.schema)
            )
    return inspection.get_table_sizes(dataset)


def _copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a dataset to a new folder as plain Parquet tables, with its updates folded in."""
    copy = Dataset(spark, args.target)
    Dataset(spark, args.dataset).copy_to(copy)
    return inspection.get_table_sizes(copy)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Time loading, matching and ranking, also with caching and broadcasts, and log the timings."""
    search = Search.parse(spark, args.names, args.genres)
    label = f"{len(search.name_keys)} names, {len(search.genre_keys)} genres"
    checks = []
    for _ in range(args.repeats):
        checks.append(
            evaluation.evaluate(
                spark, args.dataset, {label: search}, {label: search}, args.log
            )
        )
        checks.append(
            evaluation.compare_scenarios(spark, args.dataset, search, log_path=args.log)
        )
    return reduce(DataFrame.unionByName, checks)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a folder of delivered CSV files for missing columns and ragged records."""
    return audits.audit_folder(spark, args.folder, args.kind)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a folder of delivered CSV files into a Parquet table."""
    return build.ingest_export(spark, args.kind, args.folder, args.table)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named jobs on a data folder."""
    job = discover_jobs()[args.job]
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} stores no tables of its own; use --save to keep its result."
        )
    result = job(
        spark, args.data_dir, **({"out_dir": args.out_dir} if args.out_dir else {})
    )
    return parquet.write_and_reload(result, args.save) if args.save else result


def _resolve_weights(spark: SparkSession, args: argparse.Namespace) -> Weights:
    if args.learned_weights:
        return queries.load_weights(spark, args.dataset)
    return Weights(*args.weights) if args.weights else STANDARD_WEIGHTS


def _get_search_options(args: argparse.Namespace) -> dict[str, bool]:
    return {option: getattr(args, option) for option in _SEARCH_OPTIONS}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="facetrank", description="Clean, index and search a film catalogue."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the named jobs.")

    def command(handler: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "--shuffle-partitions",
            type=int,
            help="override spark.sql.shuffle.partitions",
        )
        choices = {"kind": list(schemas.EXPORT_HEADERS), "job": list(discover_jobs())}
        for name in positional:
            sub.add_argument(name, choices=choices.get(name), metavar=name)
        return sub

    def add_search_options(sub: argparse.ArgumentParser) -> None:
        for option, meaning in _SEARCH_OPTIONS.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", action="store_true", help=meaning
            )
        group = sub.add_mutually_exclusive_group()
        group.add_argument(
            "--weights",
            type=float,
            nargs=4,
            metavar=("NAME", "GENRE", "RATING", "RECENCY"),
        )
        group.add_argument(
            "--learned-weights",
            action="store_true",
            help="use the weights stored in the dataset",
        )

    sub = command(_build, "movies_csv", "credits_csv", "dataset")
    sub.add_argument("--ratings-csv", help="also store Ratings, from this export")
    sub.add_argument("--people", action="store_true", help="also store People")
    sub.add_argument(
        "--limit", type=int, help="take at most this many raw records of each export"
    )
    sub.add_argument(
        "--partitions",
        type=int,
        default=build.DEFAULT_PARTITIONS,
        help="per table; 0 sizes by data",
    )
    sub.add_argument(
        "--escape",
        help="the character that escapes quotes, if the exports do not double them",
    )

    command(_preview, "dataset").add_argument("--rows", type=int, default=5)

    sub = command(_search, "dataset")
    sub.add_argument("--names", default="", help="cast or crew, separated by commas")
    sub.add_argument("--genres", default="", help="genres, separated by commas")
    sub.add_argument("--top-k", type=int, default=DEFAULT_K)
    add_search_options(sub)

    add_search_options(command(_answer, "dataset", "requests", "answers"))

    sub = command(_update, "dataset")
    sub.add_argument("--movies", help="path of the movie updates")
    sub.add_argument("--credits", help="path of the credit updates")

    command(_copy, "dataset", "target")

    sub = command(_evaluate, "dataset")
    sub.add_argument("--names", default="", help="cast or crew, separated by commas")
    sub.add_argument("--genres", default="", help="genres, separated by commas")
    sub.add_argument("--repeats", type=int, default=1)
    sub.add_argument(
        "--log", help="the Parquet log to append to; by default inside the dataset"
    )

    command(_audit, "kind", "folder")
    command(_ingest, "kind", "folder", "table")

    sub = command(_run, "job", "data_dir")
    sub.add_argument(
        "--out-dir",
        help="where the job keeps the tables it stores, and a stream its checkpoint",
    )
    sub.add_argument("--save", help="write the job's result to this Parquet table")
    return parser
