"""Apply one operator to a Parquet table: `python -m facetrank.llm <command> <input> <output>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from facetrank.llm import (
    bpe,
    chat,
    jaccard_join,
    mixing,
    neighbours,
    quality,
    secret_scan,
    suffix_dedup,
    warc,
)
from facetrank.llm.token_counts import count_tokens
from facetrank.runtime import scratch
from facetrank.runtime.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. An output that already exists is an error, and is left as it is."""
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"facetrank.llm {args.command}").getOrCreate()
    with scratch.scope(spark):
        args.handler(spark.read.parquet(args.input), args)


def _clean(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove lines that are not prose, and the documents that fail the quality rules."""
    quality.filter_by_quality(
        docs, quality.QualityRules(max_lost_percent=args.max_lost_percent)
    ).write.parquet(args.output)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group of near copies."""
    settings = jaccard_join.JoinSettings(threshold=args.threshold, recall=args.recall)
    jaccard_join.drop_near_duplicates(docs, settings).write.parquet(args.output)


def _cut_repeats(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove the passages that an earlier document already has."""
    suffix_dedup.remove_duplicate_substrings(docs).write.parquet(args.output)


def _redact(docs: DataFrame, args: argparse.Namespace) -> None:
    """Replace credentials with a placeholder."""
    secret_scan.redact_secrets(docs).write.parquet(args.output)


def _mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Draw documents so that their sources reach temperature weights."""
    target = mixing.MixTarget(
        entropy=args.entropy, max_epochs=args.max_epochs, budget=args.budget
    )
    mixing.mix_sources(docs, target).write.parquet(args.output)


def _encode(docs: DataFrame, args: argparse.Namespace) -> None:
    """Turn documents into token ids."""
    bpe.encode_documents(docs, args.tokenizer).write.parquet(args.output)


def _decode(encoded: DataFrame, args: argparse.Namespace) -> None:
    """Turn token ids back into text."""
    bpe.decode_documents(encoded, args.tokenizer).write.parquet(args.output)


def _count(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count the tokens of documents, in trees that later edits can update."""
    count_tokens(docs, args.tokenizer).write.parquet(args.output)


def _format_chats(turns: DataFrame, args: argparse.Namespace) -> None:
    """Format conversations as training examples with loss spans."""
    chat.format_conversations(turns).write.parquet(args.output)


def _archive(pages: DataFrame, args: argparse.Namespace) -> None:
    """Write pages to WARC archives with a capture index."""
    warc.write_collection(pages, args.output)


def _neighbours(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Find the nearest vectors of each query."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    neighbours.find_nearest_neighbours(queries, vectors, args.top_k).write.parquet(
        args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="facetrank.llm", description="Prepare text for training language models."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handler: Callable) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        summary = inspect.getdoc(handler)
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(handler=handler)
        sub.add_argument("input", help="a Parquet table")
        sub.add_argument("output", help="a new folder")
        return sub

    for handler in (_cut_repeats, _redact, _format_chats, _archive):
        command(handler)
    for handler in (_encode, _decode, _count):
        command(handler).add_argument(
            "--tokenizer", help="a file of the tokenizers library"
        )

    sub = command(_clean)
    sub.add_argument(
        "--max-lost-percent", type=int, default=quality.QualityRules.max_lost_percent
    )

    sub = command(_dedup)
    sub.add_argument(
        "--threshold", type=float, default=jaccard_join.JoinSettings.threshold
    )
    sub.add_argument("--recall", type=float, default=jaccard_join.JoinSettings.recall)

    sub = command(_mix)
    sub.add_argument(
        "--entropy",
        type=float,
        default=mixing.MixTarget.entropy,
        help="1 makes all sources equal",
    )
    sub.add_argument("--max-epochs", type=float, default=mixing.MixTarget.max_epochs)
    sub.add_argument(
        "--budget", type=int, help="in words; by default as many as the input has"
    )

    sub = command(_neighbours)
    sub.add_argument("--queries", required=True, help="a Parquet table like the input")
    sub.add_argument("--top-k", type=int, default=10)
    return parser
