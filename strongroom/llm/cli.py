"""The corpus commands. Each reads Parquet and writes a new folder, so they can be chained."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.embedding_dedup import group_near_duplicate_vectors
from strongroom.llm.html.extraction import extract_main_text, fit_extractor
from strongroom.llm.packing import CAPACITY, tokenize_and_split, pack_pieces, sequences
from strongroom.llm.quality import THRESHOLD, drop_low_quality
from strongroom.llm.secret_scan import redact_secrets
from strongroom.llm.sharding import assign_shards, write_shards
from strongroom.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from strongroom.llm.token_counts import prefix_token_counts, truncate_to_budget
from strongroom.llm.warc.archive import fetch_sites, fetch_urls, write_archive
from strongroom.session import build_session


def _archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages to an indexed web archive."""
    write_archive(pages, args.output, args.captured_at)


def _fetch(wanted: DataFrame, args: Namespace) -> None:
    """Read from an archive the pages of each url of the input or, if it has none, of each host."""
    fetch = fetch_urls if "url" in wanted.columns else fetch_sites
    pages = fetch(wanted, args.archive).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )
    pages.write.parquet(args.output)


def _extract(pages: DataFrame, args: Namespace) -> None:
    """Make a document of the main text of each page."""
    extracted_df = extract_main_text(pages, fit_extractor(pages))
    extracted_df.withColumnRenamed("page_id", "doc_id").write.parquet(args.output)


def _filter(documents: DataFrame, args: Namespace) -> None:
    """Keep the documents that a classifier, fitted to the labels, accepts."""
    labels = documents.sparkSession.read.parquet(args.labels)
    drop_low_quality(documents, labels, args.threshold).write.parquet(args.output)


def _dedup(documents: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    drop_near_duplicates(documents, max_distance=args.max_distance).write.parquet(
        args.output
    )


def _group_vectors(embeddings: DataFrame, args: Namespace) -> None:
    """Give each vector its group of near copies."""
    group_near_duplicate_vectors(embeddings, args.threshold).write.parquet(args.output)


def _decontaminate(documents: DataFrame, args: Namespace) -> None:
    """Keep the documents that hold no passage of a benchmark."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(documents, benchmark).write.parquet(args.output)


def _redact(documents: DataFrame, args: Namespace) -> None:
    """Replace the secrets in documents by a placeholder."""
    redact_secrets(documents).write.parquet(args.output)


def _truncate(documents: DataFrame, args: Namespace) -> None:
    """Cut each document to its longest prefix within a budget of tokens."""
    truncate_to_budget(prefix_token_counts(documents), args.budget).write.parquet(
        args.output
    )


def _pack(documents: DataFrame, args: Namespace) -> None:
    """Pack documents into sequences of token ids."""
    packed_df = pack_pieces(tokenize_and_split(documents, args.capacity), args.capacity)
    sequences(packed_df).write.parquet(args.output)


def _shard(records: DataFrame, args: Namespace) -> None:
    """Deal records onto one shard for each weight."""
    write_shards(assign_shards(records, args.key, args.weights), args.output)


# Options for each command. Options without a default are required.
_OPTIONS = {
    _archive: {"--captured-at": {"type": datetime.fromisoformat}},
    _fetch: {"--archive": {}},
    _extract: {},
    _filter: {"--labels": {}, "--threshold": {"type": float, "default": THRESHOLD}},
    _dedup: {"--max-distance": {"type": int, "default": MAX_DISTANCE}},
    _group_vectors: {"--threshold": {"type": float, "default": 0.95}},
    _decontaminate: {"--benchmark": {}},
    _redact: {},
    _truncate: {"--budget": {"type": int}},
    _pack: {"--capacity": {"type": int, "default": CAPACITY}},
    _shard: {
        "--key": {"default": "doc_id"},
        "--weights": {"type": float, "nargs": "+"},
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m strongroom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _OPTIONS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option, kwargs in options.items():
            subparser.add_argument(option, required="default" not in kwargs, **kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Existing output is never overwritten."""
    args = _build_parser().parse_args(argv)
    args.run(build_session().read.parquet(args.input), args)
