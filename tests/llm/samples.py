"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from strongroom.llm.tokens.vocabulary import DEFAULT_TOKENIZER, resolve_tokenizer_path
from strongroom.sources.inputs import create_local_relation
from tests.support import sample_dir

_SYLLABLES = (
    "an",
    "ber",
    "cho",
    "de",
    "el",
    "fi",
    "gü",
    "ho",
    "ist",
    "ké",
    "lum",
    "mo",
    "ny",
)

# Column names that operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "at bucket component_id count digest end equal fingerprint item key length offset part payload"
    " piece rank root row score seed sequence_id shard slice slot spans start statistics vector"
    " words"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate a random word sequence that is very unlikely to occur in any other text."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(count, seed))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "İstanbul STRASSE straße    中文 😀 \x00 é",
    "it's <|endoftext|> we'll\n\n  end ",
    "x" * 3000,
    prose(70_000, 0),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names conflict with the operators' internal columns."""
    names = (name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts, plus conflicting columns, in up to three partitions."""
    df = create_local_relation(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df).coalesce(3)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of IDs, URLs and HTML, plus conflicting columns."""
    df = create_local_relation(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))


def library_ids(text: str | None) -> list[int]:
    """Return the reference token IDs for a text from the ``tokenizers`` library."""
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


def read_sample_rows(scale: str, table: str) -> list[dict]:
    """Read the rows of a sample table."""
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
