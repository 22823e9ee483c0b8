"""The capture index: lines sorted by URL key in compressed blocks, plus a sparse block index.

A lookup binary-searches the block index for blocks that may contain its keys, reads only those byte
ranges, and binary-searches each block. The block index is sharded like the capture index, so a task
loads only the shards it needs.
"""

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Batches, Columns, map_partitions
from strongroom.llm.warc.records import GZIP_WBITS
from strongroom.llm.warc.store import ArchiveStore, unique_file_name
from strongroom.sources.files import Folder

LINES_PER_BLOCK = 256

# Schema of the JSON that follows each line's key. For a revisit, ``original`` locates its payload.
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = f"url string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"

_SHARD_SCHEMA = "first_key string, last_key string, shard string"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(?=[/?#]|\z)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Blog.example.com/a?y&x`` is ``com,example,blog)/a?x&y``.

    The host is reversed, so a site and its subdomains lie together. Case, scheme, user, ``www``,
    default ports, fragment and the order of parameters make no difference. Null is empty.
    """
    normalised = F.lower(F.trim(F.make_valid_utf8(F.coalesce(url, F.lit("")))))
    normalised = F.regexp_replace(normalised, r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalised, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    parameters = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.concat_ws("?", F.regexp_replace(path, "^/?", ")/"), parameters),
    )


def write_index(captures: DataFrame, archive: Folder, lines_per_block: int) -> None:
    """Write captures (``key`` and the ``CAPTURE_SCHEMA`` columns) as one sorted shard per key range."""
    store = ArchiveStore(archive.uri)

    def write_blocks(batches: Batches) -> Iterator[Columns]:
        lines = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        if not (block := list(islice(lines, lines_per_block))):
            return
        shard = unique_file_name("index")
        first_key = block[0][0]
        with store.create(f"{shard}.cdxj.gz") as shard_file, store.create(
            f"{shard}.idx"
        ) as block_index:
            while block:
                text = "".join(f"{key} {capture}\n" for key, capture in block)
                gzip_member, last_key = (
                    zlib.compress(text.encode(), wbits=GZIP_WBITS),
                    block[-1][0],
                )
                entry = [block[0][0], last_key, shard_file.tell(), len(gzip_member)]
                block_index.write(f"{json.dumps(entry)}\n".encode())
                shard_file.write(gzip_member)
                block = list(islice(lines, lines_per_block))
        yield [first_key], [last_key], [shard]

    # Range-partition on the whole line so that the captures of a hot URL are also split across tasks.
    lines = captures.selectExpr(
        "key", "to_json(struct(url, record, original)) AS capture"
    )
    lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    archive.make("index")
    map_partitions(lines, write_blocks, _SHARD_SCHEMA).write.parquet(
        f"{archive.path}/shards"
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those overlapping a key range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, key=itemgetter(0))]


def find_index_blocks(ranges: DataFrame, archive: Folder) -> DataFrame:
    """Return the index blocks that overlap each key range from ``low`` to ``high``.

    The shard list is collected to the driver: one small row per task that wrote the index.
    """
    shards_df = ranges.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{archive.path}/shards"
    )
    shards = sorted(map(tuple, shards_df.collect()))
    store = ArchiveStore(archive.uri)

    def search_block_index(batches: Batches) -> Iterator[Columns]:
        @lru_cache(4)
        def read_block_index(shard: str) -> list[list]:
            return list(map(json.loads, store.read(f"{shard}.idx").splitlines()))

        matches = (
            (shard, offset, length, low, high)
            for batch in batches
            for low, high in zip(*batch.to_pydict().values())
            for _, _, shard in _find_overlapping_entries(shards, low, high)
            for _, _, offset, length in _find_overlapping_entries(
                read_block_index(shard), low, high
            )
        )
        while rows := list(islice(matches, 10_000)):
            yield map(list, zip(*rows))

    sorted_ranges = (
        ranges.select("low", "high")
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    schema = "shard string, offset long, length long, low string, high string"
    return map_partitions(sorted_ranges, search_block_index, schema)


def find_captures(ranges: DataFrame, archive: Folder) -> DataFrame:
    """Return the ``CAPTURE_SCHEMA`` columns of every line in each key range, reading each block once."""
    store = ArchiveStore(archive.uri)

    def search_blocks(batches: Batches) -> Iterator[Columns]:
        @lru_cache(1)
        def read_block(shard: str, offset: int, length: int) -> list[tuple[str, ...]]:
            text = zlib.decompress(
                store.read(f"{shard}.cdxj.gz", offset, length), GZIP_WBITS
            ).decode()
            return list(zip(*(line.split(" ", 1) for line in text.split("\n")[:-1])))

        def find_matches(batch: pa.RecordBatch) -> Iterator[str]:
            for *location, low, high in zip(*batch.to_pydict().values()):
                keys, captures = read_block(*location)
                yield from captures[bisect_left(keys, low) : bisect_right(keys, high)]

        matches = chain.from_iterable(map(find_matches, batches))
        while captures := list(islice(matches, 10_000)):
            yield [captures]

    blocks = find_index_blocks(ranges, archive)
    blocks = blocks.repartition("shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    lines = map_partitions(blocks, search_blocks, "capture string")
    return lines.select(F.inline(F.array(F.from_json("capture", CAPTURE_SCHEMA))))
