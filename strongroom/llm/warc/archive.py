"""Write pages to an indexed WARC archive and fetch them by URL or by site."""

import math
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    TEXT_BYTES_PER_BATCH,
    Batches,
    Columns,
    map_partitions,
    rebatch_by_text_size,
)
from strongroom.llm.corpus import sanitize_text
from strongroom.llm.warc.index import (
    LINES_PER_BLOCK,
    find_captures,
    url_key,
    write_index,
)
from strongroom.llm.warc.records import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from strongroom.llm.warc.store import ArchiveStore, unique_file_name
from strongroom.operators.combine import broadcast_if_small
from strongroom.operators.skew import skew_join
from strongroom.sources.files import Folder
from strongroom.sources.inputs import create_local_relation
from strongroom.sources.scratch import materialise

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
# A task rolls over to a new file at the conventional WARC size, or when its capture list gets long.
TARGET_FILE_BYTES = 1_000_000_000
_MAX_RECORDS_PER_FILE = 100_000
# Each revisit row holds a digest and a URL; this limit keeps the broadcast under 100 MB.
_MAX_BROADCAST_REVISITS = 200_000
_MAX_UNICODE_CHAR = "\U0010ffff"


def _with_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each duplicate page to the page that stores its payload. Only digests are grouped."""
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    candidates_df = pages_df.filter(F.length("payload") >= min_revisit_bytes)
    candidates_df = materialise(candidates_df.drop("payload"), "digests")
    originals_df = candidates_df.groupBy("digest").agg(
        F.expr("max(struct(page_id, url)) AS original")
    )
    revisits_df = skew_join(candidates_df.drop("url"), originals_df, "digest")
    revisits_df = revisits_df.filter("NOT page_id <=> original.page_id").selectExpr(
        "page_id AS revisit_id",
        "digest AS revisit_digest",
        "original.page_id AS refers_to",
        "original.url AS refers_to_url",
    )
    revisits_df = broadcast_if_small(
        materialise(revisits_df.distinct(), "revisits"), _MAX_BROADCAST_REVISITS
    )
    is_revisit = F.expr("page_id <=> revisit_id AND digest = revisit_digest")
    return pages_df.join(revisits_df, is_revisit, "left").drop(
        "revisit_id", "revisit_digest"
    )


def _write_records(
    pages_df: DataFrame, archive: Folder, warc_date: str, file_bytes: int
) -> DataFrame:
    """Write each partition to WARC files without a shuffle and return each record's location."""
    store = ArchiveStore(archive.uri)

    def write_files(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_text_size(batches)
        )
        for first_row in rows:
            file_name = f"{unique_file_name('records')}.warc.gz"
            captures = []
            with store.create(file_name) as file:
                offset = file.write(build_warcinfo_record(file_name, warc_date))
                for page in chain([first_row], rows):
                    location = (
                        file_name,
                        offset,
                        file.write(build_page_record(page, warc_date)),
                    )
                    captures.append(
                        (page["url"], page["digest"], page["refers_to"], location)
                    )
                    offset += location[-1]
                    if offset >= file_bytes or len(captures) >= _MAX_RECORDS_PER_FILE:
                        break
            yield map(list, zip(*captures))

    archive.make("records")
    location_type = "struct<file: string, offset: long, length: long>"
    schema = f"url string, digest string, refers_to long, record {location_type}"
    return map_partitions(pages_df, write_files, schema).withColumn(
        "key", url_key(F.col("url"))
    )


def write_archive(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest id become response records and the
    rest become revisit records, with null ids sorting lowest. Duplicate rows each get a record, and
    a null URL is indexed as an empty one. Empty input produces an empty archive. ``captured_at`` is
    in UTC.
    """
    archive = Folder(pages_df.sparkSession, path)
    if archive.has("shards"):
        raise FileExistsError(f"{path} holds an archive already")
    pages_df = _with_revisits(pages_df, min_revisit_bytes)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    captures_df = materialise(
        _write_records(pages_df, archive, warc_date, file_bytes), "captures"
    )

    responses_df = captures_df.filter("refers_to IS NULL")
    revisits_df = captures_df.dropna(subset="refers_to")
    originals_df = responses_df.groupBy("digest").agg(F.expr("min(record) AS original"))
    resolved_df = materialise(
        skew_join(revisits_df, originals_df, "digest"), "revisits"
    )
    write_index(responses_df.unionByName(resolved_df, True), archive, lines_per_block)


def list_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """List an archive's WARC files as ``file`` (a relative path), ``n_records`` and ``n_bytes``.

    Failed tasks may leave orphan files alongside them, so pass only these to other WARC tools.
    """
    full_range_df = create_local_relation(
        spark, [("", _MAX_UNICODE_CHAR)], "low string, high string"
    )
    records_df = find_captures(full_range_df, Folder(spark, path)).select("record.*")
    return records_df.groupBy("file").agg(
        F.expr("count(*) AS n_records"), F.expr("max(offset + length) AS n_bytes")
    )


def _fetch_records(ranges_df: DataFrame, path: str) -> DataFrame:
    archive = Folder(ranges_df.sparkSession, path)
    store = ArchiveStore(archive.uri)

    def read_records(batches: Batches) -> Iterator[Columns]:
        rows, batch_bytes = [], 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            record = response = parse_record(store.read(*capture["record"].values()))
            if record.record_type == "revisit":
                response = parse_record(store.read(*capture["original"].values()))
            if response.digest != record.digest:
                raise ValueError(f"page {record.page_id} revisits a different payload")
            page_id, record_type, refers_to, *_ = record
            rows.append(
                (page_id, capture["url"], record_type, refers_to, response.payload)
            )
            batch_bytes += len(response.payload) + capture["record"]["length"]
            if batch_bytes >= TEXT_BYTES_PER_BATCH:
                yield map(list, zip(*rows))
                rows, batch_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    # Index entries are far smaller than their records, so size partitions by the bytes to be read.
    captures_df = materialise(
        find_captures(materialise(ranges_df.distinct(), "keys"), archive), "found"
    )
    ((total_bytes,),) = captures_df.selectExpr(
        "coalesce(sum(record.length), 0)"
    ).collect()
    parallelism = ranges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_bytes / (128 << 20)),
        min(parallelism, math.ceil(total_bytes / (1 << 20))),
        1,
    )
    sorted_df = captures_df.repartitionByRange(
        num_partitions, "record"
    ).sortWithinPartitions("record")
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_partitions(sorted_df, read_records, schema)


def fetch_urls(wanted: DataFrame, path: str) -> DataFrame:
    """Fetch every record whose URL key matches that of a ``url`` in ``wanted``, once each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, which
    for a revisit is read from the original response. A corrupt record fails the job.
    """
    key = url_key(F.col("url"))
    return _fetch_records(
        wanted.select(key.alias("low")).withColumn("high", F.col("low")), path
    )


def fetch_sites(wanted: DataFrame, path: str) -> DataFrame:
    """Fetch all pages of each ``host`` in ``wanted``, including its subdomains.

    The schema matches ``fetch_urls``. A page is returned once per distinct host that it matches.
    """
    sites_df = wanted.select(
        F.substring_index(url_key(F.col("host")), ")", 1).alias("site")
    )
    # In a URL key, the host is followed by ')' for a path, ',' for a subdomain or ':' for a port.
    prefixes_df = sites_df.selectExpr("site", "explode(array(')', ',', ':')) AS mark")
    lower_bound = F.concat("site", "mark")
    upper_bound = F.concat(lower_bound, F.lit(_MAX_UNICODE_CHAR))
    return _fetch_records(
        prefixes_df.select(lower_bound.alias("low"), upper_bound.alias("high")), path
    )
