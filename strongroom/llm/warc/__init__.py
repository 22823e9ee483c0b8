"""Web archives (WARC 1.1) with a two-level capture index, written and searched by Spark tasks.

Archive directory layout::

    records/*.warc.gz   WARC records, one gzip member per record
    index/*.cdxj.gz     one line per capture, sorted by URL key, one gzip member per block
    index/*.idx         block index for each CDXJ file, one line per block
    shards/             Parquet: the first and last key of each index file

``shards`` is written last and acts as the manifest: only files reachable from it are part of the
archive. The commit is therefore atomic, and orphan files from failed tasks are never read.
"""
