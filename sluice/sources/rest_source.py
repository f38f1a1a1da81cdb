"""A named batch data source that fetches a list of URLs in parallel.

``spark.read.format("rest").option("urls", ...).load()`` returns one row per
URL: ``url, content, partition, status, error, calls``.  The ``urls`` option is
a JSON array of strings or, when no URL holds a comma, a comma-separated list
(each element trimmed).  URLs are grouped ``urlsPerPartition`` to a task; each
URL gets one call sequence (see :mod:`sluice.operators.http`) with a timeout
per call.  Option ``repliesPath`` points the source at a Parquet table of
recorded replies instead of the network, for replays and offline runs.

For long lists, option ``urlsPath`` names a Parquet table with a ``url``
column instead: partitions are planned from its row-group metadata and each
task reads only its own row group, so the list never passes through the
driver.  ``partition`` is then the URL's 0-based position in that table.
"""

from __future__ import annotations

import json
from typing import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.operators.http import HttpTransport, Reply, RetryPolicy, call_sequence
from sluice.tables import arrow_fs, ship_package

SCHEMA = "url string, content string, partition string, status int, error string, calls int"


def parse_url_list(text: str) -> list[str]:
    text = (text or "").strip()
    if text.startswith("["):
        items = json.loads(text)
        return [str(u).strip() for u in items if u is not None and str(u).strip()]
    return [u.strip() for u in text.split(",") if u.strip()]


class UrlChunk(InputPartition):
    def __init__(self, start: int, urls: list[str]):
        self.start = start
        self.urls = urls


class RowGroupChunk(InputPartition):
    def __init__(self, start: int, path: str, row_group: int):
        self.start = start
        self.path = path
        self.row_group = row_group


class RestDataSource(DataSource):
    """Fetch URLs given as an option; one output row per URL."""

    @classmethod
    def name(cls) -> str:
        return "rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RestReader(self.options)


class RestReader(DataSourceReader):
    def __init__(self, options):
        self.urls_path = options.get("urlsPath")
        self.urls = [] if self.urls_path else parse_url_list(options.get("urls", ""))
        self.per_partition = int(options.get("urlsPerPartition", 64))
        self.policy = RetryPolicy(max_calls=int(options.get("maxCalls", 4)), timeout_s=float(options.get("timeout", 30)))
        self.replies_path = options.get("repliesPath")

    def partitions(self):
        if self.urls_path:
            return self._row_group_partitions()
        n = self.per_partition
        return [UrlChunk(i, self.urls[i : i + n]) for i in range(0, len(self.urls), n)] or [UrlChunk(0, [])]

    def _row_group_partitions(self):
        import pyarrow.dataset as ds
        import pyarrow.fs as pafs

        fs, root = arrow_fs(self.urls_path)
        info = fs.get_file_info(root)
        files = sorted(
            f.path for f in fs.get_file_info(pafs.FileSelector(root, recursive=True))
            if f.type == pafs.FileType.File and f.path.endswith(".parquet")
        ) if info.type == pafs.FileType.Directory else [root]
        parts, start = [], 0
        for path in files:
            fragment = next(iter(ds.dataset(path, filesystem=fs, format="parquet").get_fragments()))
            for rg in fragment.row_groups:
                parts.append(RowGroupChunk(start, path, rg.id))
                start += rg.num_rows
        return parts or [UrlChunk(0, [])]

    def _urls_of(self, partition) -> list[str]:
        if isinstance(partition, UrlChunk):
            return partition.urls
        import pyarrow.parquet as pq

        fs, _ = arrow_fs(self.urls_path)
        with fs.open_input_file(partition.path) as fh:
            table = pq.ParquetFile(fh).read_row_group(partition.row_group, columns=["url"])
        return [("" if u is None else str(u)).strip() for u in table.column("url").to_pylist()]

    def _sender(self, urls: list[str]):
        if not self.replies_path:
            return HttpTransport(self.policy.timeout_s)
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        fs, path = arrow_fs(self.replies_path)
        table = ds.dataset(path, filesystem=fs, format="parquet").to_table(
            columns=["reply_id", "url", "attempt", "status", "body", "error", "latency_ms"],
            filter=pc.field("url").isin(urls) & (pc.field("attempt") <= self.policy.max_calls),
        )
        answers: dict[tuple[str, int], tuple] = {}
        for row in sorted(table.to_pylist(), key=lambda r: r["reply_id"], reverse=True):
            answers[(row["url"], int(row["attempt"]))] = row

        def send(url: str, attempt: int) -> Reply | None:
            row = answers.get((url, attempt))
            if row is None:
                return None
            return Reply(row["status"], row["body"], row["error"], int(row["latency_ms"] or 0))

        return send

    def read(self, partition) -> Iterator[tuple]:
        urls = self._urls_of(partition)
        if not urls:
            return
        send = self._sender([u for u in urls if u])
        for offset, url in enumerate(urls):
            if not url:
                continue
            r = call_sequence(url, send, self.policy)
            yield (url, r["body"], str(partition.start + offset), r["status"], r["error"], r["calls"])


def register(spark: SparkSession) -> None:
    """Register the ``rest`` format with the session (and ship the package)."""
    ship_package(spark)
    spark.dataSource.register(RestDataSource)
