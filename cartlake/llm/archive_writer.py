"""Write web pages as WARC records in indexed ZIP packages (WACZ), deduplicating identical payloads."""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.batches import map_rows
from cartlake.llm.corpus import split_by_bloom_filter
from cartlake.operators.joins import lookup_join
from cartlake.sources.storage import Storage, join_path
from cartlake.workspace import scratch_tables

PACKAGE_BYTES = 1 << 30
PAGE_ID_HEADER = "WARC-Page-ID"

# Limits task memory, since each package's index is sorted in memory.
_MAX_PACKAGE_RECORDS = 100_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#]*)/?([^#]*)")


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = PACKAGE_BYTES,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the smallest page ID gets the response record, and rows with a larger or null ID get revisit
    records. Duplicate rows are each written. A missing URL becomes `about:blank`, and other columns are ignored.
    Empty input produces no packages.

    Tasks write to a hidden staging directory. Only packages from task attempts that Spark accepted are committed.
    """
    spark = pages.sparkSession
    storage = Storage(spark)
    if storage.holds_files(output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    task_storage, output_dir = storage.for_tasks(), storage.qualify(output_dir)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with scratch_tables(spark) as store, storage.temporary_folder(
        output_dir
    ) as staging_dir:

        def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            for first_row in rows:
                name = f"{uuid.uuid4().hex}.wacz"
                with task_storage.create(join_path(staging_dir, name)) as file:
                    record_count = _write_package(
                        file, chain([first_row], rows), warc_date, package_bytes
                    )
                yield name, record_count

        def commit_packages(packages: Iterator[dict]) -> Iterator[tuple]:
            for name, record_count in map(itemgetter("name", "records"), packages):
                (fs, src), (_, dst) = (
                    task_storage.locate(join_path(root, name))
                    for root in (staging_dir, output_dir)
                )
                if fs.get_file_info(dst).type == FileType.NotFound:
                    fs.move(src, dst)
                yield (record_count,)

        payload = (
            coalesce(col("html").cast("string"), lit(""))
            .cast("binary")
            .alias("payload")
        )
        payloads = pages.select(
            col("page_id").cast("long"), col("url").cast("string"), payload
        )
        originals = store(_find_original_pages(payloads, min_revisit_bytes))
        candidates, non_candidates = split_by_bloom_filter(
            payloads, xxhash64("payload"), originals.select("hash")
        )
        joined = lookup_join(
            candidates.withColumn("digest", sha2("payload", 256)),
            originals.drop("hash"),
            "digest",
        )
        records = non_candidates.unionByName(
            joined.drop("digest"), allowMissingColumns=True
        )
        manifest = store(
            map_rows(records, write_partition, "name string, records long")
        )
        return (
            map_rows(manifest, commit_packages, "records long")
            .agg(zeroifnull(F.sum("records")))
            .first()[0]
        )


def _find_original_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the smallest page ID as `original_id` for each duplicated payload of at least `min_bytes`."""
    keys = sha2("payload", 256).alias("digest"), xxhash64("payload").alias("hash")
    payload_groups = pages.where(octet_length("payload") >= min_bytes).groupBy(*keys)
    payload_counts = payload_groups.agg(
        F.min("page_id").alias("original_id"), count("*").alias("copies")
    )
    return payload_counts.where(col("copies") > 1).drop("copies")


def _write_package(
    file: BinaryIO, rows: Iterator[dict], warc_date: str, package_bytes: int
) -> int:
    """Write rows until the package is full or the iterator is exhausted, and return the record count."""
    index = []
    page_list = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    digest = hashlib.sha256()
    offset = 0
    timestamp = re.sub(r"\D", "", warc_date)
    with zipfile.ZipFile(file, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
            for row in rows:
                record, entry = _build_record(row, warc_date)
                compressed = zlib.compressobj(1, wbits=zlib.MAX_WBITS | 16)
                compressed = compressed.compress(record) + compressed.flush()
                archive.write(compressed)
                digest.update(compressed)
                entry |= {
                    "filename": "data.warc.gz",
                    "offset": offset,
                    "length": len(compressed),
                }
                index.append(
                    f"{_to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}"
                )
                page_list.append(json.dumps({"url": entry["url"], "ts": warc_date}))
                offset += len(compressed)
                if offset >= package_bytes or len(index) >= _MAX_PACKAGE_RECORDS:
                    break
        resources = [
            _build_resource_entry("archive/data.warc.gz", digest.hexdigest(), offset)
        ]
        for path, lines in (
            ("indexes/index.cdxj", sorted(index)),
            ("pages/pages.jsonl", page_list),
        ):
            content = "\n".join([*lines, ""]).encode()
            package.writestr(path, content)
            resources.append(
                _build_resource_entry(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": warc_date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index)


def _build_record(row: dict, warc_date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its CDXJ index entry."""
    payload = row["payload"]
    url = quote(row["url"] or "about:blank", _URI_SAFE_CHARS)
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    is_revisit = row["original_id"] not in (None, row["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(row["page_id"], digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(row["original_id"], digest, warc_date)
            if is_revisit
            else None
        ),
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": "200",
        "digest": digest,
    }
    return (
        b"".join([f"WARC/1.1\r\n{warc_header}\r\n".encode(), block, b"\r\n\r\n"]),
        entry,
    )


def _make_record_id(page_id: int | None, digest: str, warc_date: str) -> str:
    """Build a deterministic record ID, so a task writing a revisit can reference the response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {warc_date}').urn}>"


def _to_surt_key(url: str) -> str:
    """Convert a URL to a SURT key with reversed host labels, e.g. `org,example)/path`."""
    match = _URL_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))})/{match[2]}".lstrip("!")
        if match
        else f"other:{url}"
    )


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }
