"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

There are three steps, each producing a DataFrame: list the members from the ZIP central directories, get the records'
byte ranges from the CDXJ indexes, and fetch the records with range reads. Filter the index first to fetch a subset.
Packages, indexes and archives of any size are distributed across tasks.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    from_json,
    greatest,
    inline,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    some,
    when,
    zeroifnull,
)

from cartlake.llm.batches import map_rows
from cartlake.llm.zip_directory import (
    DEFLATED,
    STORED,
    inflate,
    read_chunks,
    read_members,
)
from cartlake.operators.joins import lookup_join
from cartlake.session import get_conf_bytes
from cartlake.sources.storage import Storage
from cartlake.sources.task_files import TaskFileSystem
from cartlake.workspace import pin_as_table

INDEX_SLICE_BYTES = 16 << 20

# Records at most _NEAR_BYTES apart are coalesced into a single read of up to _READ_BYTES.
_NEAR_BYTES, _READ_BYTES = 64 << 10, 4 << 20

_INDEX_ENTRY_SCHEMA = "url string, filename string, offset string, length string, mime string, status string, digest string"
_RECORD_SCHEMA = """package string, offset long, record_type string, record_id string, target_uri string, refers_to string,
    warc_headers string, http_headers string, payload binary"""


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of the `.wacz` and `.zip` files at `path`: `package`, `name`, `method`, `offset`, `length`."""
    files = Storage(spark).for_tasks()

    def iter_members(rows: Iterator[dict]) -> Iterator[tuple]:
        for package in map(itemgetter("path"), rows):
            with _open_package(files, package) as file:
                yield from ((package, *member) for member in read_members(file))

    packages = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.{wacz,zip}")
        .select("path")
    )
    schema = "package string, name string, method int, offset long, length long"
    return pin_as_table(map_rows(packages, iter_members, schema))


def read_index(members: DataFrame, slice_bytes: int = INDEX_SLICE_BYTES) -> DataFrame:
    """Return one row per indexed record: `package`, `offset`, `length`, `url`, `mime`, `status` and `digest`.

    Offsets are relative to the start of the package. Uncompressed indexes are split across tasks in slices of
    `slice_bytes`; compressed indexes are not splittable. The job fails if a package has archives but no index, or if
    an entry does not point into an archive that uses the ZIP `STORED` method.
    """
    spark = members.sparkSession
    files = Storage(spark).for_tasks()
    is_index = col("name").rlike(r"^indexes/.*\.cdxj?(\.gz)?$")
    is_archive = col("name").rlike(r"^archive/.*\.warc(\.gz)?$")
    index_status = members.groupBy("package").agg(
        (some(is_archive) & ~some(is_index)).alias("lacks_index")
    )
    if unindexed := index_status.where("lacks_index").first():
        raise ValueError(f"{unindexed['package']} has no index")

    def read_slices(rows: Iterator[dict]) -> Iterator[tuple]:
        for index_slice in rows:
            with _open_package(files, index_slice["package"]) as file:
                yield from (
                    (index_slice["package"], line)
                    for line in _read_index_lines(file, index_slice, slice_bytes)
                )

    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    last_byte = when(is_splittable, greatest(col("length") - 1, lit(0))).otherwise(0)
    slices = members.where(is_index).withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(slice_bytes)))
    )
    slices = slices.repartition(
        max(min(slices.count(), 4 * spark.sparkContext.defaultParallelism), 1)
    )

    line = col("line").cast("string")
    entry_lines = map_rows(slices, read_slices, "package string, line binary").where(
        line.rlike(r"^[^!\s]")
    )
    entries = entry_lines.select(
        "package",
        inline(
            array(from_json(regexp_extract(line, r" (\{.*)", 1), _INDEX_ENTRY_SCHEMA))
        ),
    )
    archives = members.where(is_archive & (col("method") == STORED)).select(
        "package",
        regexp_replace("name", "^archive/", "").alias("filename"),
        col("offset").alias("origin"),
        col("length").alias("size"),
    )
    offset = col("offset").try_cast("long")
    length = col("length").try_cast("long")
    error = raise_error(
        format_string("%s indexes a record outside its stored archives", "package")
    )
    abs_offset = when(
        (offset >= 0) & (offset + length <= col("size")), col("origin") + offset
    ).otherwise(error)
    index_df = lookup_join(entries, archives, ["package", "filename"]).withColumns(
        {"offset": abs_offset, "length": length}
    )
    return pin_as_table(
        index_df.select(
            "package", "offset", "length", "url", "mime", "status", "digest"
        )
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record at each indexed `package`, `offset` and `length`, returning its header text and `payload`.

    The payload is the dechunked body for HTTP records and empty for revisit records. Missing headers are null.
    A corrupt or truncated record fails the job with an error that names its package.
    """
    spark = index_df.sparkSession
    files = Storage(spark).for_tasks()

    def fetch_records(entries: Iterator[dict]) -> Iterator[tuple]:
        for package, package_entries in groupby(entries, itemgetter("package")):
            with _open_package(files, package) as file:
                for group in _group_nearby_ranges(package_entries):
                    start = group[0]["offset"]
                    content = file.read_at(
                        max(entry["offset"] + entry["length"] for entry in group)
                        - start,
                        start,
                    )
                    for offset, length in map(itemgetter("offset", "length"), group):
                        yield package, offset, *parse_record(
                            content[offset - start : offset - start + length]
                        )

    # Derive the partition count from the record bytes to read; Spark would otherwise use the much smaller index size.
    total_bytes = index_df.agg(zeroifnull(F.sum("length"))).first()[0]
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_partitions = (
        total_bytes // max_partition_bytes + spark.sparkContext.defaultParallelism
    )
    ranges_df = index_df.select("package", "offset", "length").repartitionByRange(
        num_partitions, "package", "offset"
    )
    return map_rows(
        ranges_df.sortWithinPartitions("package", "offset"),
        fetch_records,
        _RECORD_SCHEMA,
    )


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records at `path` with `read_records`. The result is empty if there are no packages."""
    return read_records(read_index(list_members(spark, path)))


def parse_record(content: bytes) -> tuple:
    """Parse a plain or gzipped record into (type, ID, target URI, refers-to ID, WARC headers, HTTP headers, payload)."""
    head, _, rest = (
        gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
    ).partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("the index points at something that is not a WARC record")
    warc_headers = head.decode(errors="replace")
    fields = _parse_headers(warc_headers)
    length = int(fields.get("content-length", -1))
    if not 0 <= length <= len(rest):
        raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
    http_headers, payload = None, rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = head.decode("latin-1")
        if (
            b"chunked" in head.lower()
            and "chunked"
            in _parse_headers(http_headers).get("transfer-encoding", "").lower()
        ):
            payload = _decode_chunked_body(payload)
    header_values = map(
        fields.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    return *header_values, warc_headers, http_headers, payload


@contextmanager
def _open_package(files: TaskFileSystem, package: str) -> Iterator[NativeFile]:
    with files.open(package) as file:
        try:
            yield file
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{package} is damaged: {error}") from error


def _read_index_lines(
    file: NativeFile, index_slice: dict, slice_bytes: int
) -> Iterator[bytes]:
    """Yield the index lines that start within the given slice."""
    chunks = read_chunks(
        file,
        index_slice["offset"] + max(index_slice["start"] - 1, 0),
        index_slice["offset"] + index_slice["length"],
    )
    is_gzipped = index_slice["name"].endswith(".gz")
    if index_slice["method"] == STORED and not is_gzipped:
        # Reading starts one byte early, so everything before the first newline belongs to the previous slice.
        position = max(index_slice["start"] - 1, 0)
        for line in _iter_lines(chunks):
            if position >= index_slice["start"] + slice_bytes:
                return
            if position >= index_slice["start"]:
                yield line
            position += len(line) + 1
    elif index_slice["method"] in (STORED, DEFLATED):
        chunks = (
            inflate(chunks, gzip=False) if index_slice["method"] == DEFLATED else chunks
        )
        yield from _iter_lines(inflate(chunks, gzip=True) if is_gzipped else chunks)
    else:
        raise ValueError(
            f"{index_slice['name']} is compressed by the unknown method {index_slice['method']}"
        )


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _group_nearby_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    group = []
    for entry in entries:
        if group:
            gap = entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                gap > _NEAR_BYTES
                or entry["offset"] + entry["length"] - group[0]["offset"] > _READ_BYTES
            ):
                yield group
                group = []
        group.append(entry)
    yield group


def _parse_headers(headers: str) -> dict[str, str]:
    unfolded = headers.replace("\r\n ", " ").replace("\r\n\t", " ")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in unfolded.split("\r\n"))
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body that fails to parse is returned unchanged.
    """
    chunks, pos = [], 0
    try:
        while size := int(
            body[pos : (line_end := body.index(b"\r\n", pos))]
            .partition(b";")[0]
            .lstrip(b"-"),
            16,
        ):
            chunks.append(body[line_end + 2 : line_end + 2 + size])
            pos = line_end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)
