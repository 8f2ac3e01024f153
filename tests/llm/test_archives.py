import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull

from cartlake.llm import archive_reader
from cartlake.llm.archive_reader import (
    list_members,
    parse_record,
    read_index,
    read_packages,
    read_records,
)
from cartlake.llm.archive_writer import write_packages
from cartlake.llm.zip_directory import read_members
from tests.comparing import assert_rows_equal
from tests.llm.texts import with_conflicting_columns


def make_zip(members, deflated=(), comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_warc_record(body, http_header="HTTP/1.1 200 OK"):
    block = f"{http_header}\r\n\r\n".encode() + body
    header = f"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_index_line(url, filename, offset, length):
    entry = {"url": url, "filename": filename, "offset": str(offset), "length": length}
    return f"key 2024 {json.dumps(entry)}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_externally_written_zip(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    members = {"empty": b"", "large/é": b"PK\x05\x06" * 30, "small": b"abc"}
    zip_bytes = make_zip(
        members, comment=b"PK\x05\x06 looks like the end of the directory"
    )
    assert (b"PK\x06\x06" in zip_bytes) == zip64
    entries = read_members(pa.BufferReader(zip_bytes))
    actual = {
        name: zip_bytes[offset : offset + length] for name, _, offset, length in entries
    }
    assert actual == members


@pytest.mark.parametrize("cut", [slice(0), slice(-5), slice(40, None)])
def test_rejects_truncated_zip(cut):
    with pytest.raises(ValueError, match="ZIP"):
        list(read_members(pa.BufferReader(make_zip({"a": b"x" * 99})[cut])))


@pytest.mark.parametrize("slice_bytes", [1, 3, 4, 5, 100])
def test_reads_each_index_line_exactly_once_across_splits(slice_bytes):
    lines = [b"abc", b"defg", b"h", b"ijklmnopq"]
    index = b"\n".join(lines)
    file = pa.BufferReader(b"before" + index + b"after")
    member = {"name": "indexes/a.cdx", "method": 0, "offset": 6, "length": len(index)}
    splits = ({**member, "start": start} for start in range(0, len(index), slice_bytes))
    assert [
        line
        for split in splits
        for line in archive_reader._read_index_lines(file, split, slice_bytes)
    ] == lines


def test_decodes_chunked_payloads_and_rejects_truncated_records():
    chunked_header = "HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked"
    assert (
        parse_record(
            make_warc_record(b"2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n", chunked_header)
        )[-1]
        == b"abc"
    )
    assert (
        parse_record(make_warc_record(b"<p>plain\r\n", chunked_header))[-1]
        == b"<p>plain\r\n"
    )
    with pytest.raises(ValueError, match="cut short"):
        parse_record(make_warc_record(b"0123456789")[:-8])


def test_reads_plain_and_gzipped_archives_with_mixed_index_formats(spark, tmp_path):
    plain = [make_warc_record(b"one"), make_warc_record(b"two\r\n\r\n")]
    gzipped = gzip.compress(make_warc_record(b"three"))
    members = {
        "archive/a.warc": b"".join(plain),
        "archive/b.warc.gz": gzipped,
        "indexes/first.cdx": b"!meta 0 {}\n"
        + make_index_line("1", "a.warc", 0, len(plain[0])),
        "indexes/rest.cdx.gz": gzip.compress(
            make_index_line("2", "a.warc", *map(len, plain))
        )
        + gzip.compress(make_index_line("3", "b.warc.gz", 0, len(gzipped))),
    }
    (tmp_path / "a crawl 100%.wacz").write_bytes(
        make_zip(members, deflated=["indexes/first.cdx"])
    )
    index_df = read_index(list_members(spark, str(tmp_path)))
    assert_rows_equal(
        read_records(index_df).select("payload"),
        [(b"one",), (b"two\r\n\r\n",), (b"three",)],
    )
    assert_rows_equal(
        read_records(index_df.where("url = '3'")).select("payload"), [(b"three",)]
    )


def test_raises_on_package_without_index(spark, tmp_path):
    (tmp_path / "bare.zip").write_bytes(
        make_zip({"archive/a.warc": make_warc_record(b"lost")})
    )
    with pytest.raises(ValueError, match="bare.zip has no index"):
        read_packages(spark, str(tmp_path))


def test_pages_round_trip_through_packages_readable_by_standard_tools(spark, tmp_path):
    duplicate_html = "é" * 50
    output_dir = tmp_path / "archives"
    htmls = [
        None,
        "",
        "short",
        "short",
        duplicate_html,
        "WARC/1.1\r\n\r\n\0😀",
        "long " * 400_000,
    ]
    rows = [
        (page_id, f"https://example.com/{page_id} \r\nX: y", html)
        for page_id, html in enumerate(htmls)
    ]
    duplicates = [
        (8, None, duplicate_html),
        (8, None, duplicate_html),
        (None, None, duplicate_html),
    ]
    df = spark.createDataFrame(
        rows + duplicates, "page_id long, url string, html string"
    ).coalesce(1)
    pages_df = with_conflicting_columns(df, "digest")
    assert write_packages(pages_df, str(output_dir), package_bytes=1_000) == 10

    records_df = read_records(
        read_index(list_members(spark, str(output_dir)), slice_bytes=300)
    )
    expected = [("response", (html or "").encode(), True) for html in htmls] + [
        ("revisit", b"", False)
    ] * 3
    assert_rows_equal(
        records_df.select("record_type", "payload", isnull("refers_to")), expected
    )
    assert len(list(output_dir.iterdir())) > 2
    for package in map(zipfile.ZipFile, output_dir.iterdir()):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
    with pytest.raises(FileExistsError):
        write_packages(pages_df, str(output_dir))
