"""Test WACZ archive round trips, and the ZIP directory reader against files written by `zipfile`."""

import gzip
import json
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from buyerlens.llm.queries import archived_pages
from buyerlens.llm.queries_sql import ARCHIVED_PAGES
from buyerlens.llm.warc_records import format_record, parse_record, payload_digest
from buyerlens.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from buyerlens.llm.zip_directory import ArchiveError, list_members, iter_member_lines
from buyerlens.support.bounded import create_local_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import generate_text, with_clashing_columns

# Synthetic payload that mimics the boundary between two WARC records.
FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"


def make_pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_warc_record(record_no: int) -> bytes:
    page = {
        "page_id": None,
        "url": f"http://a.org/{record_no}",
        "record_id": f"<urn:x:{record_no}>",
        "refers_to": None,
    }
    return format_record(
        page | {"payload": f"page {record_no}".encode()}, "2024-01-01T00:00:00Z"
    )


def write_third_party_package(path, compression=zipfile.ZIP_STORED) -> None:
    """Write a ZIP file with a gzipped WARC, a plain WARC and a gzipped index that is also ZIP-deflated."""
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, encode, record_nos in (
            ("a.warc.gz", gzip.compress, (1, 2)),
            ("bé.warc", bytes, (3, 4)),
        ):
            data = b""
            for record_no in record_nos:
                encoded = encode(make_warc_record(record_no))
                index_entry = {
                    "url": f"http://a.org/{record_no}",
                    "filename": name,
                    "offset": str(len(data)),
                    "length": len(encoded),
                }
                index_lines.append(
                    f"org,a)/{record_no} 20240101000000 {json.dumps(index_entry)}\n".encode()
                )
                data += encoded
            package.writestr(f"archive/{name}", data, compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(300_000, 1)
    rows = [
        (1, "http://a.org/1", "same"),
        (10, "http://a.org/ x\r\nWARC-Type: revisit", "same"),
        (9, None, "same"),
        (None, "", "same"),
        (2, "http://a.org/é", None),
        (3, "http://a.org/3", ""),
        (4, "http://a.org/4", FAKE_HEADER_PAYLOAD),
        *[(5, "http://a.org/5", long_text)] * 2,
    ]
    archives = write_archives(
        with_clashing_columns(make_pages(spark, rows)),
        str(tmp_path / "a b"),
        package_bytes=600,
    )
    actual = resolve_revisits(read_records(read_index(archives)), "page_id", "payload")
    assert_rows_equal(
        actual.selectExpr(
            "page_id",
            "url",
            "record_type",
            "original.page_id",
            "string(original.payload)",
        ),
        [
            ("1", "http://a.org/1", "revisit", "10", "same"),
            (
                "10",
                "http://a.org/%20x%0D%0AWARC-Type:%20revisit",
                "response",
                "10",
                "same",
            ),
            ("9", None, "revisit", "10", "same"),
            (None, None, "revisit", "10", "same"),
            ("2", "http://a.org/é", "revisit", "3", ""),
            ("3", "http://a.org/3", "response", "3", ""),
            ("4", "http://a.org/4", "response", "4", FAKE_HEADER_PAYLOAD),
            *[("5", "http://a.org/5", "response", "5", long_text)] * 2,
        ],
    )
    packages = list((tmp_path / "a b").glob("*.wacz"))
    assert len(packages) > 2 and all(
        zipfile.ZipFile(path).testzip() is None for path in packages
    )


def test_small_payloads_are_not_deduplicated_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    write_archives(
        make_pages(
            spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
        ),
        str(tmp_path),
        None,
        3,
    )
    shutil.copy(next(tmp_path.glob("*.wacz")), tmp_path / "uncommitted.wacz")
    actual = read_records(read_index(list_archives(spark, str(tmp_path)))).select(
        "page_id", "record_type"
    )
    assert_rows_equal(
        actual,
        [("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response")],
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_each_member(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "p.zip")
    data = (tmp_path / "p.zip").read_bytes()
    _, plain_warc, index = list_members(file := pa.BufferReader(data))

    assert (b"PK\x06\x06" in data) == zip64
    assert (plain_warc.name, data[plain_warc.start :][: plain_warc.size]) == (
        "archive/bé.warc",
        make_warc_record(3) + make_warc_record(4),
    )
    assert len(list(iter_member_lines(file, index))) == 5
    for size in (0, 3, len(data) - 40):
        with pytest.raises(ArchiveError):
            list_members(pa.BufferReader(data[:size]))


def test_reads_selected_records_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "p q.wacz")
    index = read_index(list_archives(spark, str(tmp_path))).filter("url RLIKE '[24]$'")
    assert sorted(bytes(row.payload) for row in read_records(index).collect()) == [
        b"page 2",
        b"page 4",
    ]


def test_deflated_archive_member_raises_with_package_name(spark, tmp_path):
    write_third_party_package(tmp_path / "squeezed.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="squeezed.zip: No stored member"):
        read_index(list_archives(spark, str(tmp_path))).collect()


def test_corrupt_records_raise():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    # Deliberately corrupt records: digest mismatch, truncated, and not WARC.
    for corrupt_record in (
        make_warc_record(1).replace(b"page 1", b"page 2"),
        make_warc_record(1)[:-8],
        b"HTTP/1.1 200 OK\r\n\r\n",
    ):
        with pytest.raises(ArchiveError):
            parse_record(corrupt_record)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        read_records(
            read_index(write_archives(make_pages(spark, []), str(tmp_path)))
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(archived_pages(spark, medium_data), ARCHIVED_PAGES, medium_data)
