"""All pages and packages, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from quayside.llm import warc, zip_directory
from quayside.llm.web_archive import (
    read_index_entries,
    list_packages,
    read_packages,
    read_records,
    write_packages,
)
from tests.tables import assert_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_third_party_package(
    path, index_name, index_method=zipfile.ZIP_STORED, archive_method=zipfile.ZIP_STORED
):
    """Write a WACZ package as a third-party tool might, with plain WARC 1.0 records in two archives."""
    index_lines = [b"!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        for name in "ab":
            header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n urn:{name}\r\nContent-Length: 1\r\n\r\n"
            package.writestr(
                f"archive/{name}.warc", f"lead-in{header}{name}\r\n\r\n", archive_method
            )
            entry = {
                "url": f"urn:{name}",
                "filename": f"{name}.warc",
                "offset": "7",
                "length": str(len(header) + 5),
            }
            index_lines.append(
                f"urn:{name} 20260101000000 {json.dumps(entry)}".encode()
            )
        gzipped_index = b"".join(gzip.compress(line + b"\n") for line in index_lines)
        index = gzipped_index if index_name.endswith(".gz") else b"\n".join(index_lines)
        package.writestr(f"indexes/{index_name}", index, index_method)


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_when_comment_contains_eocd_signature(
    tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"small": b"abc", "größer": bytes(range(256)), "empty": b""}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(name, content)
    data = (tmp_path / "a.zip").read_bytes()
    assert (zip_directory.ZIP64_END_OF_CENTRAL_DIR.signature in data) == zip64
    assert {
        m.name: data[m.start : m.start + m.size]
        for m in zip_directory.members(pa.BufferReader(data))
    } == contents
    for corrupt_data in (b"", data[:-1], data[5:]):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.members(pa.BufferReader(corrupt_data)))


def test_round_trip_preserves_edge_case_pages(table, tmp_path, join_plan):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (3, "http://a/\r\nWARC-Type: x", warc_like_html),
        (2, None, warc_like_html),
        (None, "http://b/", warc_like_html),
        (4, "", None),
    ]
    pages += [
        (5, "http://c/é", ""),
        (-6, "http://d/", "x" * 3_000_000),
        (7, "http://e/", "same"),
        (7, "http://e/", "same"),
    ]
    refers_to = [2, None, 2, None, 4, None, None, None]
    records_df = read_packages(
        write_packages(
            table(pages, PAGE_SCHEMA), str(tmp_path / "an archive"), max_records=3
        )
    )
    payloads = [(html or "").encode() for *_, html in pages]
    expected = [
        (
            page[0],
            "revisit" if original_id else "response",
            original_id,
            len(payload),
            compute_digest(payload),
            None if original_id else payload,
        )
        for page, original_id, payload in zip(pages, refers_to, payloads)
    ]
    assert_rows(
        records_df.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ),
        expected,
    )
    records_by_page = {
        record.page_id: record for record in records_df.drop("payload").collect()
    }
    assert (
        records_by_page[3].refers_to_record == records_by_page[2].record_id
        and records_by_page[2].url == "about:blank"
    )


def test_writes_valid_wacz_and_ignores_uncommitted_packages(spark, table, tmp_path):
    pages_df = table(
        [(n, f"http://www.site.org/{n}", "tiny") for n in range(40)], PAGE_SCHEMA
    ).coalesce(1)
    write_packages(pages_df, str(tmp_path), min_revisit_bytes=5)
    with zipfile.ZipFile(next(tmp_path.glob("packages/*.wacz"))) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC-Type: response"
            )
            == 40
        )

    (tmp_path / "packages" / "lost-attempt.wacz").write_bytes(b"PK")
    entries_df = read_index_entries(list_packages(spark, str(tmp_path)), split_bytes=97)
    assert_rows(
        entries_df.select("url"), [(f"http://www.site.org/{n}",) for n in range(40)]
    )
    assert_rows(
        read_records(entries_df.filter("url like '%/17'")).select("page_id", "payload"),
        [(17, b"tiny")],
    )


def test_reads_third_party_packages_regardless_of_index_compression(spark, tmp_path):
    write_third_party_package(tmp_path / "plain.wacz", "index.cdxj")
    write_third_party_package(tmp_path / "gzip.wacz", "index.cdx.gz")
    write_third_party_package(
        tmp_path / "deflated.wacz", "index.cdx", zipfile.ZIP_DEFLATED
    )
    records_df = read_packages(list_packages(spark, str(tmp_path)))
    assert_rows(
        records_df.select("url", "payload"), [("urn:a", b"a"), ("urn:b", b"b")] * 3
    )


@pytest.mark.parametrize(
    ("index_name", "method"),
    [("notes.txt", zipfile.ZIP_STORED), ("index.cdx", zipfile.ZIP_DEFLATED)],
)
def test_missing_index_or_deflated_archive_fails_job(
    spark, tmp_path, index_name, method
):
    write_third_party_package(tmp_path / "a.wacz", index_name, archive_method=method)
    with pytest.raises(PythonException, match="stored archives with an index"):
        read_packages(list_packages(spark, str(tmp_path))).collect()


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")


def test_empty_input_writes_no_packages(table, tmp_path):
    assert_rows(
        read_packages(write_packages(table([], PAGE_SCHEMA), str(tmp_path))), []
    )
    assert not list(tmp_path.rglob("*.wacz"))
