"""Read and write WACZ web archive packages (ZIP files) directly from executors.

A package stores WARC files without ZIP compression under ``archive/`` and their CDXJ indexes under
``indexes/``. Reading has three steps, each returning a DataFrame that can be filtered before the next:
list the members of each package, parse the index entries, and fetch the records at those byte ranges.
Packages are never extracted, and a large package is read in parallel by many tasks.
"""

from __future__ import annotations

import hashlib
import io
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    floor,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from quayside.filesystem import exists, qualify_path
from quayside.llm import warc, zip_directory
from quayside.llm.batches import slice_batches, flat_map, iter_rows
from quayside.llm.joins import skew_aware_join
from quayside.sources.parquet import read_table, store

PACKAGES_SCHEMA = "path string, n_records bigint"
INDEXES_SCHEMA = (
    "path string, member struct<name: string, method: int, start: bigint, size: bigint>, "
    "archives map<string, array<bigint>>"
)
ENTRIES_SCHEMA = (
    "path string, start bigint, size bigint, url string, timestamp string, mime string"
)
RECORDS_SCHEMA = (
    "page_id bigint, record_id string, record_type string, url string, captured_at string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)

MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 100_000
INDEX_SPLIT_BYTES = 8 << 20
RANGE_READ_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def plan_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Build captures, marking duplicates of at least ``min_revisit_bytes`` as revisits of the smallest ``page_id``."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    captures_df = captures_df.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates_df = (
        captures_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    is_revisit = col("n_pages").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    refers_to = when(is_revisit, col("first_id"))
    return skew_aware_join(
        captures_df,
        duplicates_df,
        ["digest"],
        spread=["page_id", "url"],
        weight="n_pages",
    ).select(
        "page_id",
        "url",
        "payload",
        is_revisit.alias("is_revisit"),
        refers_to.alias("refers_to"),
    )


def _surt_key(uri: str) -> str:
    """Return the SURT index key: the URL with its host labels reversed, so that a site's pages sort together."""
    host, _, url_path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{url_path}"


def _write_package(
    path: str, captures: Iterable[warc.Capture], captured_at: datetime, max_records: int
) -> int:
    """Stream captures into one package up to its record or size limit, and return the number written."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    checksum = hashlib.sha256()
    size = 0
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(posixpath.dirname(fs_path))
    with fs.open_output_stream(
        fs_path, buffer_size=RANGE_READ_BYTES
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
            for capture in captures:
                uri, digest = warc.escape_target_uri(capture.url), warc.payload_digest(
                    capture.payload
                )
                record = warc.serialize_capture(capture, digest, warc_date)
                entry = {
                    "url": uri,
                    "mime": "warc/revisit" if capture.is_revisit else "text/html",
                    "status": 200,
                }
                entry |= {
                    "digest": digest,
                    "length": len(record),
                    "offset": size,
                    "filename": "data.warc.gz",
                }
                index_lines.append(
                    f"{_surt_key(uri)} {cdx_timestamp} {json.dumps(entry)}"
                )
                page_lines.append(json.dumps({"url": uri, "ts": warc_date}))
                checksum.update(record)
                size += archive.write(record)
                if len(index_lines) == max_records or size >= MAX_PACKAGE_BYTES:
                    break
        member_stats = {"archive/data.warc.gz": (checksum, size)}
        for name, lines in {
            "indexes/index.cdx": sorted(index_lines),
            "pages/pages.jsonl": page_lines,
        }.items():
            package.writestr(name, data := "\n".join([*lines, ""]).encode())
            member_stats[name] = hashlib.sha256(data), len(data)
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": n_bytes,
            }
            for name, (hasher, n_bytes) in member_stats.items()
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_records: int = MAX_PACKAGE_RECORDS,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the package manifest.

    Each task attempt writes uniquely named files, and Spark commits the paths from successful attempts
    to ``output_dir/manifest``. Orphaned files from a lost executor are therefore never read.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and pages are never
    truncated. Null ids sort last. Duplicate rows each get a record, and all are responses if they tie
    for the smallest id. Other columns are ignored, and empty input produces no packages.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = map(warc.Capture._make, iter_rows(slice_batches(batches, "payload")))
        for first_capture in captures:
            path = f"{output_dir}/packages/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                path, chain([first_capture], captures), captured_at_utc, max_records
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    return store(
        plan_revisits(pages, min_revisit_bytes).mapInArrow(
            write_partition, PACKAGES_SCHEMA
        ),
        f"{output_dir}/manifest",
    )


def list_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """List each package ``path`` from the directory's manifest, falling back to a recursive ``.wacz`` file listing."""
    if exists(spark, f"{base_dir}/manifest"):
        return read_table(spark, f"{base_dir}/manifest", PACKAGES_SCHEMA).select("path")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(base_dir).select("path")


def locate_indexes(packages: DataFrame) -> DataFrame:
    """Return the index members of each distinct package, with the byte ranges of that package's archives.

    The job fails if a package is corrupt, has archives but no index, or applies ZIP compression to its archives.
    """

    def list_indexes(path: str) -> Iterator[tuple]:
        with _open_input_file(path) as file:
            members = list(zip_directory.members(file))
        archives = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if (
            any(archive.method != zip_directory.STORED for archive in archives)
            or archives
            and not indexes
        ):
            raise ValueError(
                f"{path}: records can be read in place only from stored archives with an index"
            )
        archive_ranges = {
            archive.name.removeprefix("archive/"): [archive.start, archive.size]
            for archive in archives
        }
        return (
            (path, index._asdict(), archive_ranges) for index in indexes if index.size
        )

    paths_df = (
        packages.select("path")
        .dropna()
        .repartition(packages.sparkSession.sparkContext.defaultParallelism, "path")
    )
    return flat_map(paths_df.distinct(), list_indexes, INDEXES_SCHEMA)


def _read_plain_lines(
    file: pa.NativeFile, member: zip_directory.ZipMember, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines of an uncompressed member that begin in the byte range ``[start, end)``."""
    position = max(start - 1, 0)
    stream = io.BufferedReader(
        file.get_stream(member.start + position, member.size - position),
        RANGE_READ_BYTES,
    )
    position += len(stream.readline()) if start else 0
    while position < end and (line := stream.readline()):
        position += len(line)
        yield line


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate or gzip streams into chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk, RANGE_READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("a compressed index is cut short")


def _read_compressed_lines(
    file: pa.NativeFile, member: zip_directory.ZipMember
) -> Iterator[bytes]:
    stream = file.get_stream(member.start, member.size)
    chunks = iter(lambda: stream.read(RANGE_READ_BYTES), b"")
    partial_line = b""
    chunks = (
        chunks
        if member.method == zip_directory.STORED
        else _decompress_chunks(chunks, -zlib.MAX_WBITS)
    )
    for chunk in (
        _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def read_index_entries(
    packages: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES
) -> DataFrame:
    """Return each indexed record's ``url``, ``timestamp`` and ``mime``, and its ``start`` and ``size`` in ``path``.

    Uncompressed indexes are read in splits. Compressed indexes are not splittable, so each is streamed by one task.
    """

    def parse_index_split(
        path: str, member: dict, archives: list, split_start: int | None
    ) -> Iterator[tuple]:
        index = zip_directory.ZipMember(**member)
        archive_ranges = dict(archives)
        with _open_input_file(path) as file:
            if split_start is None:
                lines = _read_compressed_lines(file, index)
            else:
                lines = _read_plain_lines(
                    file, index, split_start, split_start + split_bytes
                )
            for line in filter(bytes.strip, lines):
                if line.startswith((b"!", b"@")):
                    continue
                _, timestamp, entry_json = line.decode().split(" ", 2)
                entry = json.loads(entry_json)
                offset, length = int(entry["offset"]), int(entry["length"])
                archive_start, archive_size = archive_ranges.get(
                    entry["filename"].removeprefix("archive/"), (0, 0)
                )
                if not 0 <= offset < offset + length <= archive_size:
                    raise ValueError(
                        f"{path}: {index.name} points outside the archive {entry['filename']}"
                    )
                yield path, archive_start + offset, length, entry.get(
                    "url"
                ), timestamp, entry.get("mime")

    is_splittable = (col("member.method") == zip_directory.STORED) & ~col(
        "member.name"
    ).endswith(".gz")
    split_starts = when(
        is_splittable, sequence(lit(0), col("member.size") - 1, lit(split_bytes))
    )
    splits_df = locate_indexes(packages).withColumn(
        "split", explode_outer(split_starts)
    )
    n_tasks = packages.sparkSession.sparkContext.defaultParallelism
    return flat_map(
        splits_df.repartition(n_tasks, "path", "member", "split"),
        parse_index_split,
        ENTRIES_SCHEMA,
    )


def read_records(entries: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Read the WARC record for each index entry, returning the columns of :class:`warc.Record`.

    Records that start in the same 1 MiB block are coalesced into one range read. Entries are far smaller
    than their records, so the task count is set explicitly. It defaults to ``spark.sql.shuffle.partitions``.
    """

    def read_block(path: str, byte_ranges: list[dict]) -> Iterator[warc.Record]:
        read_start = byte_ranges[0]["start"]
        read_end = max(entry["start"] + entry["size"] for entry in byte_ranges)
        with _open_input_file(path) as file:
            data = file.read_at(read_end - read_start, read_start)
        for entry in byte_ranges:
            offset = entry["start"] - read_start
            yield warc.parse_record(data[offset : offset + entry["size"]])

    n_tasks = n_tasks or int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_reads_df = (
        entries.select(
            "path",
            "start",
            "size",
            floor(col("start") / RANGE_READ_BYTES).alias("stretch"),
        )
        .repartition(n_tasks, "path", "stretch")
        .groupBy("path", "stretch")
        .agg(sort_array(collect_set(struct("start", "size"))).alias("wanted"))
    )
    return flat_map(range_reads_df.select("path", "wanted"), read_block, RECORDS_SCHEMA)


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all indexed records from the packages in the ``path`` column, skipping null and duplicate paths."""
    return read_records(read_index_entries(packages))
