"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package contains uncompressed ``archive/*.warc.gz`` members, in which each record is gzipped separately, and CDXJ
indexes under ``indexes/*`` with each record's offset and length. Any record can therefore be fetched with a single
range read. Executors access the files through Arrow file systems, which support shared mounts, HDFS and the common
object stores.
"""

import gzip
import hashlib
import itertools
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    floor,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.llm.arrays import CHUNK_BYTES
from buyerlens.llm.tables import null_safe_join, with_lookup
from buyerlens.llm.warc_records import REVISIT, format_record, parse_record, target_uri
from buyerlens.llm.zip_directory import (
    STORED,
    ArchiveError,
    list_members,
    iter_member_lines,
    read_range,
)
from buyerlens.support import files

# A package's index is sorted in memory, so cap its record count as well as its size in bytes.
RECORDS_PER_PACKAGE = 100_000
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
# Records that start in the same byte range of this size are coalesced into one read.
_RANGE_READ_BYTES = 2**20

_TEXT_FIELDS = (
    "archive",
    "record_id",
    "record_type",
    "date",
    "url",
    "page_id",
    "refers_to",
    "payload_digest",
)
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _TEXT_FIELDS),
        ("start", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_file_system(archive)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"Cannot read {archive}: {error}") from error


def _write_package(
    archive: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> int:
    """Write pages until the iterator is exhausted or the package is full, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All pages"})
    ]
    file_system, path = _resolve_file_system(archive)
    with file_system.open_output_stream(
        path, buffer_size=CHUNK_BYTES
    ) as out, zipfile.ZipFile(out, "w") as package:
        size, checksum = 0, hashlib.sha256()
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for page in pages:
                url = target_uri(page["url"])
                record = gzip.compress(
                    format_record(page, date), compresslevel=3, mtime=0
                )
                member.write(record)
                checksum.update(record)
                entry = {
                    "url": url,
                    "filename": "data.warc.gz",
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}"
                )
                page_lines.append(json.dumps({"url": url, "ts": date}))
                size += len(record)
                if size >= package_bytes or len(index_lines) >= RECORDS_PER_PACKAGE:
                    break
        resources = [
            _resource_descriptor("archive/data.warc.gz", size, checksum.hexdigest())
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            data = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(zipfile.ZipInfo(name), data)
            resources.append(
                _resource_descriptor(name, len(data), hashlib.sha256(data).hexdigest())
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _surt_key(url: str) -> str:
    """Return the URL's SURT index key, such as ``org,example)/a``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task produces the same record IDs."""
    digest = md5(to_json(array(*parts)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to packages in a new folder, and return each package's ``archive`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest key is written as a response and the others as revisits of it. Null keys sort
    first, and duplicate rows produce duplicate records. Null keys and null or empty URLs are read back as null.

    Each task attempt writes to new file names, and the folder's ``manifest`` table lists only the packages from
    attempts that Spark committed. Orphaned files from a lost executor are therefore never read.
    """
    spark = pages.sparkSession
    folder, captured_at_utc = files.qualify_path(spark, folder), (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)
    payload = coalesce(col(html_col), lit("")).cast("binary")
    rows = pages.select(
        col(key_col).alias("key"),
        make_valid_utf8(url_col).alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumns(
        {"content": sha2("payload", 256), "page_id": col("key").cast("string")}
    )
    rows = rows.withColumn(
        "record_id", _record_id(col("page_id"), col("url"), col("content"))
    )
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("key", "record_id"))["record_id"].alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records = null_safe_join(rows, originals.hint("shuffle_hash"), ["content"], "left")
    records = records.selectExpr(
        "page_id",
        "url",
        "payload",
        "record_id",
        "nullif(original, record_id) AS refers_to",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in batches
            for i in range(0, len(batch), 64)
            for page in batch[i : i + 64].to_pylist()
        )
        for first_page in page_iter:
            archive = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                archive,
                itertools.chain([first_page], page_iter),
                captured_at_utc,
                package_bytes,
            )
            yield pa.record_batch(
                {"name": [archive.rpartition("/")[2]], "records": [count]}
            )

    records.mapInArrow(write_partition, "name string, records long").write.parquet(
        f"{folder}/manifest"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the packages in a folder's manifest, falling back to a recursive search for ``.wacz`` and ``.zip`` files."""
    if files.exists(spark, f"{folder}/manifest"):
        manifest = spark.read.parquet(f"{folder}/manifest")
        return manifest.select(
            concat(lit(f"{files.qualify_path(spark, folder)}/"), "name").alias(
                "archive"
            ),
            "records",
        )
    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return archive_files.select(col("path").alias("archive"))


def _read_index_entries(archive: str) -> Iterator[dict]:
    with _open_archive(archive) as file:
        members = list_members(file)
        warcs = {
            member.name.removeprefix("archive/"): member
            for member in members
            if member.name.endswith(_WARC_SUFFIXES)
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if warcs and not indexes:
            raise ArchiveError("The package has no index")
        for line in itertools.chain.from_iterable(
            iter_member_lines(file, index) for index in indexes
        ):
            if line.startswith(b"!meta "):
                continue
            entry = json.loads(line.split(b" ", 2)[-1])
            member, offset, length = (
                warcs.get(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if (
                member is None
                or member.method != STORED
                or not 0 <= offset <= member.size - length
            ):
                raise ArchiveError(
                    f"No stored member {entry['filename']} has a record at {offset}"
                )
            yield {
                "archive": archive,
                "url": entry.get("url"),
                "start": member.start + offset,
                "length": length,
            }


def read_index(archives: DataFrame) -> DataFrame:
    """Return each indexed record's ``archive``, ``url`` and byte range (``start``, ``length``) in that file, without
    reading any records.

    Filter the result to read a subset of the records. Null and duplicate archive paths are skipped, and a corrupt
    package fails the job with an error that names it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["archive"].to_pylist()
            for entry in _read_index_entries(path)
        )
        for chunk in itertools.batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), _INDEX_ENTRY_SCHEMA)

    # The rows are tiny but expensive to process, so adaptive query execution must not coalesce their partitions.
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def _read_record_batches(archive: str, spans: list[dict]) -> Iterator[pa.RecordBatch]:
    start = spans[0]["start"]
    end = max(span["start"] + span["length"] for span in spans)
    with _open_archive(archive) as file:
        data, records, batch_bytes = read_range(file, start, end - start), [], 0
        for span in spans:
            record = parse_record(
                data[span["start"] - start : span["start"] - start + span["length"]]
            )
            records.append(record | {"archive": archive, "start": span["start"]})
            batch_bytes += len(record["payload"] or b"")
            if batch_bytes >= CHUNK_BYTES or span is spans[-1]:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, batch_bytes = [], 0


def read_records(index: DataFrame) -> DataFrame:
    """Range-read each distinct record listed by ``read_index``. Even a single package is distributed across tasks.

    Returns ``archive``, ``start``, ``record_id``, ``record_type``, ``date``, ``url``, ``page_id``, ``refers_to`` (a
    record ID), ``payload_digest`` and ``payload``, which is null for a revisit.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, spans in zip(batch["archive"], batch["places"]):
                yield from _read_record_batches(archive.as_py(), spans.as_py())

    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select(
            "archive",
            "start",
            "length",
            floor(col("start") / _RANGE_READ_BYTES).alias("stretch"),
        )
        .dropna()
        .repartition(num_partitions, "archive", "stretch")
        .groupBy("archive", "stretch")
        .agg(sort_array(collect_set(struct("start", "length"))).alias("places"))
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the referenced record for a revisit, or from the record itself
    otherwise.

    The struct is null for a revisit whose original is not in ``records``. The input is scanned twice, so materialize
    it first.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    originals = (
        records.where(~is_revisit)
        .groupBy("record_id")
        .agg(first(struct(*columns)).alias("values"))
    )
    lookup_key = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    return with_lookup(
        records, lookup_key, originals, lambda match: {"original": match["values"]}
    )
