"""Convert legacy ARC archives to WARC, and read WARC files.

Each file is streamed twice, by a single task per pass: first to compute payload digests, then to
write the WARC output. Between the passes, the cluster identifies duplicate payloads. Only the
digest index is shuffled, never the payloads.
"""

import gzip
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    min_by,
    struct,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.documents import materialize_with_cleanup
from shoptrail.llm.shared_files import (
    create_output_folder,
    create_file,
    list_files,
    open_file,
)
from shoptrail.llm.web_records import (
    ArchiveReader,
    ArcRecord,
    iter_arc_records,
    compute_digest,
    split_http,
    serialize_warc_record,
    iter_warc_records,
)
from shoptrail.operators.skew import skew_join
from shoptrail.sources import files

_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps ARC header fields to WARC headers. Fields with no WARC equivalent become extension headers.
_ARC_TO_WARC_HEADERS = {
    "ip": "WARC-IP-Address",
    "content_type": "ARC-Content-Type",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_PLACEHOLDER_VALUES = ("", "-", "0.0.0.0", "no-type")
_INDEX_SCHEMA = (
    "file string, offset bigint, record_id string, target_uri string, date string, "
    "http_head string, payload_digest string, payload_bytes bigint"
)
_REPORT_SCHEMA = (
    "file string, warc_file string, responses bigint, revisits bigint, resources bigint, "
    "skipped_bytes bigint, is_cut_off boolean"
)
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, headers map<string, string>, http_head string, payload binary, "
    "is_intact boolean"
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += (
            _ROW_BYTES + len(row["http_head"]) + len(row.get("payload", b""))
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _scan(
    paths: DataFrame, parse_rows: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each file through ``parse_rows(path, reader)``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as stream:
                yield from _to_record_batches(
                    parse_rows(path, ArchiveReader(stream)), arrow_schema
                )

    return paths.mapInArrow(scan_files, schema)


def _build_record_metadata(file: str, record: ArcRecord) -> dict[str, str]:
    """Return a record's ID, URI and date. The ID is location-based, so it is stable across runs."""
    date = record.date.isoformat().replace("+00:00", "Z")
    uuid_name = f"{file}#{record.offset} {date} {record.fields['url']}"
    return {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "target_uri": record.fields["url"].replace(" ", "%20"),
        "date": date,
    }


def _iter_index_rows(path: str, reader: ArchiveReader, root: str) -> Iterator[dict]:
    file = path.removeprefix(f"{root}/")
    for record in iter_arc_records(reader):
        if record.is_http and not record.is_truncated:
            http_head, payload = split_http(record.block)
            yield _build_record_metadata(file, record) | {
                "file": file,
                "offset": record.offset,
                "http_head": http_head.decode("latin-1"),
                "payload_digest": compute_digest(payload),
                "payload_bytes": len(payload),
            }


def _make_warc_filename(file: str) -> str:
    """Encode a path as a flat filename, keeping the original extension to avoid collisions."""
    return f"{quote(file, safe='')}.warc.gz"


def _to_warc_record(
    file: str, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to the headers and content block of a WARC record."""
    metadata = _build_record_metadata(file, record)
    block = record.block
    headers = {"WARC-Record-ID": metadata["record_id"], "WARC-Date": metadata["date"]}
    if record.is_file_header:
        info_headers = {
            "WARC-Filename": _make_warc_filename(file),
            "Content-Type": "text/plain",
        }
        return {"WARC-Type": "warcinfo", **headers, **info_headers}, block

    http_head, payload = split_http(block) if record.is_http else (b"", block)
    headers |= {
        "WARC-Target-URI": metadata["target_uri"],
        "WARC-Payload-Digest": compute_digest(payload),
    }
    for arc_field, warc_header in _ARC_TO_WARC_HEADERS.items():
        if record.fields.get(arc_field, "") not in _PLACEHOLDER_VALUES:
            headers[warc_header] = record.fields[arc_field]
    if record.is_truncated:
        headers["WARC-Truncated"] = "unspecified"
    if not record.is_http:
        content_type = headers.pop("ARC-Content-Type", "application/octet-stream")
        return {"WARC-Type": "resource", **headers, "Content-Type": content_type}, block

    headers["Content-Type"] = _HTTP_RESPONSE
    if not original:
        return {"WARC-Type": "response", **headers}, block
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return {"WARC-Type": "revisit", **headers}, http_head


def _convert_files(
    batches: Iterable[pa.RecordBatch], root: str, destination: str, level: int
) -> Iterator[pa.RecordBatch]:
    for job in (job.as_py() for batch in batches for job in batch.to_struct_array()):
        file, originals, type_counts = (
            job["file"],
            dict(job["originals"] or ()),
            Counter(),
        )
        with (
            open_file(f"{root}/{file}") as source,
            create_file(f"{destination}/{_make_warc_filename(file)}") as target,
        ):
            reader = ArchiveReader(source)
            for record in iter_arc_records(reader):
                headers, block = _to_warc_record(
                    file, record, originals.get(record.offset)
                )
                target.write(
                    gzip.compress(serialize_warc_record(headers, block), level, mtime=0)
                )
                type_counts[headers["WARC-Type"]] += 1
        report = {
            "file": file,
            "warc_file": _make_warc_filename(file),
            **{
                f"{kind}s": type_counts[kind]
                for kind in ("response", "revisit", "resource")
            },
            "skipped_bytes": reader.skipped_bytes,
            "is_cut_off": reader.is_cut_off,
        }
        yield pa.RecordBatch.from_pylist([report])


def _find_originals_by_file(
    index: DataFrame, precedence: Sequence[Column | str]
) -> DataFrame:
    """For each file, map the offsets of records with duplicate payloads to their first captures."""
    dedup_keys = ["payload_digest", "payload_bytes"]
    capture = struct("record_id", "target_uri", "date")
    original = min_by(capture, struct(*precedence, "file", "offset")).alias("original")
    duplicates = (
        index.groupBy(*dedup_keys).agg(original, count("*").alias("n")).where("n > 1")
    )
    return (
        skew_join(index, duplicates, dedup_keys)
        .where("record_id != original.record_id")
        .groupBy("file")
        .agg(
            map_from_entries(collect_list(struct("offset", "original"))).alias(
                "originals"
            )
        )
    )


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    destination: str,
    min_revisit_bytes: int = 0,
    precedence: Sequence[Column | str] = ("date",),
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` under ``source`` to a ``.warc.gz`` in a new folder.

    Version blocks become ``warcinfo`` records, HTTP captures ``response`` records and everything
    else ``resource`` records. Each is a gzip member with a name-based UUID, its date and SHA-1
    digests. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the first is kept and the rest become ``revisit`` records. They are sorted ascending by
    ``precedence``, which may use ``date``, ``target_uri`` and ``http_head``; ties, including
    duplicate records, are broken by file and offset.

    Returns one row per file: its ``warc_file``, the counts of records written, the
    ``skipped_bytes`` outside any record, and ``is_cut_off`` if the file is truncated. A truncated
    record keeps its partial content and is marked as truncated. Placeholder header values are
    omitted. Empty payloads get no special handling, and large payloads are loaded fully into
    memory. Empty files and folders produce no rows. Task retries write identical bytes.
    """
    root = files.resolve_path(spark, source)[1].toString()
    paths = list_files(spark, root, "*.{arc,arc.gz}")
    destination = create_output_folder(spark, destination)
    convert = partial(
        _convert_files, root=root, destination=destination, level=compression_level
    )
    captures = _scan(paths, partial(_iter_index_rows, root=root), _INDEX_SCHEMA)
    with materialize_with_cleanup(
        captures.where(col("payload_bytes") >= min_revisit_bytes)
    ) as index:
        relative_paths = paths.select(substr("path", lit(len(root) + 2)).alias("file"))
        jobs = relative_paths.join(
            _find_originals_by_file(index.frame, precedence), "file", "left"
        )
        # Each row is small but represents a whole file to convert, so partition by row count.
        num_partitions = max(
            1, min(paths.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
        return materialize_with_cleanup(
            jobs.repartition(num_partitions).mapInArrow(convert, _REPORT_SCHEMA)
        ).frame


def _iter_record_rows(path: str, reader: ArchiveReader) -> Iterator[dict]:
    for headers, block in iter_warc_records(reader):
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        expected_digest = headers.get("warc-block-digest", "")
        yield {
            "path": path,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest"),
            "headers": headers,
            "http_head": http_head.decode("latin-1"),
            "payload": payload,
            "is_intact": (
                expected_digest == compute_digest(block)
                if expected_digest.startswith("sha1:")
                else None
            ),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, one row per record.

    HTTP messages are split into ``http_head`` and ``payload``. ``is_intact`` is whether the block
    matches its declared SHA-1, or null if it has none. Malformed or truncated files raise an error.
    """
    return _scan(
        list_files(spark, folder, "*.{warc,warc.gz}"), _iter_record_rows, _RECORD_SCHEMA
    )
