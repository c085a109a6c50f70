"""Web archives (WARC 1.1) stored as seekable Zstandard bundles with a record index.

An archive is a directory. ``bundles`` holds ``.warc.zst`` files written by the executors. ``index``
is a Parquet table that maps each record ID to its bundle, frame and offset within that frame,
allowing random access to individual records.

Each task attempt writes uniquely named bundles, and Spark commits the index. The index is the
source of truth, so orphaned files from failed tasks are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.errors import BadDataError
from orderloom.llm.columns import text_digest, quoted_col, sanitized_text_col
from orderloom.llm.seekable_zstd import SeekableReader, SeekableWriter
from orderloom.llm.tasks import map_batches
from orderloom.operators.joins import join_dimension
from orderloom.sources import filesystem
from orderloom.workspace import materialize, get_shuffle_partitions

# Profile URI from the WARC specification for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_RUN = 32
_MAX_RECORDS_PER_BUNDLE = 200_000

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """An archive in ``folder``, which must be accessible to Spark and PyArrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 1 << 30,
    ) -> None:
        """Create the archive, writing one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ID
        (nulls last), then URL, becomes a response record and the rest become revisit records.
        Null HTML is written as an empty payload, and a null URL as ``about:blank``. Duplicate rows
        produce duplicate records with the same record ID. Other columns are ignored, and empty
        input produces an empty archive. Fails if the archive already exists.
        """
        payloads = pages.select(
            quoted_col("page_id").cast("long").alias("page_id"),
            coalesce("url", lit(_UNKNOWN_URL)).alias("url"),
            sanitized_text_col("html").cast("binary").alias("payload"),
        ).withColumn("digest", text_digest(col("payload")))
        first_page = F.min(struct(col("page_id").isNull(), "page_id", "url"))
        canonical_pages = materialize(
            payloads.where(length("payload") >= min_revisit_bytes)
            .select("digest", "page_id", "url")
            .groupBy("digest")
            .agg(first_page.alias("first"), count("*").alias("copies"))
            .where("copies > 1")
            .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_fn = partial(
            _write_bundles, self._bundle_folder(), date, frame_bytes, bundle_bytes
        )
        records = join_dimension(payloads, canonical_pages, ["digest"], "left").drop(
            "digest"
        )
        map_batches(records, write_fn, _INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for ``entries``, a subset of :meth:`index`, or all records by default.

        Only the required frames are read, once each. Revisit records have a null ``payload``, but
        their ``payload_bytes`` and ``payload_digest`` still describe the original payload. The
        read fails if a payload does not match its digest.
        """
        entries = self.index() if entries is None else entries
        frame_bucket = floor(col("frame") / _FRAMES_PER_RUN)
        sorted_entries = (
            entries.select("bundle", "frame", "offset")
            .repartition(get_shuffle_partitions(self.spark), "bundle", frame_bucket)
            .sortWithinPartitions("bundle", "frame", "offset")
        )
        return map_batches(
            sorted_entries, partial(_read_frames, self._bundle_folder()), _RECORD_SCHEMA
        )

    def _bundle_folder(self) -> str:
        # Hadoop and PyArrow use different URI schemes for S3.
        return filesystem.resolve_uri(self.spark, f"{self.folder}/bundles").replace(
            "s3a://", "s3://", 1
        )


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    pages = _iter_rows(batches)
    for first_page in pages:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as file:
            writer = SeekableWriter(file, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _serialise_record(date, **page)
                entries.append(
                    (record_id, page["page_id"], bundle_name, *writer.add(record))
                )
                if (
                    file.tell() >= bundle_bytes
                    or len(entries) >= _MAX_RECORDS_PER_BUNDLE
                ):
                    break
            writer.finish()
        yield pa.record_batch(list(map(list, zip(*entries))), schema=_INDEX_SCHEMA)


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for bundle_name, bundle_entries in groupby(
        _iter_rows(batches), itemgetter("bundle")
    ):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(frame, entry["offset"]) for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _serialise_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    first_id: int | None,
    first_url: str | None,
) -> tuple[str, bytes]:
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_header("HTTP/1.1 200 OK", http_headers)
    if first_url is None or (first_id, first_url) == (page_id, url):
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(first_id, first_url, digest),
            "WARC-Refers-To-Target-URI": quote(first_url, safe=punctuation),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": first_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _serialise_header("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def _parse_record(frame: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(frame, offset)
    http_headers, payload_start = _parse_header(frame, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = frame[payload_start : block_start + int(fields["Content-Length"])]
        if _payload_digest(payload) != digest:
            raise BadDataError(f"The payload of {fields['WARC-Record-ID']} is damaged.")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("WARC-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "payload": payload,
    }


def _serialise_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    _, *lines = data[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
