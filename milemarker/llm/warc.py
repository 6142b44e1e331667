"""Indexed WARC archives: select records from an index table, then fetch them by byte range.

Writing archives produces a Parquet index with each record's archive, offset, length, URL and
payload digest. The same index can be built in a single pass over a crawler's archives. Readers
filter or join the index like any other table. Selected records are sorted by offset and nearby
ranges are coalesced into one read, so finding a record never requires scanning an archive.

Tasks access the archives through PyArrow, which supports local and mounted disks, HDFS and the
common object stores.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milemarker.llm import warc_format
from milemarker.llm.batches import MEGABYTE, rows_to_batches, batches_to_rows
from milemarker.llm.tables import ScratchStorage
from milemarker.llm.warc_format import RESPONSE, REVISIT
from milemarker.operators.frames import create_local_dataframe
from milemarker.operators.joins import salted_join
from milemarker.sources import storage

REVISIT_FROM_BYTES = 1000
ARCHIVE_BYTES = 1024 * MEGABYTE
# Reading through a gap of up to about this size is cheaper than issuing a new request.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * MEGABYTE

_BITMAP_WORDS = 1 << 20
_RECORD_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "original_id": pa.string(),
}
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _RECORD_FIELDS | {"payload_digest": pa.string()} | _LOCATION_FIELDS
)
_CONTENT_SCHEMA = pa.schema(_RECORD_FIELDS | {"payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = REVISIT_FROM_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the largest id, then URL (nulls sort
    first), is written as a response and the others as revisits of it. Exact duplicates of that row
    are also written as responses, each with its own record id. Other columns are ignored
    regardless of name, and empty input produces an empty index.

    The folder must not already contain an index. Each task attempt writes its own archives and
    Spark commits the index last, so orphaned files from a lost executor are never indexed.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    scratch = ScratchStorage(pages.sparkSession, "archiving")
    write_partition = partial(
        _write_batches, _resolve_uri(pages.sparkSession, folder), date, archive_bytes
    )

    def write_records(records: DataFrame) -> DataFrame:
        flattened = records.select("page.*", "*").drop("page")
        return flattened.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))

    dedup_candidates = hashed_pages.where(
        F.col("payload_bytes") >= revisit_from_bytes
    ).drop("payload")
    revisits = scratch.store(_find_revisits(scratch.store(dedup_candidates)))
    if revisits.isEmpty():
        index = write_records(hashed_pages)
    else:
        # Write responses first so that revisits can reference their generated record ids.
        responses = scratch.store(
            write_records(_exclude_revisits(hashed_pages, revisits))
        )
        originals = responses.groupBy("payload_digest").agg(
            F.min(F.struct("record_id", "url")).alias("original")
        )
        revisits_with_originals = salted_join(
            revisits, originals, ["payload_digest"], spread_by="page"
        )
        index = responses.union(write_records(revisits_with_originals))
    index.write.parquet(storage.join_path(folder, "index"))
    scratch.keep_only()
    return read_index(pages.sparkSession, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the responses and revisits in the folder's ``.warc.gz`` files, and return the index.

    Each file is streamed by a single task. A file that is corrupt or not compressed per record
    fails the job with an error naming it. A folder with no archives produces an empty index. The
    folder must not already contain an index.
    """
    file_names = [
        (name,)
        for name in storage.list_folder(spark, folder)
        if name.endswith(".warc.gz")
    ]
    archives = create_local_dataframe(spark, file_names, "archive string").repartition(
        max(len(file_names), 1)
    )
    index_partition = partial(_index_batches, _resolve_uri(spark, folder))
    index = archives.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    index.write.parquet(storage.join_path(folder, "index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's index, which has one row per archived record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        storage.join_path(folder, "index")
    )


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each of the given index rows.

    Responses include their ``payload``; revisits have the response's id in ``original_id`` instead.
    """
    offset_bucket = F.floor(F.col("offset") / MAX_READ_BYTES)
    # Set the partition count explicitly, or Spark would coalesce the small index rows into a few tasks.
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    byte_ranges = index_rows.select(*_LOCATION_FIELDS).repartition(
        num_partitions, "archive", offset_bucket
    )
    return byte_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        partial(_read_batches, _resolve_uri(index_rows.sparkSession, folder)),
        from_arrow_schema(_CONTENT_SCHEMA),
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index rows, resolving revisits to their full ``payload``.

    Each response referenced by a revisit is looked up in the index and fetched once, no matter how
    many revisits reference it. Only the requested rows are returned.
    """
    referenced_ids = index_rows.select(
        F.col("original_id").alias("record_id")
    ).distinct()
    originals = read_index(index_rows.sparkSession, folder).join(
        referenced_ids, "record_id", "left_semi"
    )
    return resolve_revisits(
        read_records(index_rows, folder), among=read_records(originals, folder)
    )


def resolve_revisits(
    records: DataFrame,
    inherited_cols: Sequence[str] = ("payload",),
    among: DataFrame | None = None,
) -> DataFrame:
    """Join each revisit to its response, copying ``inherited_cols`` and the page id (``refers_to``).

    Responses are looked up in ``among``, which defaults to the responses in ``records``. Unmatched
    revisits get nulls. To keep payloads out of the join, reduce them to the required values first.
    """
    records = ScratchStorage(records.sparkSession, "records").store(records)
    responses = records.where(F.col("record_type") == RESPONSE)
    originals = (responses if among is None else among).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits = records.where(F.col("record_type") == REVISIT).drop(*inherited_cols)
    resolved = salted_join(
        revisits, originals.distinct(), ["original_id"], spread_by="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_reads(byte_ranges: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted byte ranges so that nearby ranges can be fetched in a single read."""
    group: list[dict] = []
    for byte_range in byte_ranges:
        if group and (
            byte_range["archive"] != group[0]["archive"]
            or byte_range["offset"] - _end_offset(group[-1]) > MAX_GAP_BYTES
            or _end_offset(byte_range) - group[0]["offset"] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the rows whose payload is duplicated by a later page, comparing digests only."""
    digest_stats = digests.groupBy("payload_digest").agg(
        F.max("page").alias("latest"), F.count("*").alias("copies")
    )
    duplicate_digests = digest_stats.where(F.col("copies") > 1).drop("copies")
    duplicates = salted_join(
        digests, duplicate_digests, ["payload_digest"], spread_by="page", how="inner"
    )
    return duplicates.where(F.col("page") != F.col("latest")).drop("latest")


def _exclude_revisits(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return the pages that are not revisits.

    A plain anti join would shuffle every payload. Instead, a broadcast bitmap of bounded size acts
    as a Bloom filter that rules out most pages map-side, and only possible matches are joined.
    """
    word_index = F.pmod(F.xxhash64("page"), _BITMAP_WORDS).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("page"), 64)
    )
    bitmap = F.broadcast(
        revisits.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    pages_with_bits = pages.select("*", word_index).join(bitmap, "word", "left")
    is_bitmap_miss = F.zeroifnull("bits").bitwiseAND(bit_mask) == 0
    false_positives = pages_with_bits.where(~is_bitmap_miss).join(
        revisits, ["page", "payload_digest"], "left_anti"
    )
    return (
        pages_with_bits.where(is_bitmap_miss)
        .unionByName(false_positives)
        .select(*pages.columns)
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder to an absolute URI the same way Spark does."""
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()).as_uri() if uri.getScheme() == "file" else uri.toString()


def _end_offset(byte_range: dict) -> int:
    return byte_range["offset"] + byte_range["length"]


def _write_batches(
    uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        _write_pages(uri, date, archive_bytes, batches_to_rows(batches)), _INDEX_SCHEMA
    )


def _write_pages(
    uri: str, date: str, archive_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)
    for first_page in pages:
        file_system.create_dir(folder)
        archive = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{folder}/{archive}", compression=None
        ) as stream:
            offset = stream.write(warc_format.build_warcinfo_record(date))
            for page in chain([first_page], pages):
                record_id, original = warc_format.new_record_id(), page.get("original")
                length = stream.write(
                    warc_format.build_page_record(page, record_id, date)
                )
                yield {
                    "record_id": record_id,
                    "record_type": REVISIT if original else RESPONSE,
                    "page_id": page["page_id"],
                    "url": warc_format.target_uri(page["url"]),
                    "original_id": original and original["record_id"],
                    "payload_digest": page["payload_digest"],
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _index_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for archive in batches_to_rows(batches):
        path = f"{folder}/{archive['archive']}"
        with file_system.open_input_stream(path, None, MAX_READ_BYTES) as stream:
            entries = (entry | archive for entry in warc_format.index_entries(stream))
            try:
                yield from rows_to_batches(entries, _INDEX_SCHEMA)
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"{path} cannot be indexed: {error}") from error


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for group in coalesce_reads(batches_to_rows(batches)):
        start = group[0]["offset"]
        with file_system.open_input_file(f"{folder}/{group[0]['archive']}") as archive:
            data = archive.read_at(_end_offset(group[-1]) - start, start)
        members = (
            data[byte_range["offset"] - start : _end_offset(byte_range) - start]
            for byte_range in group
        )
        yield from rows_to_batches(
            map(warc_format.parse_record, members), _CONTENT_SCHEMA
        )
