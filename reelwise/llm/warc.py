"""Store web pages as WARC records in seekable Zstandard bundles, with an index for random access.

An archive is a folder containing `bundles/*.warc.zst` and the `record_index` table, which maps each record id
to its bundle, frame and offset within the frame. Spark resolves the folder URI, including mount tables, but
tasks access bundles through PyArrow file systems because Spark cannot read a byte range of a binary file.
Each task attempt writes unique file names. Spark commits the index and only indexed bundles belong to the archive,
so a bundle orphaned by a lost executor is never read.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.llm.frames import slice_by_bytes, join_lookup
from reelwise.llm.seekable import BundleReader, BundleWriter
from reelwise.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from reelwise.runtime import get_shuffle_parallelism
from reelwise.sources.folders import resolve_folder_uri
from reelwise.sources.tables import read_table, write_table

INDEX_TABLE = "record_index"
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 2**19,
    frames_per_bundle: int = 256,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return the persisted index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id is written as a
    response and the others as revisits. Duplicate rows produce identical records, so rows tied for the largest
    id are all responses. Null ids sort lowest. A null html becomes an empty payload. A null or empty url becomes
    about:blank, and spaces and control characters in urls are percent-encoded. A frame grows to fit a long
    page. Other columns are ignored. Empty input produces an empty index and no bundles.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    write_partition = partial(
        _write_bundles,
        folder=resolve_folder_uri(pages.sparkSession, folder),
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        frames_per_bundle=frames_per_bundle,
    )
    index_df = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    return write_table(index_df, folder, INDEX_TABLE)


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read archive records with `RECORD_SCHEMA`, optionally filtered to the `record_id` values in `record_ids`.

    Only frames containing a requested record are read. A revisit has a null payload but reports the length and
    digest of the original payload.
    """
    index_df = read_table(spark, folder, INDEX_TABLE)
    requested_df = (
        index_df
        if record_ids is None
        else index_df.join(record_ids.select("record_id"), "record_id", "left_semi")
    )
    locations_df = requested_df.select(
        "bundle", "frame", "offset", "length"
    ).repartition(get_shuffle_parallelism(spark), "bundle", "frame")
    sorted_df = locations_df.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_df.mapInArrow(
        partial(_read_records, folder=resolve_folder_uri(spark, folder)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column with the page_id and url of the page each row revisits, or null if there is none."""
    join_key = F.when(
        F.octet_length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256))
    )
    large_pages_df = pages.where(F.octet_length("payload") >= min_bytes).select(
        join_key.alias("key"), "page_id", "url"
    )
    lookup_df = large_pages_df.groupBy("key").agg(
        F.count("*").alias("weight"), F.max(F.struct("page_id", "url")).alias("value")
    )
    pages = join_lookup(
        pages,
        "original",
        join_key,
        lookup_df.where("weight > 1"),
        spread_by=F.col("page_id"),
    )
    is_revisit = F.col("original.page_id").isNotNull() & ~F.col(
        "original.page_id"
    ).eqNullSafe(F.col("page_id"))
    return pages.withColumn("original", F.when(is_revisit, F.col("original")))


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    frames_per_bundle: int,
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_bundle_directory(folder)
    pages = (
        page
        for batch in batches
        for rows in slice_by_bytes(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    while True:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        writer = BundleWriter(frame_bytes)
        index_entries = []
        writer.add(build_warcinfo_record(date))
        for page in pages:
            record_id, record = build_page_record(**page, date=date)
            index_entries.append(
                (
                    record_id,
                    page["page_id"],
                    bundle_name,
                    *writer.add(record),
                    len(record),
                )
            )
            if len(writer.frame_sizes) >= frames_per_bundle:
                break
        if not index_entries:
            return
        file_system.create_dir(directory)
        with file_system.open_output_stream(
            f"{directory}/{bundle_name}", compression=None
        ) as file:
            file.write(writer.finish())
        yield pa.record_batch(list(zip(*index_entries)), schema=INDEX_SCHEMA)


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_bundle_directory(folder)
    locations = (location for batch in batches for location in batch.to_pylist())
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with file_system.open_input_file(f"{directory}/{bundle_name}") as file:
            reader = BundleReader(file)
            for frame, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = reader.frame(frame)
                records = (
                    content[
                        location["offset"] : location["offset"] + location["length"]
                    ]
                    for location in frame_locations
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_page_record, records)), RECORD_SCHEMA
                )


def _resolve_bundle_directory(folder: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    return file_system, f"{path.rstrip('/')}/bundles"
