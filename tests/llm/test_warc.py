"""Test WARC archive round trips, conformance to the seekable Zstandard format, and random access to records."""

import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from reelwise.llm.seekable import BundleReader, BundleWriter
from reelwise.llm.warc import read_archive, write_archive
from reelwise.llm.warc_records import build_page_record, parse_page_record
from reelwise.runtime import create_literal_df
from tests.llm.corpora import prose, with_clashing_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def create_pages_df(spark):
    return create_literal_df(
        spark,
        [(n, f"https://example.org/{n}", prose(n, 200)) for n in range(40)],
        PAGES_SCHEMA,
    ).coalesce(1)


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, beyond_broadcast, tmp_path
):
    # Synthetic inputs designed to confuse the parser: a WARC record inside a page and a header inside a URL.
    embedded_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = prose(1, 300_000)
    other_html = "y" * 1000
    html_by_id = {
        1: large_html,
        2: large_html,
        9: large_html,
        3: small_html,
        4: small_html,
        5: None,
        6: "",
        7: embedded_record,
        8: long_html,
        None: long_html,
    }
    html_by_id[10] = other_html
    rows = [
        (page_id, None if page_id == 5 else "http://a/ b\r\nWARC-Type: x", html)
        for page_id, html in html_by_id.items()
    ]
    pages_df = create_literal_df(
        spark, [*rows, rows[0], rows[-1]], PAGES_SCHEMA
    ).repartition(3)
    write_archive(with_clashing_columns(pages_df), tmp_path.as_uri())

    records = read_archive(spark, tmp_path.as_uri()).collect()
    record_ids = {record.page_id: record.record_id for record in records}
    assert len(records) == 13 and len(set(record_ids.values())) == 11
    for record in records:
        payload = (html_by_id[record.page_id] or "").encode()
        original_id = {1: 9, 2: 9, None: 8}.get(record.page_id)
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        expected = (
            ("revisit", None, original_id, record_ids[original_id])
            if original_id
            else ("response", payload, None, None)
        )
        assert (
            record.record_type,
            record.payload,
            record.refers_to,
            record.refers_to_record,
        ) == expected
        assert record.url == (
            "about:blank"
            if record.page_id == 5
            else "http://a/%20b%0D%0AWARC-Type:%20x"
        )


def test_bundle_is_valid_zstandard_with_seek_table(spark, tmp_path):
    index = write_archive(
        create_pages_df(spark), str(tmp_path), frame_bytes=5000, frames_per_bundle=5
    ).toPandas()
    assert (
        index.bundle.nunique() > 1
        and index.groupby(["bundle", "frame"]).size().max() > 1
    )
    for bundle_name, entries in index.groupby("bundle"):
        data = (tmp_path / "bundles" / bundle_name).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1 and sum(
            compressed_size for compressed_size, _ in frame_sizes
        ) + 17 + 8 * n_frames == len(data)
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for entry in entries.itertuples():
            record = content[
                sum(size for _, size in frame_sizes[: entry.frame]) + entry.offset :
            ][: entry.length]
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and f"<{entry.record_id}>".encode() in record
            )
            assert record.endswith(prose(entry.page_id, 200).encode() + b"\r\n\r\n")


def test_single_record_read_skips_other_frames_and_unindexed_bundles(spark, tmp_path):
    index_df = write_archive(create_pages_df(spark), str(tmp_path), frame_bytes=5000)
    (bundle_path,) = Path(tmp_path, "bundles").iterdir()
    # Simulate a corrupt first frame and a partial file left by a failed task.
    bundle_path.write_bytes(bytes(100) + bundle_path.read_bytes()[100:])
    bundle_path.with_name("leftover.warc.zst").write_bytes(b"half a bundle")
    records_df = read_archive(spark, str(tmp_path), index_df.where("page_id = 30"))
    assert collect_sorted_rows(records_df.select("page_id", "payload")) == [
        (30, prose(30, 200).encode())
    ]


def test_archive_supports_viewfs_paths(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    index_df = write_archive(
        create_pages_df(spark), "viewfs://crawls/mounted/archive", frame_bytes=5000
    )
    records_df = read_archive(
        spark, "viewfs://crawls/mounted/archive", index_df.where("page_id = 7")
    )
    assert collect_sorted_rows(records_df.select("page_id", "payload")) == [
        (7, prose(7, 200).encode())
    ]
    assert len(list(Path(tmp_path, "archive", "bundles").iterdir())) == 1


def test_detects_truncated_bundle_and_corrupt_payload():
    writer = BundleWriter(10)
    writer.add(b"some record")
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(bytes(writer.finish()[:-1])))
    _, record = build_page_record(
        1, "http://a/", b"payload", None, "2021-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="does not match"):
        parse_page_record(record.replace(b"\npayload", b"\nchanged"))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
