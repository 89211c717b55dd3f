"""Tests for file ingestion. All archives and files, including the corrupt ones, are synthetic."""

import csv
import io
import re
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import feather

from reelwise.jobs import ingest, profiling, sampling
from reelwise.jobs.deliveries import profiles_from_deliveries
from reelwise.jobs.users import user_profiles
from reelwise.runtime import create_literal_df
from reelwise.sources.csv_files import LINE_SEPARATOR, read_csv, write_csv
from reelwise.sources.tables import SchemaError
from tests.support import (
    append_input_file,
    archive,
    assert_same_rows,
    make_movie,
    read_input,
    collect_sorted_rows,
    zip_csv,
)


def to_feather_bytes(columns: dict, **options) -> bytes:
    sink = io.BytesIO()
    feather.write_feather(pa.table(columns), sink, **options)
    return sink.getvalue()


@pytest.fixture
def deliveries(tmp_path):
    long_text = "word " * 40_000
    archives = [
        archive(
            1,
            '\ufeffoverview,id,extra,release_date\r\n"a ""b""\r\nc\\",5,x,2020-02-29\r\n"",6,,2021-02-29\r\n',
        ),
        archive(
            2,
            f"id,budget,overview\n1,$5,\nx4,,\n,1,\n2\n3,1,a,b\n99999999999999999999,1,\n-4,-1.5,{long_text}\n",
        ),
        archive(3, "id,tagline\n"),
        archive(4, None),
        {**archive(5, ""), "zip_bytes": zip_csv("id\n1\n")[:-9]},
        {**archive(6, ""), "zip_bytes": zip_csv(b"id\n" + b"1\n" * 20_000 + b"\xff\n")},
    ]
    append_input_file(tmp_path / "in", "movie_archives", archives + archives[:1])
    return str(tmp_path / "in")


def test_archive_records_are_parsed_or_quarantined(spark, deliveries, tmp_path):
    for _ in range(2):
        snapshot = ingest.ingest_catalogue_archives(spark, deliveries, str(tmp_path))
    assert collect_sorted_rows(
        snapshot.select("archive_id", "record_no", "id", "overview", "budget", "year")
    ) == [
        (1, 1, 5, 'a "b"\r\nc\\', None, 2020),
        (1, 2, 6, None, None, None),
        (2, 7, -4, "word " * 40_000, -1.5, None),
    ]
    quarantine = read_input(tmp_path, "archive_quarantine").sort_by(
        [("archive_id", "ascending"), ("record_no", "ascending")]
    )
    assert [reason.split(":")[0] for reason in quarantine["reason"].to_pylist()] == [
        "budget is not a double",
        "id is not a bigint",
        "id is missing",
        "1 fields, expected 3",
        "4 fields, expected 3",
        "id is not a bigint",
        "no content",
        "unreadable archive",
        "unreadable archive",
    ]


def test_archive_exceeding_buffer_limit_is_ingested_atomically(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("reelwise.sources.deliveries.MAX_HELD_BYTES", 1_000)
    records = b"id\n" + b"7\n" * 12_000
    append_input_file(
        tmp_path,
        "movie_archives",
        [archive(1, records), archive(2, records + b"\xff\n")],
    )
    snapshot = ingest.ingest_catalogue_archives(spark, str(tmp_path))
    assert collect_sorted_rows(snapshot.select("archive_id", "record_no")) == [
        (1, record_no) for record_no in range(1, 12_001)
    ]


def test_types_are_inferred_from_well_formed_records(spark, deliveries):
    types = {
        row[0]: row[1:]
        for row in collect_sorted_rows(ingest.infer_archive_types(spark, deliveries))
    }
    assert types["id"] == (7, 1, 5, 0, 1, "string")
    assert types["budget"] == (5, 1, 2, 1, 1, "string")
    assert types["tagline"] == (0, 0, 0, 0, 0, "string")


def test_reads_archives_from_directory_of_zip_files(spark, tmp_path):
    (tmp_path / "movie_archives").mkdir()
    (tmp_path / "movie_archives" / "a.zip").write_bytes(
        zip_csv("id,runtime\n1,90\n2,90.5\n")
    )
    assert collect_sorted_rows(
        ingest.ingest_catalogue_archives(spark, str(tmp_path)).select("id", "runtime")
    ) == [(1, 90), (2, 90.5)]
    inferred = ingest.infer_archive_types(spark, str(tmp_path)).select(
        "column_name", "inferred_type"
    )
    assert collect_sorted_rows(inferred) == [("id", "bigint"), ("runtime", "double")]


def test_ingest_matches_sequential_python_reader(spark, medium_dir):
    numeric_cols = [
        "popularity",
        "budget",
        "revenue",
        "runtime",
        "vote_average",
        "vote_count",
    ]
    expected = set()
    for delivery in read_input(medium_dir, "movie_archives").to_pylist():
        if zipfile.is_zipfile(content := io.BytesIO(delivery["zip_bytes"])):
            with zipfile.ZipFile(content) as zip_file:
                lines = io.StringIO(
                    zip_file.read(zip_file.namelist()[0]).decode("utf-8-sig"),
                    newline="",
                )
            for record_no, record in enumerate(csv.DictReader(lines), start=1):
                is_well_formed = (
                    None not in record
                    and None not in record.values()
                    and record["id"].isdigit()
                )
                if is_well_formed and all(
                    re.fullmatch(r"[-.\d]*", record[name]) for name in numeric_cols
                ):
                    expected.add(
                        (
                            delivery["archive_id"],
                            record_no,
                            int(record["id"]),
                            record["overview"] or None,
                        )
                    )
    snapshot = ingest.ingest_catalogue_archives(spark, medium_dir)
    assert collect_sorted_rows(
        snapshot.select("archive_id", "record_no", "id", "overview")
    ) == sorted(expected)


def test_rating_import_rescales_idempotently_and_quarantines_invalid_files(
    spark, tmp_path
):
    ratings = {
        "a": [1, 1, 2],
        "b": [5, 5, 6],
        "c": [0.5, float("nan"), 7.0],
        "d": [10, 20, 30],
    }
    contents = [
        to_feather_bytes(ratings, compression="zstd", chunksize=2),
        to_feather_bytes(
            {name: pa.array(values)[:0] for name, values in ratings.items()}
        ),
        to_feather_bytes({**ratings, "e": [0, 0, 0]}),
        to_feather_bytes({**ratings, "c": ["1", "2", "3"]}),
        to_feather_bytes({**ratings, "a": [1.5, 2.0, 3.0]}),
        to_feather_bytes(ratings)[:-20],
        b"not a table",
        None,
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "f",
            "exported_at": datetime(2021, 1, 1),
            "feather_bytes": content,
        }
        for file_id, content in enumerate(contents)
    ]
    append_input_file(tmp_path, "rating_files", files + files)
    for _ in range(2):
        imported = ingest.import_rating_files(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_rows(imported) == [
        (0, 1, 1, 5, 1.0, 10),
        (0, 2, 1, 5, None, 20),
        (0, 3, 2, 6, 14.0, 30),
    ]
    quarantine = read_input(tmp_path, "rating_file_quarantine").sort_by("file_id")
    assert quarantine["file_id"].to_pylist() == [2, 3, 4, 5, 6, 7]
    assert quarantine["reason"].to_pylist()[:2] == [
        "5 columns, expected 4",
        "stars is stored as string, expected double",
    ]


def test_snapshot_schema_error_lists_missing_and_mistyped_columns(
    spark, small_dir, tmp_path
):
    movies = read_input(small_dir, "movies")
    append_input_file(
        tmp_path,
        "movies",
        movies.drop_columns(["genres", "budget"]).append_column(
            "budget", movies["status"]
        ),
    )
    with pytest.raises(
        SchemaError, match="genres is absent; budget is string, expected double"
    ):
        ingest.catalogue_snapshot(spark, str(tmp_path))


def test_downstream_jobs_can_read_snapshot(spark, awkward_dir, tmp_path):
    ingest.catalogue_snapshot(spark, awkward_dir, str(tmp_path))
    invalid_dates = read_input(tmp_path, "unreadable_release_dates")["release_date"]
    assert set(invalid_dates.to_pylist()) == {"1900-02-29", "2001-1-1", "2001-01-01\n"}
    assert list((tmp_path / "catalogue_snapshot.parquet").rglob("*.zstd.parquet"))
    for job in (sampling.training_cohort, profiling.cohort_missing_values):
        assert_same_rows(
            job(spark, str(tmp_path)).toArrow(), job(spark, awkward_dir).toArrow()
        )


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = ['"', '""', '"a', 'a"', '\\"', "\\", "a\rb", "\r", "a\r\n", "\n"]
    texts += [" a ", "\t", ",", "#a", "\ufeffa", "NaN", "text"]
    df = create_literal_df(
        spark,
        [(value, key, value) for key, value in enumerate(texts)],
        "text string, key int, last string",
    )
    path = write_csv(df, str(tmp_path), "texts")
    assert collect_sorted_rows(
        read_csv(spark, path, df.schema, LINE_SEPARATOR)
    ) == collect_sorted_rows(df)
    assert read_csv(spark, path).dtypes == df.dtypes


def test_read_csv_detects_line_endings_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,x\r\n1,a\r\n2,"b\r\nc"\r\n')
    (tmp_path / "b.csv").write_bytes(b"id,x\n3,d\n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "x"] and collect_sorted_rows(df) == [
        (1, "a"),
        (2, "b\nc"),
        (3, "d"),
    ]


def test_profiles_from_deliveries_writes_tables_for_downstream_jobs(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    timestamp = datetime(2021, 1, 1)
    header = "id,genres,runtime,release_date,vote_average\n"
    append_input_file(
        tmp_path,
        "movies",
        [
            make_movie(1),
            make_movie(2),
            make_movie(3, runtime=10.0),
            make_movie(4, id=3, runtime=30.0),
        ],
    )
    latest = archive(
        1, f"{header}1,Drama,50,1990-01-01,5\n2,,60,1990-01-01,5\nbad\n", day=9
    )
    stale = archive(2, f"{header}1,Drama,70,1980-01-01,5\n")
    append_input_file(
        tmp_path, "movie_archives", [latest, latest, stale, archive(3, None)]
    )
    append_input_file(
        tmp_path,
        "ratings",
        [
            {"user_id": 7, "movie_id": movie_id, "rated_at": timestamp}
            for movie_id in (2, 3, 3)
        ],
    )
    content = to_feather_bytes(
        {
            "u": [7, 7, None],
            "m": [1, 1, 1],
            "s": [4.0, 3.5, 5.0],
            "t": [86_400, 2**62, 0],
        }
    )
    delivery = {
        "file_id": 1,
        "file_name": "a",
        "exported_at": timestamp,
        "feather_bytes": content,
    }
    append_input_file(
        tmp_path,
        "rating_files",
        [delivery, delivery, delivery | {"file_id": 2, "feather_bytes": None}],
    )

    for _ in range(2):
        assert collect_sorted_rows(
            profiles_from_deliveries(spark, str(tmp_path), output_dir)
        ) == [(7, 4, 2, 1, 0.5, 1995.5, 40, 6)]
    assert collect_sorted_rows(user_profiles(spark, output_dir)) == [
        (7, 4, 0.5, 1995.5, 40, 6)
    ]
    assert collect_sorted_rows(
        ingest.catalogue_snapshot(spark, output_dir).select("row_id", "runtime")
    ) == [(1, 50), (2, 60), (3, 30)]
    rating_timestamps = set(read_input(output_dir, "ratings")["rated_at"].to_pylist())
    assert rating_timestamps == {
        timestamp,
        datetime(1970, 1, 2),
        None,
        datetime(1970, 1, 1),
    }
    assert [
        len(read_input(output_dir, name))
        for name in ("archive_quarantine", "rating_file_quarantine")
    ] == [2, 1]
    with pytest.raises(ValueError, match="must differ"):
        profiles_from_deliveries(spark, output_dir, output_dir)
