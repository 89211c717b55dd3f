"""Shared fixtures for the Spark session and the input data directories."""

import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from reelwise.session import build_session
from tests.support import append_input_file, copy_tables, make_movie, settings

NAN = float("nan")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Create synthetic multi-file tables in which nearly every value is an edge case."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(5)
    copy_tables(
        small_dir,
        folder,
        "stop_words",
        "ascii_folds",
        "segment_centres",
        "network_weights",
    )
    append_input_file(
        folder,
        "sentiment_lexicon",
        [{"token": t, "valence": v} for t, v in [("café", 2.5), ("grim", -3.0)]],
    )

    def pick(*values):
        return values[rng.integers(len(values))]

    def random_text() -> str:
        words = [
            "The",
            "Café,",
            "cafe",
            "not",
            "isn't",
            "grim!",
            "R2D2",
            "k9x",
            "ab_cd",
            "straße",
            "thé",
            "—",
            "日本語",
        ]
        words += [
            '"quoted"',
            "back\\slash\\",
            "a,b",
            "null",
            "٣٤٥abc",
            "e\u0301clair",
            "🎬",
            "#hash",
        ]
        return "".join(
            pick(*words) + pick(" ", "  ", "\u00a0", "\r\n", "\r", "\t")
            for _ in range(pick(0, 1, 6, 140))
        )

    event_time = datetime(2021, 3, 31, 23, 59)
    for file_index in range(2):
        movies = [
            make_movie(
                row_id,
                id=pick(row_id, row_id, row_id, 7),
                title=pick("1984", "-12.25", "1,500", "1984\n", "", None, "Œuvre"),
                genres=pick(
                    "Drama",
                    "drama",
                    "Drama-Drama",
                    "Sci. `Fi`-",
                    "OTROS",
                    "",
                    f"rare{row_id}-Drama",
                    None,
                ),
                original_language=pick(
                    "en", "en", "EN", "", "TOTAL", f"x{row_id}", None
                ),
                overview=pick(
                    random_text(), random_text(), random_text(), random_text(), None
                ),
                tagline=pick(random_text(), None),
                keywords=pick(
                    "a b-A B", "l'été-x_y.z", "", "-", "None", f"rare{row_id}", None
                ),
                release_date=pick(
                    *["2000-02-29", "1999-12-31", "1961-07-04"] * 5,
                    "1900-02-29",
                    "2001-1-1",
                    "2001-01-01\n",
                ),
                popularity=pick(0.25, 1234.25, 2.999, rng.random(), NAN, None),
                budget=pick(*rng.uniform(1, 1e9, 12), 0.0, NAN),
                revenue=None,
                runtime=pick(0.0, 90.0, 91.0, 120.0, 9000.0, 45.5, NAN),
                vote_average=pick(6.5, 6.6, 10.0, 0.1, 3.0, 8.0, 11.0, NAN),
                vote_count=4.0,
            )
            for row_id in range(file_index, 160, 2)
        ]
        append_input_file(folder, "movies", movies)
        ratings = [
            {
                "user_id": pick(0, rng.integers(60), rng.integers(60)),
                "movie_id": pick(7, *rng.integers(170, size=9)),
                "rating": pick(7.0, 7.5, 20.0, -1.0, 7.0, NAN, None),
                "rated_at": pick(event_time, datetime(2021, 4, 1)),
            }
            for _ in range(400)
        ]
        append_input_file(folder, "ratings", ratings)
        scores = [
            {
                "entry_id": entry_id,
                "run_id": pick(1, 2, 3),
                "feature_set": pick("tfidf", "a/b=c", "007"),
                "tuning": pick("default", ""),
                "split_name": pick("train", "test", "test", "other"),
                "actual": pick(0, 1, 1, 2, None),
                "logistic_score": pick(0.5, rng.random(), NAN),
                "forest_score": pick(0.2, 0.8, None),
                "knn_score": None,
                "logged_at": event_time,
            }
            for entry_id in range(file_index, 300, 2)
        ]
        append_input_file(folder, "score_log", scores)
        base_profile = {
            "n": 9,
            "popularity_median": 1.0,
            "year_median": 1999.0,
            "runtime_median": 90.0,
        }
        requests = [
            {
                "request_id": request_id,
                "submitted_at": event_time,
                **base_profile,
                "vote_average_median": vote,
            }
            for request_id, vote in enumerate([6.0, 650.0, NAN, None])
        ]
        append_input_file(folder, "profile_requests", requests)
    return str(folder)
