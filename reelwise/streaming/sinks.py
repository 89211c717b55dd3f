"""Idempotent Parquet sink: micro-batches can be replayed without losing or duplicating rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.hashing import hash_bucket
from reelwise.operators.ranking import top_k
from reelwise.operators.relational import union_all
from reelwise.runtime import create_literal_df, prepare_lookup_table, materialize
from reelwise.sources.folders import (
    get_current_version,
    matching,
    read_lines,
    write_lines,
)
from reelwise.sources.tables import write_version

BUCKETS = 8
PAGE_ROWS = 1_000
ROWS_PER_TASK = 500_000
MAX_LISTED_KEYS = 400
MANIFEST = "_parts.txt"


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory per micro-batch, hash-bucketed by the first `key` column.

    Reads return the row with the highest `precedence` values for each key, by default the latest. If `precedence`
    is empty, the table is append-only. If `summed` names a column, reads return its sum per key instead.

    A batch writes only its own rows, and a lookup reads only the buckets containing its keys. When a batch touches
    a bucket that would span more than `max_parts` directories, it compacts that bucket, and readers skip its earlier
    directories. Compaction thresholds are staggered across buckets to avoid rewriting the whole table at once.

    Files are sorted by key and use small Parquet pages. A lookup of up to `MAX_LISTED_KEYS` keys pushes each bucket's
    keys down to its scan, so only matching pages are read. A task sorts at most about `ROWS_PER_TASK` rows: larger
    batches are range-partitioned, so a bucket may be written as several files with disjoint key ranges.

    Each batch writes a manifest of the active directories, fewer than twice `max_parts` per bucket. The next batch
    reads only that manifest, regardless of how long the stream has run. A missing manifest is rebuilt from the
    previous manifest and the batches written since.
    """

    path: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ("batch_no",)
    summed: str | None = None
    buckets: int = BUCKETS
    max_parts: int = 32

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write a micro-batch, replacing the output of any earlier attempt at the same batch."""
        rows = materialize(rows).withColumn("batch_no", F.lit(batch_no).cast("long"))
        parts = self._parts(rows.sparkSession, batch_no - 1)
        to_compact = {
            bucket
            for bucket, dirs in parts.items()
            if len(dirs) >= self.max_parts + bucket % self.max_parts
        }
        if to_compact:
            to_compact &= self._buckets_of(rows)
            existing_df = self._scan(
                rows.sparkSession, (parts[bucket] for bucket in to_compact)
            )
            rows = materialize(self._current(existing_df.unionByName(rows)))
        partition_cols = {
            self._bucket_name: self._bucket(),
            "whole": self._bucket().isin(to_compact),
        }
        bucketed_df = rows.withColumns(partition_cols)
        n_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
        if n_tasks > 1:
            bucketed_df = bucketed_df.repartitionByRange(
                n_tasks, self._bucket_name, *self.key
            )
        else:
            bucketed_df = bucketed_df.hint("rebalance", self._bucket_name)
        sorted_df = bucketed_df.sortWithinPartitions(*partition_cols, self.key[0])
        write_version(
            sorted_df, f"{self.path}/{batch_no}", list(partition_cols), PAGE_ROWS
        )
        self._write_manifest(rows.sparkSession, batch_no)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        return self._current(self._scan(spark, self._parts(spark).values())).drop(
            "batch_no"
        )

    def rows_for(self, lookup_df: DataFrame, last_batch: float = math.inf) -> DataFrame:
        """Return the current rows that match `lookup_df` on the first key column, reading only their buckets."""
        spark = lookup_df.sparkSession
        key_col = self.key[0]
        keys_df = prepare_lookup_table(lookup_df.select(key_col).distinct())
        parts = self._parts(spark, last_batch)
        key_rows = keys_df.select(self._bucket(), key_col).take(MAX_LISTED_KEYS + 1)
        if 0 < len(key_rows) <= MAX_LISTED_KEYS:
            scans = {
                bucket: self._scan(spark, [parts.get(bucket, [])])
                for bucket in dict(key_rows)
            }
            bucket_keys = {
                bucket: [
                    value for key_bucket, value in key_rows if key_bucket == bucket
                ]
                for bucket in scans
            }
            stored_df = union_all(
                [
                    scans[bucket].filter(
                        _equals_any(F.col(key_col), bucket_keys[bucket])
                    )
                    for bucket in scans
                ]
            )
        else:
            stored_df = self._scan(
                spark, (parts.get(bucket, []) for bucket in self._buckets_of(keys_df))
            )
        return self._current(stored_df.join(keys_df, key_col, "left_semi")).drop(
            "batch_no"
        )

    def unseen(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Deduplicate `rows` by key and drop keys already written by an earlier batch.

        Streaming deduplication would keep every key in state indefinitely and send all duplicates of a hot
        key to one task. This drops duplicates before the shuffle and anti-joins against the stored keys.
        """
        deduped_df = materialize(rows.dropDuplicates(list(self.key)))
        return deduped_df.join(
            self.rows_for(deduped_df, batch_no - 1), list(self.key), "left_anti"
        )

    def is_started(self, spark: SparkSession) -> bool:
        """Return whether any batch has been committed."""
        return any(self._batches_back_from(spark, math.inf))

    @property
    def _bucket_name(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return hash_bucket(self.key[0], self.buckets, purpose="table bucket")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def _batches_back_from(self, spark: SparkSession, batch_no: float) -> Iterator[str]:
        """Yield committed batch directories, latest first. The table is listed only when a batch number is missing."""
        while batch_no < math.inf and (
            version_path := get_current_version(spark, f"{self.path}/{batch_no}")
        ):
            yield version_path
            batch_no -= 1
        batch_ids = (
            int(folder.rpartition("/")[2])
            for folder in matching(spark, f"{self.path}/*[0-9]")
        )
        for batch_id in sorted(batch_ids, reverse=True):
            if batch_id < batch_no and (
                version_path := get_current_version(spark, f"{self.path}/{batch_id}")
            ):
                yield version_path

    def _parts(
        self, spark: SparkSession, last_batch: float = math.inf
    ) -> dict[int, list[str]]:
        """Return each bucket's active directories, as batch/version/bucket/whole paths relative to the table."""
        folders: list[str] = []
        for version_path in self._batches_back_from(spark, last_batch):
            if (
                manifest_entries := read_lines(spark, f"{version_path}/{MANIFEST}")
            ) is not None:
                folders[:0] = manifest_entries
                break
            folders[:0] = (
                "/".join(path.split("/")[-4:])
                for path in matching(spark, f"{version_path}/bucket_of_*/whole=*")
            )
        parts: dict[int, list[str]] = {}
        for folder in folders:
            bucket_col, bucket_id = folder.split("/")[-2].split("=")
            if bucket_col != self._bucket_name:
                raise ValueError(
                    f"{self.path} was started with {bucket_col.rpartition('_')[2]} buckets, not {self.buckets}."
                )
            previous_dirs = (
                [] if folder.endswith("whole=true") else parts.get(int(bucket_id), [])
            )
            parts[int(bucket_id)] = [*previous_dirs, folder]
        return parts

    def _write_manifest(self, spark: SparkSession, batch_no: int) -> None:
        folders = [
            folder for dirs in self._parts(spark, batch_no).values() for folder in dirs
        ]
        write_lines(
            spark,
            f"{get_current_version(spark, f'{self.path}/{batch_no}')}/{MANIFEST}",
            folders,
        )

    def _scan(self, spark: SparkSession, parts: Iterable[list[str]]) -> DataFrame:
        folders = [f"{self.path}/{folder}" for dirs in parts for folder in dirs]
        schema = f"{self.schema}, batch_no bigint"
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else create_literal_df(spark, [], schema)
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        if self.summed:
            total = F.sum(self.summed).alias(self.summed)
            return rows.groupBy(*self.key).agg(
                total, F.max("batch_no").alias("batch_no")
            )
        if self.precedence:
            return top_k(
                rows, [F.desc(name) for name in self.precedence], 1, self.key
            ).drop("rank")
        return rows


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities. Parquet skips pages per equality, but treats an IN list as one range."""
    mid = len(values) // 2
    return (
        _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
        if mid
        else column == values[0]
    )
