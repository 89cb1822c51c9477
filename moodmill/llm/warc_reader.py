"""Reading WARC archives in parallel splits, ignoring records embedded in payloads.

A task that starts mid-file cannot distinguish a top-level record from an embedded one, so tasks
first list every candidate with the offset of its successor. The top-level records are those on the
successor chain from the start of the file. Pointer jumping finds them, first within each split and
then across splits, using a number of joins logarithmic in the splits per file. Only offsets are
shuffled. Payloads are read last, by the tasks that consume them.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.llm.warc_files import resolve_filesystem
from moodmill.llm.warc_format import find_candidates, parse_records
from moodmill.operators.skew import join_skewed, with_key_counts
from moodmill.workspace import materialize

SPLIT_BYTES = 16 * 1024 * 1024
SPLITS_PER_TASK = 8
SPLIT_SCHEMA = "path string, start long, offsets array<long>, successors array<long>, exits array<long>"
RECORD_SCHEMA = (
    "path string, offset long, header string, http_header string, payload binary"
)


class DamagedArchiveError(InputError):
    """Raised when an archive's record chain ends before the end of the file."""


def _open(path: str) -> pa.NativeFile:
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def _trace_record_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, ...]:
    """Follow the successor chains within a split by pointer jumping.

    Return the offset at which each candidate's chain exits the split, and a mask of the candidates
    reachable from ``entry``.
    """
    next_indices = np.searchsorted(offsets, successors)
    has_next = np.append(offsets, -1)[next_indices] == successors
    jumps = np.where(has_next, next_indices, np.arange(len(offsets)))
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[jumps[reachable]] = True
        jumps = jumps[jumps]
    return successors[jumps], reachable


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as file:
            offsets, successors = find_candidates(file, split["start"], split["end"]).T
        exits, _ = _trace_record_chains(offsets, successors)
        yield pa.record_batch(
            [[split["path"]], [split["start"]], [offsets], [successors], [exits]],
            ["path", "start", "offsets", "successors", "exits"],
        )


def _resolve_split_entries(splits: DataFrame, max_splits: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of each split on the record chain of each file."""
    candidates = splits.select("path", F.inline(F.arrays_zip("offsets", "exits")))
    targets = F.explode(F.array_union("exits", F.array(F.lit(0).cast("long"))))
    join_keys = ["path", "offset"]
    hops = candidates.toDF(*join_keys, "exit").join(
        splits.select("path", targets.alias("offset")), join_keys, "left_semi"
    )
    hops = hops.withColumns({"jump": F.col("exit"), "reached": F.col("offset") == 0})
    # Each iteration doubles both the jump distance and the length of chain marked as reached.
    for _ in range((max_splits - 1).bit_length()):
        hops = materialize(hops, "hops")
        frontier = (
            hops.filter("reached")
            .select("path", "jump", "reached")
            .toDF(*join_keys, "landed")
        )
        next_jumps = hops.select(*join_keys, "jump").toDF("path", "jump", "onward")
        hops = (
            hops.join(frontier, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .withColumns(
                {"jump": F.col("onward"), "reached": F.coalesce("landed", "reached")}
            )
            .drop("landed", "onward")
        )
    return materialize(hops.filter("reached").select(*join_keys, "exit"), "entries")


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = files.join(
        entries.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
    )
    damaged = chain_ends.fillna(0, "end").filter("end != length").first()
    if damaged:
        raise DamagedArchiveError(
            f"{damaged.path} has no complete record at byte {damaged.end}."
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    for split in (row for batch in batches for row in batch.to_struct_array()):
        path, entry = split["path"].as_py(), split["entry"].as_py()
        offsets, successors = (
            split[name].values.to_numpy() for name in ("offsets", "successors")
        )
        _, reachable = _trace_record_chains(offsets, successors, entry)
        offsets, successors = (
            offsets[reachable].tolist(),
            successors[reachable].tolist(),
        )
        with _open(path) as file:
            data = file.read_at(successors[-1] - entry, entry)
        records = [
            (path, offset, *record)
            for offset, successor in zip(offsets, successors)
            for record in parse_records(data[offset - entry : successor - entry])
        ]
        columns = list(map(pa.array, zip(*records), types))
        yield pa.record_batch(
            columns, ["path", "offset", "header", "http_header", "payload"]
        )


def header_field(name: str) -> Column:
    """Extract a field from the ``header`` column, or null if it is missing or empty."""
    value = F.regexp_extract("header", rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from the archives at ``path``, either uncompressed or gzipped per record.

    Each row has ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, the
    full ``header``, the ``http_header`` if present, and the ``payload`` after it. Empty files and
    directories produce no rows. A corrupt or truncated archive raises ``DamagedArchiveError``; with
    ``strict=False``, the records before the corruption are returned instead.

    Tasks read byte ranges through Arrow, which supports mounted paths, HDFS, S3, GCS and Azure.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select(F.col("_metadata.file_path").alias("path"), "length").filter(
        "length > 0"
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        files.agg(F.sum(n_splits), F.max(n_splits)).fillna(1).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_splits / SPLITS_PER_TASK)
    )

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    ranges = files.withColumn("start", starts).repartition(n_tasks, "path", "start")
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    splits = materialize(ranges.mapInArrow(_scan_splits, SPLIT_SCHEMA), "candidates")
    entries = _resolve_split_entries(splits, max_splits)
    if strict:
        _validate_record_chains(files, entries)

    start = F.col("offset") - F.col("offset") % split_bytes
    entries = entries.select(
        "path", start.alias("start"), F.col("offset").alias("entry")
    )
    # Repartition explicitly to prevent coalescing: these rows are few but expensive to process.
    resolved = splits.drop("exits").join(entries, ["path", "start"])
    records = resolved.repartition(n_tasks, "path", "entry").mapInArrow(
        _read_splits, RECORD_SCHEMA
    )
    return records.withColumns(
        {
            "record_type": header_field("WARC-Type"),
            "record_id": header_field("WARC-Record-ID"),
            "refers_to": header_field("WARC-Refers-To"),
            "url": header_field("WARC-Target-URI"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from the record that each row refers to.

    Pass only a few small columns. The struct is null if the row has no reference or the referenced
    record is not in ``records``.
    """
    records = materialize(records, "records")
    originals = records.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    revisits = records.filter(F.col("refers_to").isNotNull())
    return join_skewed(
        records, with_key_counts(originals, revisits, "refers_to"), "refers_to"
    )
