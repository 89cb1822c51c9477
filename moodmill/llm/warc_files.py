"""Writing records to ``.warc.gz`` files, with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame

from moodmill.llm.warc_format import GZIP_WBITS
from moodmill.sources.filesystem import Location, published

# Level 6 takes 50% longer and produces archives that are only 6% smaller.
GZIP_LEVEL = 1


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    # Hadoop leaves non-ASCII characters unescaped, which Arrow rejects.
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation))


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden file, then rename it unless another attempt committed first."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    (filesystem, folder), task_context = resolve_filesystem(folder), TaskContext.get()
    temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    archive_path = f"{folder}/part-{task_context.partitionId():05d}.warc.gz"
    with filesystem.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            records = batch["record"].to_pylist()
            file.write(
                b"".join(
                    zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) for record in records
                )
            )
    if filesystem.get_file_info(archive_path).type == FileType.NotFound:
        filesystem.move(temp_path, archive_path)
    yield pa.record_batch({"archive": [archive_path]})


def write_archives(records: DataFrame, path: str) -> None:
    """Write the binary ``record`` column to the new directory ``path``, one archive per partition.

    Spark's built-in writers only compress whole files, which are not splittable. Each archive is
    renamed into place once complete, and the directory once all archives are, so failed or retried
    tasks never expose duplicate or partial records.
    """
    with published(records.sparkSession, path) as staging_path:
        folder = Location(records.sparkSession, staging_path)
        folder.make_folder()
        archives = records.mapInArrow(
            partial(_write_archive, folder.uri()), "archive string"
        )
        archives.write.format("noop").mode("append").save()
