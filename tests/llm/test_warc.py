"""Tests for WARC round trips and record boundary detection."""

import gzip
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from moodmill.llm import queries, warc_files
from moodmill.llm.warc_reader import DamagedArchiveError, read_warc
from moodmill.llm.warc_writer import write_warc
from tests.handmade import collect_sorted_rows
from tests.llm.handmade import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    prose,
    table,
    write_tables,
)


def record(payload, declared_length=None):
    """Build a WARC record, optionally overriding its Content-Length header."""
    length = len(payload) if declared_length is None else declared_length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            length,
            payload,
        )
    )


def make_payloads_with_embedded_records():
    """Build payloads with embedded records, one of which ends where the next real record starts."""
    rng = random.Random(1)
    embedded = record(b"quoted")
    return [
        b"",
        embedded * 40,
        b"x" * 500 + embedded[:-4],
        record(record(embedded * 3)),
        record(b"", 10**15) + b"WARC/1.1\r\n" * 50,
        gzip.compress(embedded, mtime=0) * 20,
        *(rng.randbytes(rng.randrange(300)) for _ in range(12)),
    ]


@pytest.mark.parametrize(
    "split_bytes, compressed", [(97, False), (1 << 20, False), (700, True)]
)
def test_reader_ignores_embedded_records(spark, tmp_path, split_bytes, compressed):
    payloads = make_payloads_with_embedded_records()
    expected = []
    data = b""
    for payload in payloads:
        expected.append((len(data), "resource", payload))
        data += gzip.compress(record(payload), 0) if compressed else record(payload)
    (tmp_path / "a crawl 100%.warc").write_bytes(data)
    (tmp_path / "copy.warc").write_bytes(data)
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert collect_sorted_rows(
        records_df.select("offset", "record_type", "payload")
    ) == sorted(2 * expected)


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    complete_record = record(b"first")
    # Deliberately truncate the second record after a complete record embedded in its payload.
    (tmp_path / "cut.warc").write_bytes(
        complete_record + record(record(b"quoted") + b"rest")[:-8]
    )
    with pytest.raises(
        DamagedArchiveError, match=f"cut.warc .* byte {len(complete_record)}"
    ):
        read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"first",)]


def test_sample_pages_round_trip(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_equals_sql(result_df, sample_dir, queries.ARCHIVED_PAGES_SQL)


def test_duplicate_payloads_meeting_min_size_become_revisits(
    spark, tmp_path, any_table_size
):
    html_with_records = "<pre>" + record(b"quoted").decode() * 3
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        html_with_records,
        prose(1, 300_000),
    ]
    pages = [
        (50 - i, None, body)
        for i, body in enumerate(3 * bodies + [html_with_records] * 40)
    ]
    data_dir = write_tables(tmp_path, pages=pages + pages[-2:])
    assert_equals_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries.ARCHIVED_PAGES_SQL
    )


def test_urls_cannot_inject_headers_and_revisits_have_no_payload(spark, tmp_path):
    # The first URL attempts header injection by mimicking the end of a header block.
    body = "x" * 100
    long_url = "https://example.org/" + "a" * 40_000
    pages = [(1, "a\r\nContent-Length: 0\r\n\r\nWARC/1.1", body), (2, long_url, body)]
    write_warc(table(spark, "pages", [*pages, (None, None, body)]), f"{tmp_path}/out")
    records_df = read_warc(spark, f"{tmp_path}/out", split_bytes=11_000)
    assert collect_sorted_rows(records_df.select("url", "record_type", "payload")) == [
        ("a%0D%0AContent-Length:%200%0D%0A%0D%0AWARC/1.1", "response", body.encode()),
        ("about:blank", "response", body.encode()),
        (long_url, "revisit", b""),
    ]


def test_each_record_can_be_decompressed_from_its_offset(spark, tmp_path):
    output_dir = tmp_path / "crawl é 100%"
    pages = [(i, None, prose(i, 200)) for i in range(30)]
    write_warc(table(spark, "pages", pages), str(output_dir))
    archives = {file.name: file.read_bytes() for file in output_dir.iterdir()}
    assert all(name.endswith(".warc.gz") for name in archives)
    records = read_warc(spark, str(output_dir)).collect()
    assert sorted(row.payload.decode() for row in records) == sorted(
        html for *_, html in pages
    )
    for row in records:
        bytes_from_offset = archives[row.path.rpartition("/")[2]][row.offset :]
        assert gzip.decompress(bytes_from_offset).startswith(row.header.encode())
    with pytest.raises(FileExistsError):
        write_warc(table(spark, "pages", []), str(output_dir))


def test_archive_write_is_idempotent_across_task_retries(spark, tmp_path, monkeypatch):
    def generate_batches(fail):
        yield pa.record_batch({"record": [record(b"first")]})
        if fail:
            raise ConnectionError
        yield pa.record_batch({"record": [record(b"second")]})

    task_context = SimpleNamespace(
        partitionId=lambda: 3, taskAttemptId=iter(range(3)).__next__
    )
    monkeypatch.setattr(
        warc_files, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    with pytest.raises(ConnectionError):
        list(warc_files._write_archive(tmp_path.as_uri(), generate_batches(fail=True)))
    for _ in range(2):
        list(warc_files._write_archive(tmp_path.as_uri(), generate_batches(fail=False)))
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)).select("payload")) == [
        (b"first",),
        (b"second",),
    ]
