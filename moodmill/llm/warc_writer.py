"""Writing pages to WARC archives, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.warc_files import write_archives
from moodmill.operators.lookup import broadcast_if_small
from moodmill.operators.skew import join_skewed
from moodmill.workspace import materialize

MIN_REVISIT_BYTES = 100
REVISIT_ROW_BYTES = 160
LINE_END = "\r\n"
# The WARC 1.1 profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``digest`` and the ``original`` page id for each duplicate payload."""
    digests = pages.filter(F.octet_length("payload") >= min_bytes).select(
        "page_id", "digest"
    )
    digests = materialize(digests, "digests")
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    )
    duplicates = join_skewed(digests, originals.filter("count > 1"), "digest")
    return materialize(duplicates.filter("page_id > original").distinct(), "revisits")


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(":", page_id.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record(date: str) -> Column:
    """Serialize a page as a binary WARC record, omitting null header fields."""
    is_revisit = F.col("original").isNotNull()
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: ",
    ]
    http_header = F.concat(
        F.lit(LINE_END.join(http_lines)), F.octet_length("payload"), F.lit(2 * LINE_END)
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    block = F.concat(http_header, body, F.lit(2 * LINE_END))
    return F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), block).cast(
        "binary"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the new directory ``path``.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the
    smallest id is written as a response and the rest as revisits of it. Null html becomes an empty
    payload and a null url becomes ``about:blank``. Duplicate rows produce duplicate records, and a
    row with a null id is always a response. Other columns are ignored. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Each task writes one ``.warc.gz`` archive, compressed per record.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    revisits = broadcast_if_small(
        _find_revisits(pages, min_revisit_bytes), REVISIT_ROW_BYTES
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.join(revisits, ["page_id", "digest"], "left")
    write_archives(pages.select(_record(date).alias("record")), path)
