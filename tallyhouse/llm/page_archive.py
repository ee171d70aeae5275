"""Write web pages to a WARC archive with deduplicated payloads, and list the archive's contents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.warc_source import read_warc, write_warc
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

_PAGE_HEADER = "Page-ID"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets: the one Spark's conv() emits, then the one RFC 4648 defines.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def archive_pages(
    pages_df: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``). ``captured_at`` must be in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as
    a response record, and the others as revisit records that reference it and have no payload. A null ``html`` is
    treated as an empty payload, and a null ``url`` falls back to a ``urn:page`` URI. A page with a null ID is always
    written as a response. Duplicate input rows produce duplicate records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumns(
        {
            "content": F.unhex(F.sha2("payload", 256)),
            "url": F.coalesce("url", F.concat_ws(":", F.lit("urn:page"), "page_id")),
        }
    )
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    records_df = lookup(
        payloads_df, materialize(originals_df, "repeated-payloads"), ["content"]
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("record_date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias(
            "payload_digest"
        ),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.create_map(
            F.lit(_PAGE_HEADER),
            F.col("page_id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, _REVISIT_PROFILE),
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page record, with its payload size, digest and integrity check result.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``intact``.
    Size and digest are computed from the stored payload. A revisit takes them from the response it references, whose
    page ID is in ``refers_to``. ``intact`` is true when the computed digest matches the record's declared digest.
    If the referenced response is missing, the size, digest and ``refers_to`` are null and ``intact`` is false.
    """

    def records(record_type: str, *columns: Column | str, **options: bool) -> DataFrame:
        page_id = (
            F.col("headers")[_PAGE_HEADER.lower()].try_cast("long").alias("page_id")
        )
        records_df = read_warc(
            spark, path, F.col("record_type") == record_type, **options
        )
        return records_df.select(
            page_id, "record_type", F.col("payload_digest").alias("stated"), *columns
        )

    metrics = F.length("payload").cast("long").alias("payload_bytes"), payload_digest(
        F.col("payload")
    ).alias("digest")
    responses_df = materialize(records("response", "record_id", *metrics), "responses")
    lookup_df = responses_df.select(
        "record_id", "payload_bytes", "digest", F.col("page_id").alias("refers_to")
    ).distinct()
    revisits_df = records(
        "revisit", F.col("refers_to").alias("record_id"), payloads=False
    )
    return responses_df.unionByName(
        lookup(revisits_df, lookup_df, ["record_id"]), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        F.coalesce(
            F.col("stated") == F.concat(F.lit("sha1:"), "digest"), F.lit(False)
        ).alias("intact"),
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, converting every 10 hex digits to 8 Base32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*chunks), *_BASE32_DIGITS)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and content hash, so record IDs are stable across task retries."""
    name_hash = F.md5(F.concat_ws("|", page_id_col, F.hex("content")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
