"""A web archive that stores each payload once.

``payloads`` holds the distinct payloads under their SHA-256 digest, and
``records`` the exact header bytes of every record with the digest of its
payload. Joining the two gives back the original WARC/1.1 records. The first
record with a payload is a response; later ones revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"
#: Digits of Java's base 32, and those of RFC 4648 in the same order.
_JAVA_DIGITS, _DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary data in base 32, as WARC headers give it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _JAVA_DIGITS, _DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.regexp_replace(F.md5(page_id.cast("string").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _header(date: str) -> Column:
    """Header bytes of a record: the WARC fields, then the HTTP fields that precede the payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), "bytes", F.lit(_LINE * 2))
    fields = F.concat_ws(
        _LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.lit(f"WARC-Date: {date}"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))))
    return F.concat(fields, F.lit(_LINE * 2), http).cast("binary")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` below ``folder``, which must not exist.

    The payload is the page in UTF-8, empty for a null. Of records with equal
    payloads of at least ``least_bytes`` the one with the smallest ``page_id``
    is the response that the others refer to; shorter payloads are responses
    all. A page without an id revisits if it can. Pages that share an id are
    of one type. ``date`` is the capture time to state. Other columns are not
    looked at.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    facts = pages.select("page_id", "url", digest.alias("digest"), sha1_base32(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("bytes"))
    first = facts.groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = F.when((F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    (facts.join(first, "digest").withColumn("refers_to", refers)
     .select("page_id", "refers_to", "digest", _header(date).alias("header"))
     .write.parquet(f"{folder}/records", compression="zstd"))
    (pages.select(digest.alias("digest"), payload.alias("payload")).groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads", compression="zstd"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``record``.

    Payloads are checked against the digest they are stored under; a damaged
    one ends the job. ``record`` has the original bytes; only records that
    hold a payload get one. Leaving ``record`` out of a query spares moving them.
    """
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("long"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload", checked.alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/records")
    responses = records.filter("refers_to is null").join(payloads, "digest")
    revisits = records.filter("refers_to is not null").join(payloads.drop("payload"), "digest").withColumn("payload", F.lit(b""))
    kind = F.regexp_extract(F.decode("header", "UTF-8"), r"\r\nWARC-Type: (\w+)", 1)
    return responses.unionByName(revisits).select(
        "page_id", kind.alias("record_type"), "refers_to", "payload_bytes", "payload_digest",
        F.concat("header", "payload", F.lit((_LINE * 2).encode())).alias("record"))
