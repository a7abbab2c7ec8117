"""A web archive that stores equal payloads once, and gives back every record.

Payload bytes lie in one table under their SHA-256 digest, the exact header of
each WARC record in another.  Reading joins the two and checks every payload
against its digest.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.shared import stored

#: Equal payloads from this size on are archived once, and other records refer to them.
REVISIT_BYTES = 100
_LINE = "\r\n"
_BLANK = _LINE * 2
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stands for a missing page_id, which comes after all others.
_LAST = 2**63 - 1
_HEADERS = "digest string, revisit boolean, header binary"
_PAYLOADS = "digest string, payload binary"


def _field(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(_LINE))


def _record_id(place: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.nullif(place, F.lit(_LAST)).cast("string"), F.lit("")), F.lit(">"))


def _headers(rows: DataFrame, date: str) -> DataFrame:
    """The WARC and HTTP headers of each record, as they stand before its payload."""
    size, revisit = F.col("payload_bytes"), F.col("revisit")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}"),
        _field("Content-Type", "text/html; charset=utf-8"),
        _field("Content-Length", size.cast("string")),
        F.lit(_LINE),
    )
    block = F.length("http") + F.when(revisit, F.lit(0)).otherwise(size)
    warc = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(F.col("place"))),
        _field("WARC-Date", date),
        F.coalesce(_field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _record_id(F.col("first"))), _field("WARC-Profile", _PROFILE))).otherwise(F.lit("")),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", block.cast("string")),
        F.lit(_LINE),
    )
    return rows.withColumn("http", http).select("digest", "revisit", F.concat(warc, "http").cast("binary").alias("header"))


def write_archive(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> None:
    """Write a WARC record for each page, as the tables ``folder``/headers and ``folder``/payloads.

    The payload is the page's html in UTF-8 (null: empty).  Of pages with equal
    payloads of at least ``REVISIT_BYTES`` bytes, that with the smallest page_id is
    a response and the others revisit it; smaller payloads are all responses.  A
    null page_id comes after all others; rows that repeat a page_id and its payload
    give records of the same kind.  Line breaks in a url become spaces.
    """
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload, place = F.coalesce("html", F.lit("")).cast("binary"), F.coalesce(F.col("page_id").cast("long"), F.lit(_LAST))
    staged = pages.select(place.alias("place"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = stored(staged.select("place", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "page-digests")
    first = rows.groupBy("digest").agg(F.min("place").alias("first"))

    # Each payload comes from its first page, so that of a very common one a single copy is sorted and stored.
    sources = first.select("digest", F.col("first").alias("place")).hint("shuffle_hash")
    payloads = staged.select("digest", "place", "payload").join(sources, ["digest", "place"], "left_semi")
    payloads.dropDuplicates(["digest", "place"]).select("digest", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")

    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("place") != F.col("first"))
    headers = _headers(rows.join(first, "digest").withColumn("revisit", revisit), date)
    headers.write.option("compression", "zstd").parquet(f"{folder}/headers")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; one that doesn't match its digest stops the job."""
    wrong = F.raise_error(F.concat(F.lit("the archive holds a damaged payload: "), "digest"))
    stored_once = spark.read.schema(_PAYLOADS).parquet(f"{folder}/payloads")
    return stored_once.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive with all its bytes: digest (of its full payload) and record."""
    headers, end = spark.read.schema(_HEADERS).parquet(f"{folder}/headers"), F.lit(_BLANK).cast("binary")
    responses = headers.where("not revisit").join(_payloads(spark, folder), "digest")
    whole = responses.select("digest", F.concat("header", "payload", end).alias("record"))
    return whole.union(headers.where("revisit").select("digest", F.concat("header", end).alias("record")))


def parsed_records(records: DataFrame) -> DataFrame:
    """What WARC records of HTTP responses say, from the bytes in ``record``.

    page_id, url, record_type, refers_to (page_id), payload_digest, payload_bytes and
    payload, which is null in a revisit; its digest and size are those of the full payload.
    """

    def head(data: str) -> Column:
        return F.concat(F.substring_index(F.col(data).cast("string"), _BLANK, 1), F.lit(_LINE))

    def rest(data: str, after: str, size: Column) -> Column:
        return F.substring(F.col(data), F.octet_length(after) + 3, size)

    def field(header: str, name: str, value: str = ".*") -> Column:
        return F.nullif(F.regexp_extract(header, rf"\n{name}: ({value})\r", 1), F.lit(""))

    def page(name: str) -> Column:
        return field("warc", name, "<urn:page:.*>").substr(11, 20)

    blocks = records.withColumn("warc", head("record"))
    blocks = blocks.withColumn("block", rest("record", "warc", field("warc", "Content-Length").cast("int"))).withColumn("http", head("block"))
    kind = field("warc", "WARC-Type")
    return blocks.select(
        F.rtrim(page("WARC-Record-ID"), F.lit(">")).try_cast("long").alias("page_id"),
        field("warc", "WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        F.rtrim(page("WARC-Refers-To"), F.lit(">")).try_cast("long").alias("refers_to"),
        F.substring_index(field("warc", "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        field("http", "Content-Length").cast("long").alias("payload_bytes"),
        F.when(kind != "revisit", rest("block", "http", F.lit(2**31 - 1))).alias("payload"),
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived page with its html, that of revisits too: page_id, url and html."""
    records = parsed_records(read_records(spark, folder)).drop("payload")
    payloads = _payloads(spark, folder).withColumnRenamed("digest", "payload_digest")
    return records.join(payloads, "payload_digest").select("page_id", "url", F.col("payload").cast("string").alias("html"))
