"""A content-addressed WARC archive: each payload is stored once, headers apart.

Payloads are named by their SHA-256 digest. A payload that several pages share is written for
the first of them as a ``response``; the others become ``revisit`` records that point to it. Two
tables make up the archive:

``payloads``
    One row per distinct payload: ``digest``, ``payload``, its ``first`` page and ``n_records``, the pages that have it.
``records``
    ``page_id``, ``record_type``, ``refers_to``, ``digest``, ``n_records``, and ``head``: the exact bytes of the WARC header
    block and, for responses, of the HTTP header.

``restore`` joins them back into the payload and the bytes of every original record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one payload that a single join key may have before they are spread.
SPREAD = 1000


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended by CR LF; null lines are left out."""
    return F.concat(*[F.coalesce(F.concat(line if isinstance(line, Column) else F.lit(line), F.lit("\r\n")), F.lit("")) for line in lines])


def record_id(page_id: Column) -> Column:
    """A record's URN, the same in every run."""
    h = F.sha2(F.concat(F.lit("record "), page_id.cast("string")), 256)
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4], F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_shared: int = 100) -> None:
    """Write the two tables of an archive under ``folder``.

    ``date`` is the capture time for all records, such as ``2026-01-01T00:00:00Z``. Payloads are the
    UTF-8 bytes of ``html_col``; null counts as empty. Payloads of fewer than ``min_shared`` bytes always get
    a ``response``. Of larger equal ones the row with the smallest id is the response. Rows with a null id are
    left out; repeated rows of the id that is a response are responses too. A null URL gives a
    record without a target address.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))

    # Equal payloads meet within each task first, so a page with very many copies is moved only a few times.
    shared = rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first"), F.count("*").alias("n_records"))
    shared.write.parquet(f"{folder}/payloads")
    firsts = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first", "n_records")

    found = rows.drop("payload").join(firsts, "digest")
    revisit = (F.col("size") >= min_shared) & (F.col("page_id") != F.col("first"))
    http = F.when(~revisit, _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("size")), ""))
    http = F.coalesce(http, F.lit(""))
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(~revisit, F.lit("Content-Type: application/http; msgtype=response")),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        "",
    )
    found.select(
        "page_id",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        "digest",
        "n_records",
        F.concat(head, http).cast("binary").alias("head"),
    ).write.parquet(f"{folder}/records")


def restore(spark, folder: str) -> DataFrame:
    """Every record of an archive with its ``payload``, and the ``record`` as bytes of a WARC file.

    The bytes of a revisit hold no payload, as the format asks; the column has the one it refers
    to. Each stored payload is checked against its digest once, and a damaged one ends the job.
    Records of a payload with very many revisits are spread over several keys.
    """
    records, payloads = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    keys = F.ceil(F.col("n_records") / SPREAD).cast("int")
    spread = payloads.select("digest", intact.alias("payload"), F.explode(F.sequence(F.lit(0), keys - 1)).alias("key"))
    whole = records.withColumn("key", F.pmod(F.xxhash64("page_id"), keys).cast("int")).drop("n_records").join(spread, ["digest", "key"]).drop("key")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return whole.withColumn("record", F.concat("head", body, F.lit(b"\r\n\r\n")))
