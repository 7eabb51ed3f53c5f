"""Write web pages to WARC archives with payload deduplication, and read back their metadata."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.llm.exact_dedup import with_canonical_rank
from medlattice.llm.warc.source import read_warc, write_warc
from medlattice.sources.scratch import materialize

PAGE_ID_FIELD = "X-Page-ID"
REFERS_TO_FIELD = "X-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, compress: bool = True
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response
    record, and the others get revisit records that refer to it. Smaller payloads are always written as responses.
    Null ids sort last, and tied rows produce exactly one response. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and other columns are ignored. An empty DataFrame produces an empty directory.
    """
    date = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    page_id = F.col("page_id")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit("about:blank")).alias("url")
    # The row with the highest rank is canonical, so invert the id's bits to rank the smallest id highest.
    rank = F.struct(F.bitwise_not(page_id).alias("priority"), page_id, url)
    hashed_df = pages.select(
        rank.alias("rank"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    is_large = F.length("payload") >= min_revisit_bytes

    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("rank"))
    )
    deduped_df = (
        hashed_df.filter(is_large)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    deduped_df = deduped_df.withColumn("record_id", _response_id(F.col("rank"), date))
    if min_revisit_bytes > 0:
        deduped_df = deduped_df.unionByName(
            hashed_df.filter(~is_large), allowMissingColumns=True
        )
    responses_df = deduped_df.select(
        *_common_columns("response", date, F.length("payload")), "record_id", "payload"
    )

    metadata_df = hashed_df.filter(is_large).select(
        "digest",
        F.col("rank")
        .withField("row_no", F.monotonically_increasing_id())
        .alias("rank"),
        F.length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    duplicates_df = with_canonical_rank(materialize(metadata_df, "payloads")).filter(
        "rank != winner"
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.col("winner.url"),
        "WARC-Refers-To-Date": date,
        REFERS_TO_FIELD: F.col("winner.page_id"),
    }
    revisits_df = duplicates_df.select(
        *_common_columns("revisit", date, F.col("size"), revisit_fields),
        _response_id(F.col("winner"), date).alias("refers_to"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
    )
    write_warc(
        responses_df.unionByName(revisits_df, allowMissingColumns=True), path, compress
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page written by ``archive_pages``: ``page_id``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1), ``record_type``, ``refers_to`` (for a revisit, the page id of the original response) and ``url``.

    Size and digest are computed from the payload for responses, and taken from the headers for revisits.
    """
    columns = [
        "record_type",
        "target_uri",
        "payload_digest",
        "other_fields",
        "http_headers",
        "payload",
    ]
    records_df = read_warc(
        spark, path, columns, where=F.col("record_type").isin("response", "revisit")
    )
    is_revisit = F.col("record_type") == "revisit"
    size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("bigint")
    ).otherwise(F.length("payload"))
    digest = F.when(is_revisit, F.substring_index("payload_digest", ":", -1)).otherwise(
        _hex_to_base32(F.col("sha1"))
    )
    return records_df.select(
        "*", prevent_filter_pushdown(F.sha1("payload")).alias("sha1")
    ).select(
        F.col("other_fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("other_fields")[REFERS_TO_FIELD.lower()]
        .cast("bigint")
        .alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def _common_columns(
    warc_type: str, date: Column, size: Column, fields: dict[str, Column] | None = None
) -> list[Column]:
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    return [
        F.lit(warc_type).alias("record_type"),
        date.alias("date"),
        F.col("rank.url").alias("target_uri"),
        _string_map({PAGE_ID_FIELD: F.col("rank.page_id"), **(fields or {})}).alias(
            "other_fields"
        ),
        F.lit(200).alias("http_status"),
        _string_map(http_headers).alias("http_headers"),
    ]


def _string_map(entries: dict[str, Column]) -> Column:
    return F.create_map(
        *[
            part
            for name, value in entries.items()
            for part in (F.lit(name), value.cast("string"))
        ]
    )


def _response_id(page: Column, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive its response's id without a join."""
    name_hash = F.md5(
        F.concat_ws(" ", "digest", page["page_id"].cast("string"), page["url"], date)
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32, 40 bits at a time."""
    digits = F.concat(
        *[
            F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
