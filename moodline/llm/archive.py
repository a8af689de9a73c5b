"""A content-addressed web archive that stores deduplicated payloads separately from headers.

The archive has two Parquet tables. `payloads` stores the bytes keyed by their SHA-256 (`address`).
`headers` stores each record's raw header and payload address. Joining them reconstructs the records
byte for byte. Payloads are bucketed by address, so they are shuffled only on write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.frames import temp_column_name, sanitize_text
from moodline.llm.warc import format_header, header_field, sha1_base32
from moodline.session import temporary_settings
from moodline.storage.files import Location
from moodline.storage.scratch import materialize, scratch_scope

POPULAR_MIN_USES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The standard WARC profile URI for revisits of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_SCHEMA = "address binary, payload binary, n_uses bigint"
_METADATA_FILE = "_archive.json"

# Without this, shuffle files keep a copy of all payloads on executor disks until the next GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@dataclass(frozen=True)
class Archive:
    """A write-once archive stored in `folder`, readable after the write has succeeded."""

    spark: SparkSession
    folder: str

    def write_records(self, records: DataFrame) -> None:
        """Write `read_warc` rows, including any extra columns. Existing digests are not used."""
        payloads = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
        headers = payloads.select(
            F.struct("*").dropFields("payload").alias("record"),
            F.when(F.length("payload") > 0, _content_address(F.col("payload"))).alias(
                "address"
            ),
        )
        self._write(headers, payloads)

    @scratch_scope()
    def write_pages(
        self, pages: DataFrame, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html`. Other columns are ignored.

        The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads
        of at least `min_revisit_bytes`, the one with the largest id becomes a response record and
        the rest become revisit records. Null ids sort lowest, and rows tied for the largest id are
        all responses. A null URL becomes `about:blank`. Spaces and control characters in URLs are
        percent-encoded.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        page_metadata = materialize(
            pages.select(
                "page_id",
                _target_uri(F.coalesce("url", F.lit("about:blank"))).alias("url"),
                _content_address(payload).alias("address"),
                sha1_base32(payload).alias("digest"),
                F.length(payload).alias("n_bytes"),
            )
        )
        latest = F.max(F.struct("page_id", "url")).alias("latest")
        groups = page_metadata.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy(
            "address"
        )
        duplicates = materialize(
            groups.agg(latest, F.count("*").alias("n")).filter("n > 1").drop("n")
        )
        is_revisit = F.col("latest").isNotNull() & ~F.expr("page_id <=> latest.page_id")
        headers = page_metadata.join(duplicates, "address", "left").select(
            F.struct(_build_page_headers(is_revisit, date).alias("head")).alias(
                "record"
            ),
            F.when(~is_revisit, F.col("address")).alias("address"),
        )
        self._write(headers, pages.select(payload.alias("payload")))

    def records(self) -> DataFrame:
        """Reconstruct the original records. Reading fails on a missing payload or hash mismatch.

        Frequently referenced payloads are hot keys: the bucketed join would send all their records
        to one task. They use a separate join that adaptive query execution (AQE) can split.
        """
        n_buckets = (Location(self.spark, self.folder) / _METADATA_FILE).read_json()[
            "n_buckets"
        ]
        headers = self.spark.read.parquet(self._path("headers"))
        payloads = self.spark.read.schema(_PAYLOAD_SCHEMA).parquet(
            self._path("payloads")
        )
        hot_payloads = payloads.filter(F.col("n_uses") >= POPULAR_MIN_USES)
        payload_refs = headers.filter("address IS NOT NULL")
        unskewed_refs = payload_refs.join(hot_payloads, "address", "anti")
        joined = unskewed_refs.join(
            self._bucketed_payloads(n_buckets), "address", "left"
        )
        error_message = F.concat(
            F.lit("payload missing or damaged: "), F.hex("address")
        )
        hash_matches = _content_address(F.col("payload")) == F.col("address")
        verified = F.when(hash_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        return (
            joined.union(payload_refs.join(hot_payloads, "address"))
            .select("record.*", verified.alias("payload"))
            .union(headers.filter("address IS NULL").select("record.*", F.lit(b"")))
        )

    def _path(self, table: str) -> str:
        return (Location(self.spark, self.folder) / table).path

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        headers.write.parquet(self._path("headers"), compression="zstd")
        # With one bucket per shuffle partition, the aggregation already co-locates each bucket.
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        deduplicated = payloads.groupBy(
            _content_address(F.col("payload")).alias("address")
        ).agg(F.first("payload").alias("payload"), F.count("*").alias("n_uses"))
        name = temp_column_name()
        writer = deduplicated.write.bucketBy(n_buckets, "address").sortBy("address")
        with temporary_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(
                name, "parquet", path=self._path("payloads"), compression="zstd"
            )
        self.spark.sql(f"DROP TABLE {name}")
        (Location(self.spark, self.folder) / _METADATA_FILE).write_json(
            {"n_buckets": n_buckets}
        )

    def _bucketed_payloads(self, n_buckets: int) -> DataFrame:
        """Read the payloads as a bucketed table.

        Spark reads bucketing metadata only from the catalog, so a table is registered temporarily.
        The table is external, so dropping it keeps the files.
        """
        name = temp_column_name()
        path = self._path("payloads").replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({_PAYLOAD_SCHEMA}) USING parquet CLUSTERED BY (address) "
            f"SORTED BY (address) INTO {n_buckets} BUCKETS LOCATION '{path}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index by parsing records written by `write_pages` and resolving revisits.

    Returns `page_id`, the full payload's `payload_bytes` and `payload_digest`, `record_type`, and,
    for revisits, the id of the referenced page in `refers_to`.
    """
    parsed = materialize(
        records.select(
            header_field("WARC-Page-ID").cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            F.coalesce(*map(header_field, ("WARC-Refers-To", "WARC-Record-ID"))).alias(
                "holder"
            ),
        )
    )
    responses = parsed.filter("record_type = 'response'")
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = parsed.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = revisits.join(materialize(targets), "holder", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _target_uri(url: Column) -> Column:
    url = sanitize_text(url)

    def percent_encode(char: Column) -> Column:
        escaped = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.rlike(r"[\x00-\x20\x7F]"), escaped).otherwise(char)

    encoded = F.array_join(F.transform(F.split(url, ""), percent_encode), "")
    return F.when(url.rlike(r"[\x00-\x20\x7F]"), encoded).otherwise(url)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic, name-based UUID so reruns and task retries write identical bytes."""
    digest = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), url_col, "digest")
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_headers(is_revisit: Column, date: str) -> Column:
    n_bytes = F.col("n_bytes")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("latest.page_id", "latest.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("latest.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(n_bytes),
    }
    return F.concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")
