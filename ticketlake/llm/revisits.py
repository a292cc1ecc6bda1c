"""Resolve WARC revisit records into full responses.

When a server returns "304 Not Modified", a crawler stores only that response. The payload comes from the latest
earlier full response for the same canonical URL, provided their validators match. The stored headers are
updated with those of the 304 response (RFC 9111, sections 3.2 and 4.3.4).

The as-of join sorts only keys and range-partitions them by both URL and time, so a frequently polled URL is
spread across many tasks instead of causing skew. Payloads are shuffled once, at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    last,
    lit,
    lower,
    regexp_replace,
    spark_partition_id,
    split,
    struct,
    when,
)

from ticketlake.functions.columns import first_match, let
from ticketlake.llm.corpus import keep_max_per_key, has_duplicate_keys
from ticketlake.llm.warc import canonical_url, header
from ticketlake.operators.execution import checkpoint, materialize, with_columns_once
from ticketlake.operators.joins import join_summary

# Headers that a revisit never updates: hop-by-hop headers and those that describe the stored body.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = "warc_type = 'response' and http_status = 200 and not is_partial"
_RECORD_COLUMNS = (
    "record_id",
    "warc_type",
    "target_uri",
    "captured_at",
    "profile",
    "payload_digest",
    "http_headers",
)


def resolve_revisits(records: DataFrame, require_validator: bool = False) -> DataFrame:
    """Return one row per revisit in the output of ``parse_warc_records``, joined to its original response.

    The columns are ``record_id``, ``target_uri``, ``canonical_url``, ``captured_at``, ``outcome``, the
    ``validator`` that was compared, the ``original_id`` and ``original_captured_at`` of the latest strictly earlier
    response with status 200 and a complete body, and the merged ``http_headers`` and ``payload``. The last two are
    null unless the outcome is ``resolved``. The other outcomes are:

    - ``unlocatable`` if the revisit has no valid URL or timestamp;
    - ``no_original`` if no such response exists;
    - ``changed`` if the first validator present in both records differs. The order of precedence is payload
      digest (identical-payload-digest profile only), ETag (weak or strong), then Last-Modified;
    - ``unverified`` if the records have no validator in common and ``require_validator`` is set.

    Among responses with the same timestamp, the one with the highest id is used. Records are deduplicated by id,
    and those with a null id are dropped. Empty payloads are valid, and large payloads are not truncated. Other
    columns and record types are ignored, and empty input produces an empty result.
    """
    is_relevant = expr(
        f"record_id is not null and (warc_type = 'revisit' or {_IS_FULL_RESPONSE})"
    )
    records = records.select(
        *_RECORD_COLUMNS, "http_status", "is_partial", "payload"
    ).where(is_relevant)
    captures = _prepare_captures(records)
    if has_duplicate_keys(captures, "record_id"):
        records = keep_max_per_key(records, "record_id", "payload")
        captures = _prepare_captures(records)

    revisits = join_summary(
        captures.where("not is_full"), _as_of_join_originals(captures), ["record_id"]
    )
    originals = captures.where("is_full").selectExpr(
        "record_id as original_id", "struct(*) as original"
    )
    payloads = records.where(_IS_FULL_RESPONSE).selectExpr(
        "record_id as original_id", "payload"
    )
    validated_df = _validate_revisits(
        join_summary(revisits, originals, ["original_id"]), require_validator
    )
    payload = when(col("outcome") == "resolved", col("payload"))
    return join_summary(
        materialize(validated_df, "revisits"), payloads, ["original_id"]
    ).withColumn("payload", payload)


def _prepare_captures(records: DataFrame) -> DataFrame:
    enriched_df = records.withColumns(
        {
            "canonical_url": canonical_url("target_uri"),
            "is_full": expr(_IS_FULL_RESPONSE),
        }
    )
    return materialize(enriched_df.drop("payload"), "captures")


def _as_of_join_originals(captures: DataFrame) -> DataFrame:
    """Return each revisit's ``record_id`` and its ``original_id`` (null if unmatched) using an as-of join.

    A window function finds the original within the same range partition. Otherwise, the only candidate is the
    last response across all preceding partitions, which comes from a lookup table with one row per partition.
    """
    sort_columns = ["canonical_url", "captured_at", "is_full", "record_id"]
    keys_df = captures.select(*sort_columns).dropna().repartitionByRange(*sort_columns)
    partitioned_df = checkpoint(keys_df.withColumn("slice", spark_partition_id()))
    response_key = when(
        col("is_full"), struct("canonical_url", "captured_at", "record_id")
    )
    last_responses = partitioned_df.groupBy("slice").agg(
        F.max(response_key).alias("last")
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_responses.select(
        "slice", F.max("last").over(preceding_window).alias("carried")
    )

    url_window = Window.partitionBy("slice", "canonical_url").orderBy(*sort_columns[1:])
    original_id = coalesce(
        last(response_key["record_id"], ignorenulls=True).over(url_window),
        when(
            col("carried.canonical_url") == col("canonical_url"),
            col("carried.record_id"),
        ),
    )
    matched_df = partitioned_df.join(broadcast(carryover_df), "slice").withColumn(
        "original_id", original_id
    )
    return matched_df.where("not is_full").select("record_id", "original_id")


def _validate_revisits(pairs: DataFrame, require_validator: bool) -> DataFrame:
    """Validate each revisit against its ``original``, and merge their headers if the outcome is ``resolved``."""
    revisit_headers = col("http_headers")
    original_headers = col("original.http_headers")

    def extract_etag(headers: Column) -> Column:
        return regexp_replace(header(headers, "etag"), "^W/", "")

    digest_matches = lower("payload_digest") == lower("original.payload_digest")
    validator_checks = {
        "payload_digest": when(
            col("profile").endswith("identical-payload-digest"), digest_matches
        ),
        "etag": extract_etag(revisit_headers) == extract_etag(original_headers),
        "last_modified": header(revisit_headers, "last-modified")
        == header(original_headers, "last-modified"),
    }
    compared_df = with_columns_once(
        pairs,
        agrees=struct(*[check.alias(name) for name, check in validator_checks.items()]),
    )
    is_unchanged = coalesce(*[col("agrees")[name] for name in validator_checks])
    outcome_conditions = {
        "unlocatable": col("canonical_url").isNull() | col("captured_at").isNull(),
        "no_original": col("original_id").isNull(),
        "changed": ~is_unchanged,
        "unverified": is_unchanged.isNull() & lit(require_validator),
    }
    return compared_df.withColumn(
        "outcome", first_match(outcome_conditions, "resolved")
    ).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "captured_at",
        "outcome",
        first_match(
            {name: col("agrees")[name].isNotNull() for name in validator_checks}
        ).alias("validator"),
        "original_id",
        col("original.captured_at").alias("original_captured_at"),
        when(
            col("outcome") == "resolved",
            _merge_headers(original_headers, coalesce(revisit_headers, array())),
        ).alias("http_headers"),
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the new headers into the stored ones, replacing all values for each updated name.

    ``PROTECTED_HEADERS`` and any names listed in the new ``Connection`` header are not updated.
    """

    def filter_updatable(connection_names: Column) -> Column:
        def is_updatable(entry: Column) -> Column:
            return ~entry["name"].isin(*PROTECTED_HEADERS) & ~array_contains(
                connection_names, entry["name"]
            )

        return F.filter(new_headers, is_updatable)

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda entry: ~array_contains(updates["name"], entry["name"]),
            ),
            updates,
        )

    connection_header = array_join(
        F.filter(new_headers, lambda entry: entry["name"] == "connection")["value"], ","
    )
    return let(
        let(split(lower(connection_header), r"\s*,\s*"), filter_updatable),
        apply_updates,
    )
