"""Reports on the message feed and on how its messages were routed.

Each function takes ``(spark, folder)``, reads the folder's tables and
returns a DataFrame; nothing is collected. Reports over routes classify
the feed with the same projection the ingest uses, without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.config import Reason, Route
from tablefeed.functions.jsonstrict import StrictJson
from tablefeed.functions.timestamps import seconds_between, utc_floor
from tablefeed.operators import screen as scr
from tablefeed.operators.ledger import ingest_report as report_routes
from tablefeed.operators.quantiles import COPIES, approx_quantile, exact_quantiles
from tablefeed.operators.routing import spread
from tablefeed.operators.schema_check import check_schema
from tablefeed.plans import inputs
from tablefeed.sources.messages import read_messages
from tablefeed.sources.tables import read_table
from tablefeed.workspace import checkpoint_root

HOUR = 3600
DAY = 86400
POSITION = ["record_id", "lane", "lane_offset"]


def _count() -> F.Column:
    return F.count(F.lit(1))


def _n(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _bytes(col: str = "size") -> F.Column:
    return F.coalesce(F.sum(F.coalesce(F.col(col), F.lit(0))), F.lit(0)).cast("bigint")


# -- reading and screening ---------------------------------------------------


def read_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload whole as one message, with its byte length."""
    df = read_table(spark, folder, "feed_messages")
    return read_messages(df, keep=["lane", "lane_offset"]).select(*POSITION, "content", "size")


def size_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Flag messages above 1 MiB from the recorded size; content is never read."""
    msgs = inputs.feed(spark, folder, keep=["lane", "lane_offset"])
    return scr.size_guard(msgs).select(*POSITION, "size", "oversized")


def decode_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message as UTF-8, bad sequences replaced by U+FFFD."""
    msgs = inputs.feed(spark, folder, keep=["lane", "lane_offset"])
    return scr.decode_utf8(msgs).select(*POSITION, "body")


def json_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each message's trimmed text starts and ends like JSON."""
    msgs = inputs.feed(spark, folder, keep=["lane", "lane_offset"])
    return scr.json_shape(msgs).select(*POSITION, "json_shaped")


def screen_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Size first, then JSON shape; survivors keep their decoded body."""
    msgs = inputs.feed(spark, folder, keep=["lane", "lane_offset"])
    return scr.screen_messages(msgs).select(*POSITION, "size", "reason", "body")


def _checked(spark, folder, allow_unknown=False, required=None) -> DataFrame:
    msgs = spread(inputs.feed(spark, folder, keep=["lane", "lane_offset"]))
    screened = scr.screen_messages(msgs).where(F.col("reason") == Reason.OK)
    checked = check_schema(screened, inputs.target(spark, folder), allow_unknown, required)
    return checked.select(*POSITION, "reason")


def check_schema_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Schema verdict of every survivor: first rule broken, or ok."""
    return _checked(spark, folder)


def check_schema_required(spark: SparkSession, folder: str) -> DataFrame:
    """Schema verdict with asset_id and event_time required."""
    return _checked(spark, folder, required=["asset_id", "event_time"])


def check_schema_allow_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Schema verdict that ignores keys the target lacks."""
    return _checked(spark, folder, allow_unknown=True)


def project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages as typed rows of the target table."""
    return inputs.accepted_rows(spark, folder)


def route_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's route and reason in per-record mode."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    return routed.select(*POSITION, "batch_no", "route", "reason")


# -- reports over routes --------------------------------------------------------


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes by route and reason."""
    return report_routes(inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"]))


def batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of 100: messages held and how each kind of verdict split them."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    r = F.col("reason")
    return routed.groupBy("lane", "batch_no").agg(
        _count().alias("n_messages"),
        _n(r == Reason.OVERSIZED).alias("n_oversized"),
        _n(r == Reason.NOT_JSON).alias("n_not_json"),
        _n(r.isin(*Reason.SCHEMA)).alias("n_schema_rejects"),
        _n(r == Reason.OK).alias("n_ok"),
        F.min("lane_offset").alias("first_offset"),
        F.max("lane_offset").alias("last_offset"),
    )


def reject_rates_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane: arrivals and the share that failed, by kind of failure."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    r = F.col("reason")
    failed = F.col("route") == Route.FAILURE
    out = routed.groupBy("lane").agg(
        _count().alias("n_messages"),
        _n(failed).alias("n_failure"),
        _n(r == Reason.OVERSIZED).alias("n_oversized"),
        _n(r == Reason.NOT_JSON).alias("n_not_json"),
        _n(failed & r.isin(*Reason.SCHEMA)).alias("n_schema"),
    )
    return out.withColumn("failure_share", F.col("n_failure") / F.col("n_messages"))


def rejects_by_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per producer, arrival hour and reason."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset", "source", "arrived_at"])
    failed = routed.where(F.col("route") == Route.FAILURE)
    return failed.groupBy("source", utc_floor("arrived_at", HOUR).alias("hour"), "reason").agg(
        _count().alias("n_messages"), _bytes().alias("n_bytes")
    )


def message_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes in power-of-two buckets per route; empty and null sizes in -1."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    size = F.col("size")
    # floor(log2(size)) exactly: one less than the length of size in binary.
    bucket = F.when(F.coalesce(size, F.lit(0)) <= 0, F.lit(-1)).otherwise(F.length(F.bin(size)) - 1)
    return routed.groupBy("route", bucket.cast("int").alias("bucket")).agg(
        _count().alias("n_messages"),
        _bytes().alias("n_bytes"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("max_size"),
    )


def route_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane: every input has exactly one route and the outputs add up."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    route = F.col("route")
    one_route = route.isin(Route.SUCCESS, Route.FAILURE, Route.RETRY)
    out = routed.groupBy("lane").agg(
        _count().alias("n_input"),
        _n(route == Route.SUCCESS).alias("n_success"),
        _n(route == Route.FAILURE).alias("n_failure"),
        _n(route == Route.RETRY).alias("n_retry"),
        _n(~one_route | route.isNull()).alias("_unrouted"),
    )
    balanced = (F.col("n_success") + F.col("n_failure") + F.col("n_retry") == F.col("n_input")) & (
        F.col("_unrouted") == 0
    )
    return out.withColumn("balanced", balanced).drop("_unrouted")


def atomic_mode_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Good records the all-or-nothing batch fate throws away.

    One per-record classification and one aggregate per batch: a batch with
    a schema reject would lose all its ``ok`` rows under the batch fate.
    """
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset"])
    r = F.col("reason")
    per_batch = routed.groupBy("lane", "batch_no").agg(
        _n(r.isin(*Reason.SCHEMA)).alias("culprits"),
        _n(r == Reason.OK).alias("good"),
    )
    tainted = F.col("culprits") > 0
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_batch.agg(
        _count().alias("n_batches"),
        _n(tainted).alias("n_batches_rejected"),
        total("culprits").alias("n_culprits"),
        total(F.when(tainted, F.col("good")).otherwise(0)).alias("n_collateral"),
        total("good").alias("n_success_per_record"),
        total(F.when(~tainted, F.col("good")).otherwise(0)).alias("n_success_atomic"),
    )


# -- reports over accepted rows ------------------------------------------------


def accepted_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events per severity value as stored (case kept, null a group)."""
    rows = inputs.accepted_rows(spark, folder)
    return rows.groupBy("severity").agg(_count().alias("n_events"))


def events_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and event type: accepted events and their time span."""
    rows = inputs.accepted_rows(spark, folder)
    return rows.groupBy("asset_id", "event_type").agg(
        _count().alias("n_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def _lagged(spark, folder, extra=()) -> DataFrame:
    rows = inputs.accepted_rows(spark, folder, keep=["lane", "lane_offset", "arrived_at", *extra])
    rows = rows.where(F.col("event_time").isNotNull())
    return rows.withColumn("lag", seconds_between("arrived_at", "event_time"))


def event_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: how far accepted events lag, late and ahead counts."""
    rows = _lagged(spark, folder).withColumn("hour", utc_floor("arrived_at", HOUR))
    lag = F.col("lag")
    late, ahead = (F.sum(F.when(far, F.col(COPIES)).otherwise(0)) for far in (lag > 600, lag < 0))
    extra = {"max_lag": F.max(lag), "n_late": late, "n_ahead": ahead}
    q = exact_quantiles(rows, ["hour"], "lag", {"p50_lag": 0.5}, extra)
    return q.select("hour", F.col("n").alias("n_events"), "p50_lag", "max_lag", "n_late", "n_ahead")


def event_lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate P50 and P99 of arrival lag per producer."""
    rows = _lagged(spark, folder, extra=("source",))
    return rows.groupBy("source").agg(
        _count().alias("n_events"),
        approx_quantile("lag", 0.5).alias("p50_lag"),
        approx_quantile("lag", 0.99).alias("p99_lag"),
    )


def implausible_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events over 24 h behind or over 60 s ahead of their arrival."""
    rows = _lagged(spark, folder)
    far = (F.col("lag") > 24 * HOUR) | (F.col("lag") < -60)
    return rows.where(far).select(*POSITION, "event_time", "arrived_at", F.col("lag").alias("lag_s"))


def payload_key_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of payloads that are one strict JSON object."""
    rows = inputs.accepted_rows(spark, folder)
    doc = StrictJson("payload")
    objects = rows.where(F.coalesce(doc.valid & doc.is_object, F.lit(False)))
    # A null among the keys stands for the object itself, so that one pass gives the total, too.
    keys = F.concat(F.array_distinct(doc.top_level_keys), F.array(F.lit(None).cast("string")))
    checkpoint_root(spark)
    counts = objects.select(F.explode(keys).alias("key_name")).groupBy("key_name").agg(_count().alias("n_rows")).checkpoint()
    total = counts.where("key_name is null").select(F.col("n_rows").alias("_total"))
    return counts.where("key_name is not null").crossJoin(F.broadcast(total)).select(
        "key_name", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that made messages fail as unknown fields."""
    routed = inputs.feed_routes(spark, folder, keep=["lane", "lane_offset", "arrived_at"])
    tgt = inputs.target(spark, folder)
    bad = scr.decode_utf8(routed.where(F.col("reason") == Reason.UNKNOWN_FIELD))
    keys = F.array_distinct(F.json_object_keys(F.col("body")))
    unknown = F.array_except(keys, F.array(*[F.lit(c) for c in tgt.columns]))
    per_key = bad.select("arrived_at", F.explode(unknown).alias("field"))
    return per_key.groupBy("field").agg(_count().alias("n_messages"), F.min("arrived_at").alias("first_arrival"))


def target_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows the at-least-once ingest wrote more than once."""
    rows = inputs.accepted_rows(spark, folder)
    cols = inputs.target(spark, folder).columns
    return rows.groupBy(*cols).agg(_count().alias("n_copies")).where(F.col("n_copies") > 1)


# -- feed positions, keys and deliveries ------------------------------------------


def dedup_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery per message id: the earliest (then lane, then offset)."""
    df = read_table(spark, folder, "feed_messages")
    order = F.struct("arrived_at", "lane", "lane_offset")
    row = F.struct("lane", "lane_offset", "arrived_at", "size", "content")
    first = df.groupBy("record_id").agg(F.min_by(row, order).alias("r"))
    return first.select("record_id", "r.*")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once and whether their bytes match."""
    df = read_table(spark, folder, "feed_messages")
    digest = F.sha2(F.col("content"), 256)
    out = df.groupBy("record_id").agg(
        _count().alias("n_deliveries"),
        F.count_distinct("lane", "lane_offset").alias("n_offsets"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(digest).alias("_n_content"),
        F.min(digest).alias("_lo"),
        F.max(digest).alias("_hi"),
    )
    same = (F.col("_n_content") == 0) | ((F.col("_n_content") == F.col("n_deliveries")) & (F.col("_lo") == F.col("_hi")))
    return out.where(F.col("n_deliveries") > 1).select(
        "record_id", "n_deliveries", "n_offsets", "first_arrival", "last_arrival", same.alias("same_bytes")
    )


def lane_offset_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane: offset range, gaps, and offsets carried by differing rows.

    Rows at one offset are compared through two independent 64- and 32-bit
    hashes of all their columns, so only 12 bytes per row are shuffled
    instead of the payload.
    """
    df = read_table(spark, folder, "feed_messages")
    cols = [F.col(c) for c in df.columns]
    digest = F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))
    per_offset = df.groupBy("lane", "lane_offset").agg(
        _count().alias("_n"), F.min(digest).alias("_lo"), F.max(digest).alias("_hi")
    )
    out = per_offset.groupBy("lane").agg(
        F.min("lane_offset").alias("min_offset"),
        F.max("lane_offset").alias("max_offset"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("lane_offset").alias("n_distinct_offsets"),
        _n(F.col("_lo") != F.col("_hi")).alias("n_conflicts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct_offsets")
    return out.select("lane", "min_offset", "max_offset", "n_rows", "n_distinct_offsets", missing.alias("n_missing"), "n_conflicts")


def lane_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes per lane against the mean lane, with its top key."""
    df = read_table(spark, folder, "feed_messages")
    per_key = df.groupBy("lane", "msg_key").agg(_count().alias("_n"), _bytes().alias("_b"))
    per_lane = per_key.groupBy("lane").agg(
        F.sum("_n").cast("bigint").alias("n_messages"),
        F.sum("_b").cast("bigint").alias("n_bytes"),
        F.min_by(F.when(F.col("msg_key").isNotNull(), F.col("msg_key")), F.struct(F.col("msg_key").isNull(), -F.col("_n"), F.col("msg_key"))).alias("top_key"),
    )
    totals = per_lane.agg(F.sum("n_messages").alias("_all"), _count().alias("_lanes"))
    j = per_lane.crossJoin(F.broadcast(totals))
    return j.select(
        "lane",
        "n_messages",
        "n_bytes",
        (F.col("n_messages") / F.col("_all")).alias("row_share"),
        (F.col("n_messages") / (F.col("_all") / F.col("_lanes"))).alias("ratio_to_mean"),
        "top_key",
    )


def _key_counts(spark, folder) -> tuple[DataFrame, DataFrame]:
    df = read_table(spark, folder, "feed_messages")
    counts = df.groupBy("msg_key").agg(_count().alias("n_messages"))
    total = counts.agg(F.sum("n_messages").alias("_all"))
    return counts.where(F.col("msg_key").isNotNull()), total


def hot_keys_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys sending the most messages, with their share of the feed."""
    counts, total = _key_counts(spark, folder)
    top = counts.orderBy(F.col("n_messages").desc(), F.col("msg_key").asc()).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("msg_key").asc())))
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "msg_key", "n_messages", (F.col("n_messages") / F.col("_all")).alias("share")
    )


def heavy_hitter_keys(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Keys sending at least ``threshold`` of all rows, with their counts.

    Counted exactly with a map-side partial aggregate: one pass over the
    feed, a shuffle of one row per key and task.
    """
    counts, total = _key_counts(spark, folder)
    j = counts.crossJoin(F.broadcast(total))
    return j.where(F.col("n_messages") >= F.lit(threshold) * F.col("_all")).select(
        "msg_key", F.col("n_messages").alias("approx_count")
    )


def distinct_assets_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC arrival day and an approximate count of distinct keys."""
    df = read_table(spark, folder, "feed_messages")
    return df.groupBy(utc_floor("arrived_at", DAY).alias("day")).agg(
        _count().alias("n_messages"), F.approx_count_distinct("msg_key", 0.01).alias("approx_keys")
    )


def size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, P90 and P99 of message size per producer."""
    df = read_table(spark, folder, "feed_messages").where(F.col("size").isNotNull())
    return df.groupBy("source").agg(
        _count().alias("n_messages"),
        approx_quantile("size", 0.5).alias("p50"),
        approx_quantile("size", 0.9).alias("p90"),
        approx_quantile("size", 0.99).alias("p99"),
    )


# DuckDB SQL stating what some of these reports return, over the tables as views.
SIZE_GUARD_SQL = """
SELECT record_id, lane, lane_offset, size, coalesce(size, 0) > 1048576 AS oversized FROM feed_messages
"""

DEDUP_FEED_SQL = """
SELECT record_id, r.lane, r.lane_offset, r.arrived_at, r.size, r.content FROM (
  SELECT record_id,
         arg_min({'lane': lane, 'lane_offset': lane_offset, 'arrived_at': arrived_at, 'size': size, 'content': content},
                 (arrived_at, lane, lane_offset)) AS r
  FROM feed_messages GROUP BY record_id
)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT record_id, count(*) AS n_deliveries, count(DISTINCT (lane, lane_offset)) AS n_offsets,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       (count(content) = 0) OR (count(content) = count(*) AND count(DISTINCT content) = 1) AS same_bytes
FROM feed_messages GROUP BY record_id HAVING count(*) > 1
"""

HOT_KEYS_TOP10_SQL = """
WITH c AS (SELECT msg_key, count(*) AS n_messages FROM feed_messages WHERE msg_key IS NOT NULL GROUP BY msg_key),
r AS (SELECT *, row_number() OVER (ORDER BY n_messages DESC, msg_key) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, msg_key, n_messages,
       n_messages / (SELECT count(*) FROM feed_messages) AS share
FROM r WHERE rank <= 10
"""

LANE_OFFSET_CHECK_SQL = """
WITH o AS (
  SELECT lane, lane_offset, count(*) AS n, count(DISTINCT (record_id, msg_key, source, mime_type, attributes,
         arrived_at, size, content)) AS variants
  FROM feed_messages GROUP BY lane, lane_offset
)
SELECT lane, min(lane_offset) AS min_offset, max(lane_offset) AS max_offset, sum(n) AS n_rows,
       count(*) AS n_distinct_offsets, max(lane_offset) - min(lane_offset) + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE variants > 1) AS n_conflicts
FROM o GROUP BY lane
"""

READ_MESSAGES_SQL = """
SELECT record_id, lane, lane_offset, content, CAST(octet_length(content) AS BIGINT) AS size FROM feed_messages
"""

LANE_SKEW_SQL = """
WITH k AS (
  SELECT lane, msg_key, count(*) AS n, sum(coalesce(size, 0)) AS b FROM feed_messages GROUP BY lane, msg_key
), l AS (
  SELECT lane, sum(n) AS n_messages, sum(b) AS n_bytes,
         arg_min(msg_key, (-n, msg_key)) FILTER (WHERE msg_key IS NOT NULL) AS top_key
  FROM k GROUP BY lane
), t AS (SELECT sum(n_messages) AS total, count(*) AS lanes FROM l)
SELECT lane, CAST(n_messages AS BIGINT) AS n_messages, CAST(n_bytes AS BIGINT) AS n_bytes,
       n_messages / total AS row_share, n_messages / (total / lanes) AS ratio_to_mean, top_key
FROM l, t
"""
