"""Live metrics of the webhook stream, with no lateness limit.

Both jobs are stateful streaming aggregations: copies of a delivery are
dropped with ``dropDuplicates`` and counts are kept per key in the state
store, written in update mode to one folder per micro-batch. With no watermark
the state keeps every key, as counting late rows in their own hour or ticket
requires; a RocksDB state store keeps that state on local disk at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from haulbill.functions.dates import utc_hour
from haulbill.sources.ledger import write_batch
from haulbill.sources.payloads import parse_ticket_payloads
from haulbill.streaming.common import latest_per_key

DUPLICATE_ALERTS = T.StructType([
    T.StructField("ticket_number", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("first_sent_at", T.TimestampType()),
    T.StructField("last_sent_at", T.TimestampType()),
])

INTAKE_HOURLY = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("malformed", T.LongType()),
])


def _start(agg: DataFrame, updates_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_path, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_duplicate_alerts(payloads: DataFrame, updates_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per ticket number: distinct deliveries and first and last send time."""
    parsed = parse_ticket_payloads(payloads).where(F.col("ticket_number").isNotNull())
    once = parsed.select("ticket_number", "delivery_id", "sent_at").dropDuplicates(["ticket_number", "delivery_id"])
    agg = once.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"))
    return _start(agg, updates_path, checkpoint, available_now)


def duplicate_alerts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current alerts: ticket numbers carried by at least two deliveries."""
    return latest_per_key(spark, updates_path, DUPLICATE_ALERTS, ["ticket_number"]).where(F.col("deliveries") >= 2)


def stream_intake_hourly(payloads: DataFrame, updates_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per UTC hour of sending: distinct deliveries and how many were malformed."""
    parsed = parse_ticket_payloads(payloads).select("delivery_id", "sent_at", "malformed")
    once = parsed.dropDuplicates(["delivery_id"])
    agg = once.groupBy(utc_hour("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(F.when(F.col("malformed"), 1)).alias("malformed"))
    return _start(agg, updates_path, checkpoint, available_now)


def intake_hourly(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current hourly intake counts."""
    return latest_per_key(spark, updates_path, INTAKE_HOURLY, ["hour"])


# Reference SQL (DuckDB dialect) of the final results of both streams, over
# the stored webhook rows. A payload is well formed when it is a JSON object.
_VALID = "(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM ticket_payloads)"

DUPLICATE_ALERTS_SQL = f"""
SELECT ticket_number, count(DISTINCT delivery_id) AS deliveries, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM (SELECT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.ticket_number') = 'VARCHAR'
                  THEN json_extract_string(j, '$.ticket_number') END AS ticket_number,
             delivery_id, sent_at
      FROM {_VALID})
WHERE ticket_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT delivery_id) >= 2
"""

INTAKE_HOURLY_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT delivery_id) FILTER (WHERE j IS NULL OR json_type(j) <> 'OBJECT') AS malformed
FROM {_VALID} GROUP BY 1
"""
