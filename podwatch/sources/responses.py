"""Decoding stored query-API answers (range and instant) into tidy rows.

A response body is JSON text as received. It is usable when the HTTP status
is 200 and the body parses with ``status == "success"``; anything else goes to
a reject output with its reason. Points arrive as ``[epoch, "value"]`` pairs:
the epoch is read as text (it comes back in scientific notation), cast to
double and rounded to milliseconds; value strings parse with ``"NaN"`` as
missing and ``"+Inf"``/``"-Inf"`` as infinities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import nan_to_null

SERIES = T.StructType([
    T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("value", T.ArrayType(T.StringType())),
])

BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("errorType", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("resultType", T.StringType()),
        T.StructField("result", T.ArrayType(SERIES)),
    ])),
])

META = ["response_id", "collection_id", "query_name"]


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (NULL for text that is not one JSON object), ``ok`` and ``reason``.

    Parsed on its own, an object with other text behind it would pass. Put into an
    array, such text leaves no array of one element.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(BODY), {"mode": "PERMISSIVE"})
    df = responses.withColumn("parsed", F.when(F.size(parsed) == 1, F.get(parsed, 0)))
    status = F.col("parsed.status")
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
              .when(status.isNull(), F.lit("unparsable body"))
              .when(status != "success",
                    F.concat(F.lit("status "), status, F.lit(": "),
                             F.coalesce(F.col("parsed.errorType"), F.lit("")), F.lit(" "),
                             F.coalesce(F.col("parsed.error"), F.lit(""))))
              )
    return df.withColumn("reason", reason).withColumn("ok", reason.isNull())


def _epoch_to_ts(text: Column) -> Column:
    return F.timestamp_millis(F.round(text.try_cast("double") * 1000).cast("long"))


def _value(text: Column) -> Column:
    return nan_to_null(text.try_cast("double"))


def rejects(responses: DataFrame) -> DataFrame:
    """Unusable responses with the reason: ``response_id, collection_id, query_name, reason``."""
    return parse_bodies(responses).filter(~F.col("ok")).select(*META, "reason")


def fail_on_reject(rejected: DataFrame) -> None:
    """Raise on the first of the unusable responses, if there is any."""
    first = rejected.orderBy("response_id").first()
    if first:
        raise ValueError(f"unusable response {first['response_id']}: {first['reason']}")


def decode_range_with_rejects(responses: DataFrame, extra: tuple = ()) -> DataFrame:
    """Points of usable range answers and one row per unusable answer, in one parse.

    Point rows have ``reason`` NULL; a reject row carries its reason and NULL
    pod, time and value. Writing this once and reading the two parts back
    parses every body a single time.
    """
    p = parse_bodies(responses.filter(F.col("query_kind") == "range"))
    series = F.when(F.col("ok"), F.col("parsed.data.result"))
    s = p.select(*META, *extra, "reason", F.explode_outer(series).alias("s"))
    s = s.filter(F.col("reason").isNotNull() | F.col("s").isNotNull())
    s = s.select(*META, *extra, "reason",
                 F.when(F.col("reason").isNull(),
                        F.coalesce(F.try_element_at(F.col("s.metric"), F.lit("pod")), F.lit("unknown"))).alias("pod"),
                 F.explode_outer(F.col("s.values")).alias("pt"))
    s = s.filter(F.col("reason").isNotNull() | F.col("pt").isNotNull())
    return s.select(*META, *extra, "pod",
                    _epoch_to_ts(F.try_element_at("pt", F.lit(1))).alias("timestamp"),
                    _value(F.try_element_at("pt", F.lit(2))).alias("value"), "reason")


def decode_range(responses: DataFrame, strict: bool = False, extra: tuple = ()) -> DataFrame:
    """One row per point of every series of usable range answers.

    Columns: ``response_id, collection_id, query_name, pod, timestamp, value``
    (plus ``extra`` response columns). A series without a pod label is 'unknown';
    repeated pods and points are kept as they come.
    """
    p = parse_bodies(responses.filter(F.col("query_kind") == "range"))
    if strict:
        fail_on_reject(p.filter(~F.col("ok")).select("response_id", "reason"))
    s = (p.filter(F.col("ok"))
         .select(*META, *extra, F.explode(F.col("parsed.data.result")).alias("s"))
         .select(*META, *extra, F.coalesce(F.try_element_at(F.col("s.metric"), F.lit("pod")), F.lit("unknown")).alias("pod"),
                 F.explode(F.col("s.values")).alias("pt")))
    return s.select(*META, *extra, "pod",
                    _epoch_to_ts(F.try_element_at("pt", F.lit(1))).alias("timestamp"),
                    _value(F.try_element_at("pt", F.lit(2))).alias("value"))


def decode_instant(responses: DataFrame, strict: bool = False) -> DataFrame:
    """One row per series of usable instant answers: pod, evaluation time and value."""
    p = parse_bodies(responses.filter(F.col("query_kind") == "instant"))
    if strict:
        fail_on_reject(p.filter(~F.col("ok")).select("response_id", "reason"))
    s = (p.filter(F.col("ok"))
         .select(*META, F.explode(F.col("parsed.data.result")).alias("s")))
    return s.select(*META,
                    F.coalesce(F.try_element_at(F.col("s.metric"), F.lit("pod")), F.lit("unknown")).alias("pod"),
                    _epoch_to_ts(F.try_element_at("s.value", F.lit(1))).alias("timestamp"),
                    _value(F.try_element_at("s.value", F.lit(2))).alias("value"))


def collection_stats(responses: DataFrame) -> DataFrame:
    """Per response: usable or not, number of series and of points (NaN included)."""
    p = parse_bodies(responses)
    result = F.coalesce(F.col("parsed.data.result"), F.array().cast(T.ArrayType(SERIES)))
    points = F.aggregate(result, F.lit(0).cast("long"),
                         lambda acc, s: acc + F.coalesce(F.size(s["values"]).cast("long"),
                                                         F.when(s["value"].isNotNull(), F.lit(1).cast("long")),
                                                         F.lit(0).cast("long")))
    return p.select(*["response_id", "collection_id", "query_name"], "ok",
                    F.when(F.col("ok"), F.size(result).cast("long")).otherwise(F.lit(0).cast("long")).alias("series"),
                    F.when(F.col("ok"), points).otherwise(F.lit(0).cast("long")).alias("points"))
