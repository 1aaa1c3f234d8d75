"""Landed feed responses: parse the envelope, classify it, expose its items.

A landed response is one row ``response_id, endpoint, polled_at, request,
body`` where ``body`` is the JSON text returned by the feed. The envelope is
``get, parameters, errors, results, paging, response[]``. It is parsed with an
explicit schema in which ``errors``, ``results`` and every item are read as
raw JSON text, so a foreign envelope, an error object or any item shape never
fails the parse; malformed text lands in a corrupt-record field.

Everything here is a narrow (per-row) transformation: parsing and item
explosion never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ENVELOPE_SCHEMA = StructType([
    StructField("get", StringType()),
    StructField("parameters", StringType()),
    StructField("errors", StringType()),
    StructField("results", StringType()),
    StructField("paging", StructType([StructField("current", IntegerType()),
                                      StructField("total", IntegerType())])),
    StructField("response", ArrayType(StringType())),
    StructField("_corrupt", StringType()),
])

_EMPTY_ERRORS = ("", "[]", "{}")


def try_cast(value: Column, to: str) -> Column:
    """Cast that yields null instead of failing (ANSI mode is on)."""
    return value.try_cast(to)


def _envelope(body: Column) -> Column:
    return F.from_json(body, ENVELOPE_SCHEMA,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})


def classify_envelopes(raw: DataFrame) -> DataFrame:
    """Add ``env`` (the parsed envelope), ``results_n`` and ``status``.

    status: 'error' for text that is not JSON, a non-empty ``errors`` value or a
    foreign envelope whose ``results`` is not a number; 'empty' for a valid
    envelope with no items; 'ok' otherwise.
    """
    env = raw.withColumn("env", _envelope(F.col("body")))
    results_n = try_cast(F.col("env.results"), "int")
    errors_empty = F.col("env.errors").isNull() | F.trim(F.col("env.errors")).isin(*_EMPTY_ERRORS)
    parsed = F.col("env").isNotNull() & F.col("env._corrupt").isNull()
    n_items = F.coalesce(F.size(F.col("env.response")), F.lit(-1))
    status = (F.when(~parsed | ~errors_empty | results_n.isNull(), "error")
              .when((results_n == 0) | (n_items == 0), "empty")
              .when(F.col("env.response").isNull(), "error")
              .otherwise("ok"))
    return env.withColumn("results_n", results_n).withColumn("status", status)


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """One row per item of each ok response (``item_no`` from 0 in array order,
    ``item_json`` its compact JSON); every other response gives exactly one row
    with null item and its status. Endpoint, request and poll time are kept."""
    env = classify_envelopes(raw)
    items = F.when(F.col("status") == "ok", F.col("env.response"))
    return env.select("response_id", "endpoint", "polled_at", "request", "status",
                      F.posexplode_outer(items).alias("item_no", "item_json")).withColumn(
        "item_no", F.col("item_no").cast("int"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Responses classified 'error', one row each, for the quarantine table."""
    return parsed.where(F.col("status") == "error").select(
        "response_id", "endpoint", "polled_at", "request")


def ok_items(raw: DataFrame, endpoint: str) -> DataFrame:
    """Items of ok responses of one endpoint (the endpoint filter reaches the scan).

    Only ok responses have an array to explode, so no filter on the status
    follows: it would be moved below the parse and repeat it.
    """
    env = classify_envelopes(raw.where(F.col("endpoint") == endpoint))
    items = F.when(F.col("status") == "ok", F.col("env.response"))
    return env.select("response_id", "endpoint", "polled_at", "request",
                      F.posexplode(items).alias("item_no", "item_json")).withColumn(
        "item_no", F.col("item_no").cast("int"))


def request_param(name: str) -> Column:
    """An integer request parameter, such as the fixture id of an events request."""
    return try_cast(F.get_json_object(F.col("request"), f"$.{name}"), "bigint")


def instant(text: Column) -> Column:
    """An ISO-8601 instant with offset as a zone-less UTC timestamp.

    The text is parsed as an instant, shifted to its UTC wall-clock time and
    stored zone-less, so the result is the same whatever the session zone.
    Text that is not an instant gives null.
    """
    parsed = F.try_to_timestamp(text)
    return F.to_utc_timestamp(parsed, F.current_timezone()).cast("timestamp_ntz")


def flatten_structs(df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Turn nested struct fields ``a.b.c`` into columns ``a_b_c`` in one select.

    Fields whose last name is in ``drop`` (image links, say) are left out;
    arrays and maps are kept as they are.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], dtype: StructType) -> None:
        for field in dtype.fields:
            path = prefix + [field.name]
            if field.name in drop:
                continue
            if isinstance(field.dataType, StructType):
                walk(path, field.dataType)
            else:
                ref = F.col("`" + path[0] + "`")
                for p in path[1:]:
                    ref = ref.getField(p)
                cols.append(ref.alias("_".join(path)))

    walk([], df.schema)
    return df.select(*cols)
