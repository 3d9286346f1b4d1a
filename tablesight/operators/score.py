"""Validating and typing scoring requests, and scoring them with fitted models.

A request body is parsed once into a VARIANT; each input of the requested
model is looked up by name and checked against the model's declared type. The
first failing input (in the model's input order) decides the request's status,
as a request handler checking inputs one by one would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.joins import broadcast_if_small

INT_TYPES = ("int", "integer", "long", "bigint")
FLOAT_TYPES = ("double", "float")
_INT_TEXT = r"^[+-]?[0-9]+$"
_FLOAT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INT_VARIANT = ("BIGINT", "INT", "SMALLINT", "TINYINT")

TYPED_INPUT = (
    "struct<position:int,name:string,original_type:string,status:string,long_value:bigint,"
    "double_value:double,bool_value:boolean,text_value:string>"
)


def _check(position: Column, entry: Column, features: Column) -> Column:
    """Status and typed value of one model input taken from the request's features."""
    v = F.try_element_at(features, entry["name"])
    kind = F.schema_of_variant(v)
    is_int = kind.isin(*_INT_VARIANT)
    is_num = is_int | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    is_str = kind == "STRING"
    is_bool = kind == "BOOLEAN"
    text = F.try_variant_get(v, "$", "string")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    num = F.try_variant_get(v, "$", "double")
    t = F.lower(entry["original_type"])
    missing = v.isNull() | F.is_variant_null(v)

    # A number too large for its type is a bad value, not an error.
    long_value = (
        F.when(is_int, F.try_variant_get(v, "$", "bigint"))
        .when(is_num, num.try_cast("bigint"))
        .when(is_str & trimmed.rlike(_INT_TEXT), trimmed.try_cast("bigint"))
    )
    int_ok = long_value.isNotNull()
    float_ok = is_num | (is_str & trimmed.rlike(_FLOAT_TEXT))
    double_value = F.when(is_num, num).when(is_str & trimmed.rlike(_FLOAT_TEXT), trimmed.try_cast("double"))
    low = F.lower(trimmed)
    bool_ok = is_bool | (is_num & num.isin(0.0, 1.0)) | (is_str & low.isin("true", "false"))
    bool_value = (
        F.when(is_bool, F.try_variant_get(v, "$", "boolean"))
        .when(is_num & num.isin(0.0, 1.0), num == 1.0)
        .when(is_str & low.isin("true", "false"), low == "true")
    )
    text_value = F.when(is_str, text).otherwise(F.to_json(v))

    ok = (
        F.when(t.isin(*INT_TYPES), int_ok)
        .when(t.isin(*FLOAT_TYPES), float_ok)
        .when(t == "boolean", bool_ok)
        .otherwise(F.lit(True))
    )
    status = F.when(missing, F.lit("missing_feature")).when(~ok, F.lit("bad_value")).otherwise(F.lit("ok"))
    good = status == "ok"
    return F.struct(
        position.cast("int").alias("position"),
        entry["name"].alias("name"),
        entry["original_type"].alias("original_type"),
        status.alias("status"),
        F.when(good & t.isin(*INT_TYPES), long_value).alias("long_value"),
        F.when(good & t.isin(*FLOAT_TYPES), double_value).alias("double_value"),
        F.when(good & (t == "boolean"), bool_value).alias("bool_value"),
        F.when(good & ~t.isin(*INT_TYPES, *FLOAT_TYPES, "boolean"), text_value).alias("text_value"),
    )


def parse_requests(requests: DataFrame, saved_models: DataFrame) -> DataFrame:
    """One row per distinct request: status, first bad input, number of inputs and typed inputs.

    Statuses: ``bad_json`` (body is not a JSON object with an object
    ``features``), ``unknown_model``, ``missing_feature``, ``bad_value``, ``ok``.
    Re-delivered copies share the request id and collapse to one row. The
    model catalog is broadcast after a size check.
    """
    reqs = requests.dropDuplicates(["request_id"])
    catalog = broadcast_if_small(saved_models.select("model_key", F.col("input_schema").alias("_schema")))
    j = reqs.join(catalog, "model_key", "left")
    body = F.try_parse_json(F.col("body"))
    features = F.try_variant_get(body, "$.features", "map<string,variant>")
    inputs = F.filter(F.col("_schema"), lambda e: ~F.coalesce(e["is_target"], F.lit(False)))
    checked = F.transform(F.col("_inputs"), lambda e, i: _check(i, e, F.col("_features")))
    parsed = j.select(
        "request_id",
        "model_key",
        "body",
        features.alias("_features"),
        F.col("_schema").isNotNull().alias("_known"),
        inputs.alias("_inputs"),
    ).select("request_id", "model_key", "body", "_features", "_known", "_inputs", checked.alias("inputs"))
    first_bad = F.get(F.filter(F.col("inputs"), lambda c: c["status"] != "ok"), 0)
    status = (
        F.when(F.col("_features").isNull(), F.lit("bad_json"))
        .when(~F.col("_known"), F.lit("unknown_model"))
        .when(first_bad.isNotNull(), first_bad["status"])
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "request_id",
        "model_key",
        status.alias("status"),
        F.when(F.col("_features").isNotNull() & F.col("_known"), first_bad["name"]).alias("bad_feature"),
        F.when(F.col("_known"), F.size("_inputs")).cast("int").alias("n_inputs"),
        "body",
        F.when(status == "ok", F.col("inputs")).alias("inputs"),
    )


def typed_inputs(parsed: DataFrame) -> DataFrame:
    """Long form of the typed inputs of valid requests: one row per (request, input)."""
    return parsed.where(F.col("status") == "ok").select("request_id", "model_key", F.inline("inputs")).drop("status")


def wide_inputs(typed: DataFrame, schema: list[dict]) -> DataFrame:
    """Valid requests of one model as one row each, one column per model input, typed as declared."""
    cols = []
    for e in schema:
        t = e["original_type"].lower()
        src = (
            F.col("long_value")
            if t in INT_TYPES
            else F.col("double_value")
            if t in FLOAT_TYPES
            else F.col("bool_value")
            if t == "boolean"
            else F.col("text_value")
        )
        cast = "bigint" if t in INT_TYPES else "double" if t in FLOAT_TYPES else "boolean" if t == "boolean" else "string"
        cols.append(F.max(F.when(F.col("name") == e["name"], src)).cast(cast).alias(e["name"]))
    return typed.groupBy("request_id").agg(*cols)
