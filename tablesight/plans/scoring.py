"""Validating scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.operators import score
from tablesight.plans.tables import read_table
from tablesight.session import new_run_dir

PARSED_COLUMNS = ["request_id", "model_key", "status", "bad_feature", "n_inputs"]


def validate_requests(spark: SparkSession, tables_dir: str) -> str:
    """Parse and type every distinct request once; write the parsed table, the quarantine and the typed inputs.

    Returns the run folder holding ``parsed``, ``quarantine`` and ``inputs``.
    """
    requests = read_table(spark, tables_dir, "score_requests")
    saved = read_table(spark, tables_dir, "saved_models")
    run = new_run_dir(spark, "scoring/requests")
    score.parse_requests(requests, saved).write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    parsed.where(F.col("status") != "ok").select("request_id", "model_key", "status", "bad_feature", "body").write.parquet(
        f"{run}/quarantine"
    )
    score.typed_inputs(parsed).write.parquet(f"{run}/inputs")
    return run


def score_requests_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct scoring request; bad ones quarantined, typed inputs of good ones written."""
    run = validate_requests(spark, tables_dir)
    return spark.read.parquet(f"{run}/parsed").select(*PARSED_COLUMNS)


SCORE_REQUESTS_PARSE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, model_key, body FROM score_requests),
m AS (SELECT model_key, list_filter(input_schema, lambda e: NOT coalesce(e.is_target, false)) AS inputs FROM saved_models),
j AS (SELECT r.request_id, r.model_key, r.body, m.inputs, m.model_key IS NOT NULL AS known,
             CASE WHEN json_valid(r.body) THEN coalesce(json_type(r.body) = 'OBJECT'
                  AND json_type(r.body, '$.features') = 'OBJECT', false) ELSE false END AS good_json
      FROM r LEFT JOIN m ON r.model_key = m.model_key),
e AS (SELECT request_id, u.pos, u.e.name AS name, lower(u.e.original_type) AS t,
             CASE WHEN good_json THEN json_type(body, '$.features."' || u.e.name || '"') END AS jt,
             CASE WHEN good_json THEN trim(json_extract_string(body, '$.features."' || u.e.name || '"')) END AS s
      FROM j, (SELECT unnest(j.inputs) AS e, unnest(generate_series(1, len(j.inputs))) AS pos) u
      WHERE good_json AND known),
c AS (SELECT request_id, pos, name,
             CASE WHEN jt IS NULL OR jt = 'NULL' THEN 'missing_feature'
                  WHEN t IN ('int', 'integer', 'long', 'bigint') THEN
                       CASE WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (jt = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+'))
                            THEN 'ok' ELSE 'bad_value' END
                  WHEN t IN ('double', 'float') THEN
                       CASE WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              OR (jt = 'VARCHAR' AND regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                            THEN 'ok' ELSE 'bad_value' END
                  WHEN t = 'boolean' THEN
                       CASE WHEN jt = 'BOOLEAN' OR (jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND s::DOUBLE IN (0, 1))
                              OR (jt = 'VARCHAR' AND lower(s) IN ('true', 'false'))
                            THEN 'ok' ELSE 'bad_value' END
                  ELSE 'ok' END AS st
      FROM e),
f AS (SELECT request_id, arg_min(st, pos) AS st, arg_min(name, pos) AS name FROM c WHERE st <> 'ok' GROUP BY request_id)
SELECT j.request_id, j.model_key,
       CASE WHEN NOT good_json THEN 'bad_json' WHEN NOT known THEN 'unknown_model' WHEN f.st IS NOT NULL THEN f.st
            ELSE 'ok' END AS status,
       CASE WHEN good_json AND known THEN f.name END AS bad_feature,
       CASE WHEN known THEN len(j.inputs) END::INT AS n_inputs
FROM j LEFT JOIN f USING (request_id)
"""
