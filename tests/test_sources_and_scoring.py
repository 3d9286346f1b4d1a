"""Readers, the dataset store, publishing, the incremental loader, request validation and streams."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesight.operators import score
from tablesight.plans import streams
from tablesight.sources.incremental import load_increments, read_store
from tablesight.sources.readers import flatten_records, read_upload
from tablesight.streaming import jobs


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tablesight-test-")


def test_csv_keeps_blanks_unless_trimmed(spark, folder):
    path = os.path.join(folder, "staff.csv")
    # Made-up rows; the last field of the second row ends in a blank, and a name holds an inch quote.
    with open(path, "w") as f:
        f.write('id,name,department\n1,"TV 55""",Sales\n2,Bo,Marketing \n')
    plain = read_upload(spark, path, "CSV").orderBy("id").collect()
    assert plain[1]["department"] == "Marketing " and plain[0]["name"] == 'TV 55"'
    trimmed = read_upload(spark, path, "csv", trim_text=True).orderBy("id").collect()
    assert trimmed[1]["department"] == "Marketing"


def test_csv_columns_are_matched_by_name_and_fields_may_hold_line_breaks(spark, folder):
    path = os.path.join(folder, "staff.csv")
    # Made-up rows in another column order than the schema, with a number that does not fit its type.
    with open(path, "w") as f:
        f.write('name,id\n"Ann\nLee",1\nBo,many\n')
    rows = read_upload(spark, path, "csv", "id bigint, name string, age int").orderBy("name").collect()
    assert [tuple(r) for r in rows] == [(1, "Ann\nLee", None), (None, "Bo", None)]


def test_unknown_format_is_an_error(spark, folder):
    with pytest.raises(ValueError):
        read_upload(spark, folder, "xlsx")


def test_nested_envelope_flattens_with_positions(spark, folder):
    path = os.path.join(folder, "export.json")
    # A made-up export file: records under "data", metadata beside them.
    doc = {"data": [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}], "metadata": {"total_records": 3}}
    with open(path, "w") as f:
        json.dump(doc, f)
    files = read_upload(spark, path, "json", multiline_json=True).withColumn("file", F.lit("export.json"))
    flat = flatten_records(files, "data", ["file"], ["id", "name"]).collect()
    assert [(r["pos"], r["id"], r["name"]) for r in flat] == [(0, 1, "A"), (1, 2, "B")]


STREAM_TABLES = {
    "stream_staff_ingest": "staff",
    "stream_task_runs_latest": "task_runs",
    "stream_upload_status": "uploads",
    "stream_score_requests": "score_requests",
}


@pytest.mark.parametrize("job", STREAM_TABLES)
def test_streams_go_on_where_they_stopped(spark, small_tables, folder, job):
    table = STREAM_TABLES[job]
    rows = spark.read.parquet(f"{small_tables}/{table}.parquet")
    arrived = f"{folder}/{table}.parquet"
    spark.read.parquet(f"{small_tables}/saved_models.parquet").write.parquet(f"{folder}/saved_models.parquet")
    # Two thirds of the rows come first; then the others, with half of the first again.
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
    rows.where(part < 2).coalesce(1).write.parquet(arrived)
    run = f"{folder}/run"
    getattr(streams, job)(spark, folder, run).collect()
    rows.where(part > 0).coalesce(1).write.mode("append").parquet(arrived)
    resumed = getattr(streams, job)(spark, folder, run)
    anew = getattr(streams, job)(spark, folder)
    assert resumed.columns == anew.columns and sorted(map(str, resumed.collect())) == sorted(map(str, anew.collect()))
    assert len(os.listdir(f"{run}/checkpoint/commits")) >= 2


@pytest.mark.parametrize("job", ["stream_score_requests", "stream_task_runs_latest", "stream_upload_status"])
def test_small_files_share_a_micro_batch(spark, small_tables, folder, job):
    table = STREAM_TABLES[job]
    spark.read.parquet(f"{small_tables}/saved_models.parquet").write.parquet(f"{folder}/saved_models.parquet")
    spark.read.parquet(f"{small_tables}/{table}.parquet").repartition(6).write.parquet(f"{folder}/{table}.parquet")
    from_many = getattr(streams, job)(spark, folder, f"{folder}/run").collect()
    assert sorted(map(str, from_many)) == sorted(map(str, getattr(streams, job)(spark, small_tables).collect()))
    assert len([name for name in os.listdir(f"{folder}/run/checkpoint/commits") if name.isdigit()]) == 1


def test_incremental_loader_restarts_without_loss_or_doubles(spark, folder):
    schema = "id long, v double, at timestamp_ntz"
    landing, store, ck = (os.path.join(folder, x) for x in ("landing", "store", "ck"))
    first = spark.createDataFrame([(1, 1.0, None), (1, 1.0, None)], schema)
    late = spark.createDataFrame([(2, float("nan"), None)], schema)
    first.write.mode("append").parquet(landing)
    load_increments(spark, landing, first.schema, store, ck)
    load_increments(spark, landing, first.schema, store, ck)
    late.write.mode("append").parquet(landing)
    load_increments(spark, landing, first.schema, store, ck)
    got = sorted((r["id"], r["v"]) for r in read_store(spark, store, first.schema).collect())
    assert got == [(1, 1.0), (1, 1.0), (2, None)]


@pytest.fixture(scope="module")
def catalog(spark):
    schema = (
        "model_key string, input_schema array<struct<name:string,original_type:string,processed_name:string,"
        "is_indexed:boolean,is_target:boolean>>"
    )
    inputs = [
        ("age", "int", "age", False, False),
        ("rate", "double", "rate", False, False),
        ("remote", "boolean", "remote", False, False),
        ("dept", "string", "dept_index", True, False),
        ("price", "double", "label", False, True),
    ]
    return spark.createDataFrame([("m1", inputs)], schema)


def test_request_statuses(spark, catalog):
    # Made-up request bodies covering every outcome.
    bodies = {
        1: {"features": {"age": 30, "rate": "0.5", "remote": "TRUE", "dept": " IT"}},
        2: {"features": {"age": "12.5", "rate": 1, "remote": 1, "dept": "IT"}},
        3: {"features": {"age": 30.9, "rate": "12,5", "remote": 0}},
        4: {"features": {"age": None, "rate": "n/a", "remote": True, "dept": "x"}},
        5: {"features": 3},
        6: {"features": {"age": " 7 ", "rate": "1e3", "remote": False, "dept": 5, "price": 9, "extra": 1}},
    }
    rows = [(k, "m1", json.dumps(v)) for k, v in bodies.items()]
    rows += [(7, "m1", "{not json"), (8, "nope", json.dumps(bodies[1])), (1, "m1", json.dumps(bodies[1]))]
    req = spark.createDataFrame(rows, "request_id long, model_key string, body string")
    out = {r["request_id"]: r for r in score.parse_requests(req, catalog).collect()}
    assert len(out) == 8
    assert (out[1]["status"], out[1]["n_inputs"]) == ("ok", 4)
    assert (out[2]["status"], out[2]["bad_feature"]) == ("bad_value", "age")
    assert (out[3]["status"], out[3]["bad_feature"]) == ("bad_value", "rate")
    assert (out[4]["status"], out[4]["bad_feature"]) == ("missing_feature", "age")
    assert out[5]["status"] == "bad_json" and out[7]["status"] == "bad_json"
    assert (out[8]["status"], out[8]["n_inputs"]) == ("unknown_model", None)
    assert out[6]["status"] == "ok"
    typed = {(r["request_id"], r["name"]): r for r in score.typed_inputs(score.parse_requests(req, catalog)).collect()}
    assert typed[(6, "age")]["long_value"] == 7 and typed[(6, "rate")]["double_value"] == 1000.0
    assert typed[(1, "remote")]["bool_value"] is True and typed[(1, "dept")]["text_value"] == " IT"
    assert typed[(6, "dept")]["text_value"] == "5"


def test_numbers_out_of_range_and_white_space(spark, catalog):
    # Made-up values for one integer input; the other inputs are fine.
    values = {1: 99999999999999999999, 2: 1e30, 3: "99999999999999999999", 4: "\t7", 5: 9223372036854775807, 6: "7\n"}
    rest = {"rate": 1, "remote": 1, "dept": "IT"}
    rows = [(k, "m1", json.dumps({"features": {"age": v, **rest}})) for k, v in values.items()]
    parsed = score.parse_requests(spark.createDataFrame(rows, "request_id long, model_key string, body string"), catalog)
    status = {r["request_id"]: r["status"] for r in parsed.collect()}
    assert status == {1: "bad_value", 2: "bad_value", 3: "bad_value", 4: "ok", 5: "ok", 6: "ok"}
    ages = {r["request_id"]: r["long_value"] for r in score.typed_inputs(parsed).where("name = 'age'").collect()}
    assert ages == {4: 7, 5: 9223372036854775807, 6: 7}


def test_latest_state_stream_survives_restart_and_late_rows(spark, folder):
    schema = "run_id long, dataset_id long, task_type string, status string, model_key string, event_at timestamp_ntz"
    src = os.path.join(folder, "runs")
    early = spark.createDataFrame([(1, 7, "regression", "completed", "m", None)], schema).withColumn(
        "event_at", F.to_timestamp_ntz(F.lit("2024-01-02 00:00:00"))
    )
    late = early.withColumn("status", F.lit("running")).withColumn("event_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")))
    early.write.mode("append").parquet(src)
    stream = spark.readStream.schema(early.schema).parquet(src)
    jobs.keep_changes(jobs.latest_task_runs(stream), os.path.join(folder, "log"), os.path.join(folder, "ck"))
    late.write.mode("append").parquet(src)
    early.write.mode("append").parquet(src)
    stream = spark.readStream.schema(early.schema).parquet(src)
    jobs.keep_changes(jobs.latest_task_runs(stream), os.path.join(folder, "log"), os.path.join(folder, "ck"))
    state = jobs.current_state(spark, os.path.join(folder, "log"), ["run_id"], ["event_at", "status"]).collect()
    assert [(r["run_id"], r["status"]) for r in state] == [(1, "completed")]
