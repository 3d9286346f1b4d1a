"""Jobs on saved models: score requests with them, test them on uploads, and compare their inputs with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.joins import broadcast_if_small
from tablesight.functions.lineage import cut_lineage
from tablesight.functions.types import canonical_text, field_types
from tablesight.operators.least_squares import is_number
from tablesight.operators.saved_models import SavedModel, Trial, load_saved, metrics, predict_requests, try_models
from tablesight.plans.scoring import validate_requests
from tablesight.plans.tables import read_table, uploaded_rows
from tablesight.session import new_run_dir


def catalog(spark: SparkSession, tables_dir: str) -> list[SavedModel]:
    return load_saved(read_table(spark, tables_dir, "saved_models"), read_table(spark, tables_dir, "model_parameters"))


def score_requests_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prediction per valid scoring request, from the stored parameters of its model.

    ``label`` is the predicted class's value; regressions and clusterings have
    none. Invalid requests are quarantined and not returned.
    """
    run = validate_requests(spark, tables_dir)
    parsed = spark.read.parquet(f"{run}/parsed").where("status = 'ok'")
    number = F.transform("inputs", lambda i: F.coalesce(i["double_value"], i["long_value"].cast("double"), i["bool_value"].cast("double")))
    typed = parsed.select("request_id", "model_key", number.alias("numbers"), F.transform("inputs", lambda i: i["text_value"]).alias("texts"))
    predict_requests(typed, catalog(spark, tables_dir)).write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def trial_metrics(spark: SparkSession, tables_dir: str, trials: list[Trial], own: bool = True) -> DataFrame:
    """Metrics of every trial on the uploads' labelled rows, one pass per content table."""
    datasets = sorted({t.model.dataset_id for t in trials}) if own else None
    parts = None
    for table in uploaded_rows(spark, tables_dir, datasets).values():
        part = try_models(table, trials, own)
        parts = part if parts is None else parts.unionByName(part)
    return metrics(cut_lineage(parts))


def backtest_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every saved regression and classification model predicts the labelled rows of its dataset.

    Models without usable rows have 0 rows and no metrics.
    """
    models = [m for m in catalog(spark, tables_dir) if m.target is not None]
    found = trial_metrics(spark, tables_dir, [Trial(m) for m in models])
    listed = read_table(spark, tables_dir, "saved_models").where("target is not null")
    regression = F.lower("task_type") == "regression"
    return listed.join(found.drop("dataset_id"), "model_key", "left").select(
        "model_key",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        *(F.when(regression, F.col(c)).alias(c) for c in ("rmse", "mae", "r2")),
        F.when(~regression, F.col("accuracy")).alias("accuracy"),
    )


def best_model_per_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model that predicts each upload best, per task and target, and whether it beats a plain guess.

    Every saved model is tried on every upload that has its inputs and target.
    The guess is the mean target, or the most frequent value, of the same rows.
    """
    models = [m for m in catalog(spark, tables_dir) if m.target is not None]
    found = trial_metrics(spark, tables_dir, [Trial(m) for m in models], own=False)
    kinds = spark.createDataFrame([(m.key, m.task, m.target, m.inputs) for m in models], "model_key string, task_type string, target string, inputs array<string>")
    found = cut_lineage(found.join(F.broadcast(kinds), "model_key"))
    error = F.when(F.col("task_type") == "regression", F.col("rmse")).otherwise(-F.col("accuracy"))
    record = F.struct("model_key", "rows", "rmse", "accuracy", "mean_error")
    best = found.groupBy("dataset_id", "task_type", "target").agg(
        F.count("*").alias("models"), F.min_by(record, F.struct(error, "model_key")).alias("best")
    ).select("dataset_id", "task_type", "target", "models", "best.*")
    best = cut_lineage(best)
    shares = None
    inputs = {m.key: [n for n, known in zip(m.inputs, m.known) if known is None] for m in models if m.task == "classification"}
    for table in uploaded_rows(spark, tables_dir).values():
        share = most_frequent_share(table, best.where("task_type = 'classification'"), inputs)
        if share is not None:
            shares = share if shares is None else shares.unionByName(share)
    if shares is None:
        shares = spark.createDataFrame([], "dataset_id long, model_key string, share double")
    regression = F.col("task_type") == "regression"
    guess = F.when(regression, F.col("mean_error")).otherwise(F.col("share"))
    return best.join(shares, ["dataset_id", "model_key"], "left").select(
        "dataset_id", "task_type", "target", "models", "model_key", "rows",
        F.when(regression, F.col("rmse")).alias("rmse"),
        F.when(~regression, F.col("accuracy")).alias("accuracy"),
        guess.alias("guess"),
        F.when(regression, F.col("rmse") < guess).otherwise(F.col("accuracy") > guess).alias("beats_guess"),
    )


def most_frequent_share(table: DataFrame, best: DataFrame, inputs: dict[str, list[str]]) -> DataFrame | None:
    """(dataset_id, model_key, share): the most frequent target value's share of the rows that the chosen model can use."""
    types = field_types(table)
    chosen = {r["model_key"]: r["target"] for r in best.select("model_key", "target").distinct().collect()}
    chosen = {k: t for k, t in chosen.items() if {t, *inputs[k]} <= set(types)}
    if not chosen:
        return None
    cells = []
    for key, target in sorted(chosen.items()):
        usable = F.lit(True)
        for name in inputs[key]:
            usable &= F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
        cells.append(F.struct(F.lit(key).alias("model_key"), F.when(usable, canonical_text(target, types[target])).alias("value")))
    counts = table.select("dataset_id", F.inline(F.array(*cells))).where("value is not null").groupBy("dataset_id", "model_key", "value").count()
    counts = counts.join(broadcast_if_small(best.select("dataset_id", "model_key")), ["dataset_id", "model_key"], "left_semi")
    return counts.groupBy("dataset_id", "model_key").agg((F.max("count") / F.sum("count")).alias("share"))


def usual_values(table: DataFrame, models: list[SavedModel]) -> DataFrame:
    """(model_key, input, mean, top): each input's mean, or most frequent text, over the rows that its model can use."""
    types = field_types(table)
    cells = []
    for m in models:
        usable = F.col("dataset_id") == m.dataset_id
        for name in {m.target, *(n for n, known in zip(m.inputs, m.known) if known is None)} - {None}:
            usable &= F.col(name).isNotNull() & (~F.isnan(F.col(name).cast("double")) if is_number(types[name]) else F.lit(True))
        for name, known in dict(zip(m.inputs, m.known)).items():
            number = F.col(name).cast("double") if known is None else F.lit(None).cast("double")
            text = F.lit(None).cast("string") if known is None else F.col(name).cast("string")
            cells.append(F.when(usable, F.struct(F.lit(m.key).alias("model_key"), F.lit(name).alias("input"), number.alias("number"), text.alias("text"))))
    rows = table.where(F.col("dataset_id").isin(sorted({m.dataset_id for m in models})))
    values = rows.select(F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull())))
    counts = values.groupBy("model_key", "input", "text").agg(F.count("*").alias("n"), F.sum("number").alias("total"))
    top = F.min_by("text", F.when(F.col("text").isNotNull(), F.struct(-F.col("n"), "text")))
    return counts.groupBy("model_key", "input").agg((F.sum("total") / F.sum("n")).alias("mean"), top.alias("top"))


def model_input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every saved model loses when one input has its usual value in all rows.

    Works for all algorithms alike: the model is tried again on the same rows
    with the input set to its mean, or to its most frequent text.
    """
    models = [m for m in catalog(spark, tables_dir) if m.target is not None]
    usual = {}
    for table in uploaded_rows(spark, tables_dir, sorted({m.dataset_id for m in models})).values():
        mine = [m for m in models if {*m.inputs, m.target} <= set(table.columns)]
        if mine:  # one row per saved model and input
            usual |= {(r["model_key"], r["input"]): r["top"] if r["mean"] is None else r["mean"] for r in usual_values(table, mine).collect()}
    trials = [t for m in models for t in [Trial(m), *(Trial(m, n, usual.get((m.key, n))) for n in dict.fromkeys(m.inputs) if (m.key, n) in usual)]]
    found = cut_lineage(trial_metrics(spark, tables_dir, trials))
    metric = found.select("model_key", "input", "rmse", "accuracy")
    listed = read_table(spark, tables_dir, "saved_models").where("target is not null")
    inputs = listed.select("model_key", (F.lower("task_type") == "regression").alias("regression"), F.explode("input_schema").alias("e")).where("not e.is_target")
    inputs = inputs.select("model_key", "regression", F.col("e.name").alias("input")).distinct()
    base = metric.where("input is null").select("model_key", F.struct("rmse", "accuracy").alias("all"))
    joined = inputs.join(base, "model_key", "left").join(metric.where("input is not null"), ["model_key", "input"], "left")

    def chosen(rmse: Column, accuracy: Column) -> Column:
        return F.when(F.col("regression"), rmse).otherwise(accuracy)

    before, without = chosen(F.col("all.rmse"), F.col("all.accuracy")), chosen(F.col("rmse"), F.col("accuracy"))
    loss = F.when(F.col("regression"), without - before).otherwise(before - without)
    return joined.select("model_key", "input", before.alias("base"), without.alias("without"), F.round(loss, 4).alias("importance"))


def score_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model's inputs in its valid requests, compared with its dataset.

    Numbers: how many standard deviations the requests' mean lies from the
    data's. Texts: the share of requests whose text the data never holds.
    Models without requests are listed too.
    """
    run = validate_requests(spark, tables_dir)
    typed = spark.read.parquet(f"{run}/inputs")
    saved = read_table(spark, tables_dir, "saved_models")
    inputs = saved.select("model_key", "dataset_id", F.explode("input_schema").alias("e")).where("not e.is_target")
    inputs = cut_lineage(inputs.select("model_key", "dataset_id", F.col("e.name").alias("input")).distinct())
    wanted = inputs.select("dataset_id", "input").distinct().collect()  # at most one row per saved model and input
    numbers, texts = [], []
    for table in uploaded_rows(spark, tables_dir, sorted({r["dataset_id"] for r in wanted})).values():
        types = field_types(table)
        names = sorted({r["input"] for r in wanted} & set(types))
        number = [F.struct(F.lit(c).alias("input"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("x")) for c in names if is_number(types[c])]
        text = [F.struct(F.lit(c).alias("input"), canonical_text(c, types[c]).alias("text")) for c in names if not is_number(types[c])]
        if number:
            cells = table.select("dataset_id", F.inline(F.array(*number)))
            numbers.append(cells.groupBy("dataset_id", "input").agg(F.avg("x").alias("data_mean"), F.stddev("x").alias("data_stddev")))
        if text:
            texts.append(table.select("dataset_id", F.inline(F.array(*text))).where("text is not null").distinct())
    data = union(numbers, spark, "dataset_id long, input string, data_mean double, data_stddev double")
    seen = union(texts, spark, "dataset_id long, input string, text string").withColumn("seen", F.lit(1))
    value = F.coalesce("double_value", F.col("long_value").cast("double"), F.col("bool_value").cast("double"))
    asked = typed.select("request_id", "model_key", F.col("name").alias("input"), value.alias("x"), F.col("text_value").alias("text")).join(F.broadcast(inputs), ["model_key", "input"])
    # Equal texts are counted before they are looked up, so a popular one is one row.
    asked = asked.groupBy("model_key", "dataset_id", "input", "text").agg(F.count("*").alias("n"), F.sum("x").alias("total"), F.count("x").alias("numbers"))
    asked = asked.join(seen, ["dataset_id", "input", "text"], "left").groupBy("model_key", "input").agg(
        F.try_divide(F.sum("total"), F.sum("numbers")).alias("request_mean"),
        F.try_divide(F.sum(F.when(F.col("text").isNotNull() & F.col("seen").isNull(), F.col("n")).otherwise(0)), F.sum(F.when(F.col("text").isNotNull(), F.col("n")))).alias("unseen_share"),
    )
    requests = spark.read.parquet(f"{run}/parsed").where("status = 'ok'").groupBy("model_key").agg(F.count("*").alias("requests"))
    return (
        inputs.join(requests, "model_key", "left").join(asked, ["model_key", "input"], "left").join(data, ["dataset_id", "input"], "left")
        .select(
            "model_key", "input", F.coalesce("requests", F.lit(0)).alias("requests"), "request_mean", "data_mean", "data_stddev",
            F.try_divide(F.col("request_mean") - F.col("data_mean"), "data_stddev").alias("shift"), "unseen_share",
        )
    )


def union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for part in parts:
        out = out.unionByName(part)
    return out


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cluster of the saved clustering models, described by the rows of their dataset that fall into it.

    Each row's cluster is also stored, by dataset and model.
    """
    models = [m for m in catalog(spark, tables_dir) if m.task == "clustering"]
    run = f"{new_run_dir(spark, 'segments')}/rows"
    schema = "dataset_id long, model_key string, cluster int, numbers array<double>, texts array<string>"
    spark.createDataFrame([], schema).write.parquet(run)
    for table in uploaded_rows(spark, tables_dir, sorted({m.dataset_id for m in models})).values():
        for m in (m for m in models if set(m.inputs) <= set(table.columns)):
            number = F.array(*(F.nanvl(F.col(n).cast("double"), F.lit(None)) if known is None else F.lit(None).cast("double") for n, known in zip(m.inputs, m.known)))
            text = F.array(*(F.col(n).cast("string") if known is not None else F.lit(None).cast("string") for n, known in zip(m.inputs, m.known)))
            numeric = [F.lit(i) for i, known in enumerate(m.known) if known is None]
            usable = F.forall(F.array(*numeric), lambda i: F.get("numbers", i).isNotNull()) if numeric else F.lit(True)
            rows = table.where(F.col("dataset_id") == m.dataset_id).select(number.alias("numbers"), text.alias("texts")).where(usable)
            clustered(rows, m).write.mode("append").parquet(run)
    rows = spark.read.schema(schema).parquet(run)
    cells = rows.select("model_key", "cluster", F.posexplode(F.arrays_zip("numbers", "texts")).alias("position", "v")).select("model_key", "cluster", "position", "v.*")
    counts = cells.groupBy("model_key", "cluster", "position", "texts").agg(F.count("*").alias("n"), F.sum("numbers").alias("total"))
    top = F.min_by(F.struct("texts", "n"), F.when(F.col("texts").isNotNull(), F.struct(-F.col("n"), "texts")))
    each = counts.groupBy("model_key", "cluster", "position").agg(F.sum("n").alias("rows"), F.sum("total").alias("total"), top.alias("top"))
    whole = cells.groupBy("model_key", "position").agg(F.count("*").alias("all_rows"), F.avg("numbers").alias("all_mean"), F.stddev("numbers").alias("spread"))
    listed = [(m.key, c, i, n) for m in models for c in range(len(m.layers[0][1])) for i, n in enumerate(m.inputs)]
    listed = spark.createDataFrame(listed, "model_key string, cluster int, position int, input string")
    mean = F.try_divide("total", "rows")
    return listed.join(each, ["model_key", "cluster", "position"], "left").join(whole, ["model_key", "position"], "left").select(
        "model_key", "cluster", "input", F.coalesce("rows", F.lit(0)).alias("rows"), F.try_divide(F.coalesce("rows", F.lit(0)), "all_rows").alias("share"),
        mean.alias("mean"), F.round(F.try_divide(mean - F.col("all_mean"), "spread"), 4).alias("shift"),
        F.col("top.texts").alias("top"), F.try_divide("top.n", "rows").alias("top_share"),
    )


def clustered(rows: DataFrame, model: SavedModel) -> DataFrame:
    """Rows (numbers, texts by input position) with the number of their cluster."""
    keyed = rows.select(F.monotonically_increasing_id().alias("request_id"), F.lit(model.key).alias("model_key"), "numbers", "texts")
    return predict_requests(keyed, [model], keep=True).select(
        F.lit(model.dataset_id).cast("long").alias("dataset_id"), "model_key", F.col("prediction").cast("int").alias("cluster"), "numbers", "texts"
    )
