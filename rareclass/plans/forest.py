"""Random forest jobs: fit, score, publish, tune, store, and logged experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import metrics as M
from rareclass.operators import models as MD
from rareclass.operators import tuning as T
from rareclass.operators.prepare import complete_condition, drop_incomplete, model_rows
from rareclass.plans.common import FEED, RUNS, history, model_input, train_test
from rareclass.plans.feed import first_deliveries
from rareclass.plans.logistic import evaluate_scored
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES, TIME
from rareclass.sources import feed as FD
from rareclass.sources.store import path_exists
from rareclass.sources.tables import publish_table, read_table, write_stage
from rareclass.workspace import job_dir

NUM_TREES = 10
SCORED_TEST_TABLE = "forest_scored_test"
NEXT_DAY_TABLE = "forest_scored_next_day"
# Seconds since the first transaction: where each backtest begins, and where a retrained model's transactions end.
CUTOFFS = (86400, 108000, 129600, 151200)
RETRAINED_UNTIL = 216000


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tuned forest (pipeline with its feature assembler)."""
    return job_dir(spark, data_dir, "models", "forest")


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(history(spark, data_dir), SELECTED_FEATURES).select(KEY, LABEL, *SELECTED_FEATURES)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 10-tree forest on all model rows and describe its trees."""
    return MD.forest_trees(MD.fit_forest(model_input(spark, data_dir), NUM_TREES))


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, probability and class from the 10-tree forest for every complete row."""
    model = MD.fit_forest(model_input(spark, data_dir), NUM_TREES)
    return MD.score_forest(model, _complete_rows(spark, data_dir)).select(
        KEY, LABEL, "raw_0", "raw_1", "probability", "prediction")


def forest_train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split, publish the scored test rows as a catalog table, report metrics.

    Test metrics and the misclassified count are stored next to the table.
    """
    train, test = train_test(spark, data_dir)
    model = MD.fit_forest(train, NUM_TREES)
    scored = MD.score_forest(model, test.select(KEY, LABEL, *SELECTED_FEATURES)).select(
        KEY, LABEL, "raw_0", "raw_1", "probability", "prediction")
    out = job_dir(spark, data_dir, "forest")
    publish_table(scored, SCORED_TEST_TABLE, f"{out}/{SCORED_TEST_TABLE}")
    published = spark.table(SCORED_TEST_TABLE)
    m = evaluate_scored(published)
    write_stage(spark.createDataFrame([(m["n"], m["positives"], m["auroc"], m["aupr"], m["errors"])],
                                      "test_rows bigint, test_positives bigint, auroc double, aupr double, errors bigint"),
                f"{out}/test_metrics")
    return published


def score_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered day's transactions with a forest fitted on the whole history; publish them as a catalog table.

    Transactions that lack a feature of the model stay without a score. The day's areas
    over its labelled, scored rows are stored next to the table.
    """
    day = first_deliveries(FD.validated(read_table(spark, data_dir, FEED)).where("reason is null"))
    whole = complete_condition(day, SELECTED_FEATURES)
    filled = day.select(KEY, LABEL, whole.alias("whole"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SELECTED_FEATURES])
    scored = MD.score(MD.fit_forest(model_input(spark, data_dir), NUM_TREES), filled).select(
        KEY, LABEL, *[F.when(F.col("whole"), F.col(c)).alias(c) for c in ("probability", "prediction")])
    out = job_dir(spark, data_dir, "next_day")
    publish_table(scored, NEXT_DAY_TABLE, f"{out}/{NEXT_DAY_TABLE}")
    published = spark.table(NEXT_DAY_TABLE)
    write_stage(M.areas(published.where(F.col(LABEL).isNotNull() & F.col("probability").isNotNull()), "probability"), f"{out}/metrics")
    return published


def _judged(train: DataFrame, test: DataFrame) -> tuple:
    """The forest fitted on ``train`` (None without both classes there), and its exact areas and errors on ``test``."""
    classes = {r[0] for r in train.select(LABEL).distinct().collect()}
    if classes != {0, 1}:
        return None, None, None, None
    model = MD.fit_forest(train, NUM_TREES)
    m = evaluate_scored(MD.score(model, test.select(LABEL, *SELECTED_FEATURES)))
    return model, m["auroc"], m["aupr"], m["errors"]


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests fitted on the transactions before each cutoff, judged on those up to the next."""
    rows = drop_incomplete(model_input(spark, data_dir), [TIME]).select(KEY, TIME, LABEL, *SELECTED_FEATURES).checkpoint()
    ends = [F.col(TIME) < c for c in CUTOFFS[1:]] + [F.lit(True)]
    out = []
    for cutoff, before_end in zip(CUTOFFS, ends):
        train, test = rows.where(F.col(TIME) < cutoff), rows.where((F.col(TIME) >= cutoff) & before_end)
        counts = [v for side in (train, test) for v in side.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()]
        out.append((float(cutoff), *counts, *_judged(train, test)[1:]))
    return spark.createDataFrame(out, "cutoff double, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, "
                                      "auroc double, aupr double, errors bigint")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest with the newest transactions too, and put it into use if it does better on still later ones.

    The model in use is stored in the job folder with its feature order. It stays in place
    unless the retrained one has the higher AUPR.
    """
    day = first_deliveries(FD.validated(read_table(spark, data_dir, FEED)).where("reason is null"))
    columns = [KEY, TIME, LABEL, *SELECTED_FEATURES]
    old, new = (drop_incomplete(model_rows(rows), [TIME]).select(columns) for rows in (history(spark, data_dir), day))
    new = new.checkpoint()
    recent, later = new.where(F.col(TIME) < RETRAINED_UNTIL), new.where(F.col(TIME) >= RETRAINED_UNTIL)
    n = later.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
    current, retrained = _judged(old, later), _judged(old.unionByName(recent), later)
    better = retrained[2] is not None and (current[2] is None or retrained[2] > current[2])
    path = job_dir(spark, data_dir, "models", "in_use")
    if better or (current[0] and not path_exists(spark, path)):
        MD.save_model((retrained if better else current)[0], path)
    return spark.createDataFrame([("current", *n, *current[1:3], not better), ("retrained", *n, *retrained[1:3], better)],
                                 "model string, test_rows bigint, test_positives bigint, auroc double, aupr double, promoted boolean")


def _grid(spark: SparkSession, data_dir: str):
    train, test = train_test(spark, data_dir)
    rows, best = T.holdout_grid_search(train)
    return train, test, rows, best


def holdout_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUPR of forests with 5, 10, 20 and 30 trees on a 75/25 holdout of train."""
    _, _, rows, _ = _grid(spark, data_dir)
    return spark.createDataFrame(rows, "num_trees int, validation_aupr double, is_best boolean")


def _refit_and_save(spark: SparkSession, data_dir: str, train: DataFrame, test: DataFrame, best: int) -> dict:
    model = MD.fit_forest(train, best)
    path = model_path(spark, data_dir)
    MD.save_model(model, path)
    m = evaluate_scored(MD.score(model, test.select(KEY, LABEL, *SELECTED_FEATURES)))
    return m | {"model": model, "path": path}


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best candidate on all of train, save it, report its test metrics."""
    train, test, _, best = _grid(spark, data_dir)
    m = _refit_and_save(spark, data_dir, train, test, best)
    return spark.createDataFrame([(best, m["n"], m["positives"], m["auroc"], m["aupr"], m["errors"])],
                                 "num_trees int, test_rows bigint, test_positives bigint, test_auroc double, "
                                 "test_aupr double, errors bigint")


def forest_hypertune_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree count, refit the best on train, test it, save it and check the reload."""
    train, test, rows, best = _grid(spark, data_dir)
    m = _refit_and_save(spark, data_dir, train, test, best)
    check = _reload_check(spark, m["model"], m["path"], test.select(KEY, LABEL, *SELECTED_FEATURES))
    if check["equal"] != check["rows"]:
        raise RuntimeError(f"reloaded model scores differ on {check['rows'] - check['equal']} rows")
    out = [(n, a, b, m["auroc"] if b else None, m["aupr"] if b else None) for n, a, b in rows]
    return spark.createDataFrame(out, "num_trees int, validation_aupr double, is_best boolean, "
                                      "test_auroc double, test_aupr double")


def ensure_tuned_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the tuned forest, tuning and saving it first when none is stored."""
    path = model_path(spark, data_dir)
    if not path_exists(spark, path):
        forest_hypertune_and_save(spark, data_dir)
    return path


def _same_scores(one, other, rows: DataFrame) -> dict:
    """Rows scored, and how many get the same probability and prediction from both models."""
    first = MD.score(one, rows).withColumnsRenamed({"probability": "first_probability", "prediction": "first_prediction"})
    same = (F.col("probability").eqNullSafe(F.col("first_probability"))
            & F.col("prediction").eqNullSafe(F.col("first_prediction")))
    r = MD.score(other, first).agg(F.count(F.lit(1)).alias("rows"), F.count_if(same).alias("equal")).first()
    return {"rows": r["rows"], "equal": r["equal"]}


def _reload_check(spark: SparkSession, model, path: str, rows: DataFrame) -> dict:
    return _same_scores(model, MD.load_model(path), rows)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forest with its assembler (replacing the folder), reload it
    and count complete rows that score identically before and after."""
    model = MD.fit_forest(model_input(spark, data_dir), NUM_TREES)
    path = job_dir(spark, data_dir, "models", "forest_saved")
    MD.save_model(model, path)
    r = _reload_check(spark, model, path, _complete_rows(spark, data_dir))
    return spark.createDataFrame([(r["rows"], r["equal"])], "rows bigint, equal bigint")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete rows with the stored tuned forest, loaded with its assembler.

    The bare forest stored inside the pipeline, given the feature list, scores the same.
    """
    path = ensure_tuned_model(spark, data_dir)
    model = MD.load_model(path)
    return MD.score(model, _complete_rows(spark, data_dir)).select(KEY, "probability", "prediction")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and the 10-tree forest on the same split: test areas and errors."""
    train, test = train_test(spark, data_dir)
    test = test.select(KEY, LABEL, *SELECTED_FEATURES)
    out = []
    for name, model in (("logistic", MD.fit_logistic(train)), ("forest", MD.fit_forest(train, NUM_TREES))):
        m = evaluate_scored(MD.score(model, test))
        out.append((name, m["n"], m["positives"], m["auroc"], m["aupr"], m["false_pos"], m["false_neg"]))
    return spark.createDataFrame(out, "model string, test_rows bigint, test_positives bigint, auroc double, "
                                      "aupr double, false_pos bigint, false_neg bigint")


def _log_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "tables", "experiment_log")


LOG_SCHEMA = "run_id bigint, num_trees int, seed_used bigint, metric string, value double, data string"


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    """Metrics logged so far; ``data`` tells which rows they were measured on."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _data_mark(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the rows that experiments use, whatever their order."""
    rows = model_input(spark, data_dir)
    mark = F.xxhash64(*rows.columns)
    total = rows.agg(F.count(F.lit(1)), F.sum(mark.cast("decimal(38,0)")), F.sum(F.abs(mark % 1_000_003))).first()
    return "-".join(str(v) for v in total)


def _experiment_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run every requested experiment once for the current data and append new runs' metrics to the log.

    Returns the runs, and the log's rows for them. A run whose request has changed since is
    logged again, with the values of its new request.
    """
    runs = read_table(spark, data_dir, RUNS)
    path = _log_path(spark, data_dir)
    mark = _data_mark(spark, data_dir)
    current = F.col("data") == mark
    log = _read_log(spark, path).where(current)
    known = {(r["num_trees"], r["seed_used"]): (r["auroc"], r["aupr"]) for r in
             log.groupBy("num_trees", "seed_used").agg(
                 F.max(F.when(F.col("metric") == "auroc", F.col("value"))).alias("auroc"),
                 F.max(F.when(F.col("metric") == "aupr", F.col("value"))).alias("aupr")).collect()}
    train, test = train_test(spark, data_dir)
    train = train.select(KEY, LABEL, *SELECTED_FEATURES).cache()
    try:
        result = T.run_experiments(spark, runs, train, test.select(KEY, LABEL, *SELECTED_FEATURES), done=known)
        result = result.checkpoint(eager=True)  # fits ran once; later steps reuse the rows
    finally:
        train.unpersist()
    request = ["run_id", "num_trees", "seed_used"]
    valid = result.where(F.col("status") == "ok")
    new = (valid.join(log.select(*request).distinct(), request, "left_anti")
           .select(*request, F.inline(F.array(F.struct(F.lit("auroc").alias("metric"), F.col("auroc").alias("value")),
                                              F.struct(F.lit("aupr").alias("metric"), F.col("aupr").alias("value")))))
           .withColumn("data", F.lit(mark)).checkpoint(eager=True))
    if new.count():
        new.write.mode("append").parquet(path)
    return result, _read_log(spark, path).where(current).join(valid.select(*request), request, "left_semi")


def forest_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per experiment request: parsed tree count, seed used, status and test areas."""
    return _experiment_runs(spark, data_dir)[0]


def experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of the current data's experiments after running the requests: one row per valid run and metric."""
    return _experiment_runs(spark, data_dir)[1].select("run_id", "num_trees", "metric", "value")
