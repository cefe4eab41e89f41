"""Model-based imputation of missing facility capacity, with an audited run record.

Two boosted-tree candidates are cross-validated on five hashed folds (every training row
is scored once by a model that never saw it, and feature preprocessing is fitted on the
training folds only); the lower pooled RMSE in MW wins, is refit on all known rows, and
its capped predictions fill the gaps. Size-class medians catch whatever remains.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import reduce
from multiprocessing.pool import AsyncResult, ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.classify import reconciled_label, reconciled_rank, size_class
from wattpanel.functions.coerce import feature_number, strict_number
from wattpanel.functions.text import trimmed, clean_text, strip_ws
from wattpanel.operators.merge import merge
from wattpanel.operators.stats import exact_quantiles, null_safe_join, scalar_quantiles
from wattpanel.plans.stage import FACILITY_STAGE_COLUMNS, operating_facilities
from wattpanel.sources.store import TableStore, drop_layer, materialize

NUM_FEATURES = ["facility_size_sqft", "property_size_acres", "number_of_generators", "number_of_buildings", "lat", "long"]
CAT_FEATURES = ["state", "purpose", "power_source", "cooling_type", "cooling_source", "dedicated_power_plant"]
SEED = 42
FOLDS = 5
#: Boosting stops when a round lowers the error on rows set aside by less than this share of it.
LEAST_GAIN = 1e-4
#: Models fitted side by side; each is a chain of short Spark jobs.
PARALLEL_FITS = 10
#: Training rows that one task of a fit works on.
ROWS_PER_TASK = 100_000
CAP_QUANTILE = 0.995
CAP_FACTOR = 1.5
TARGET_TRANSFORM = "log1p(mw_high)"
CAP_RULE = "cap at 1.5 * q99.5 of training MW"
RUNS_TABLE = "stage/imputation_runs"
RESULTS_TABLE = "stage/imputation_results"

log = logging.getLogger(__name__)


class NoModel(ValueError):
    """No candidate could be fitted on the known capacities."""


@dataclass(frozen=True)
class Candidate:
    """A boosted-tree imputer: categorical handling, depth, learning rate, and rounds, or the most rounds until it is tuned."""

    name: str
    one_hot: bool
    depth: int
    rounds: int
    rate: float = 0.05


def default_candidates(rounds_a: int = 2000, rounds_b: int = 800) -> list[Candidate]:
    """A: categoricals used natively by the trees, depth 8. B: one-hot categoricals, depth 6."""
    return [Candidate("A", False, 8, rounds_a), Candidate("B", True, 6, rounds_b)]


# ---------------------------------------------------------------- features and classes

def feature_frame(lines: DataFrame) -> DataFrame:
    """Operating facilities (one per delivered id) with token-aware numeric features from
    delivered text, categorical features with an UNKNOWN bucket, and strict mw_high."""
    ops = lines.where(F.upper(trimmed("status")) == "OPERATING")
    nums = [
        feature_number(F.col("facility_size_sq_ft") if c == "facility_size_sqft" else F.col(c)).alias(c)
        for c in NUM_FEATURES
    ]
    cats = [F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit("UNKNOWN")).alias(c) for c in CAT_FEATURES]
    return ops.select("facility_id", *nums, *cats, strict_number("mw_high").alias("mw_high"))


def size_rank(raw: DataFrame) -> DataFrame:
    """Size class derived from mw_high, reconciled with the source's own label and number."""
    derived = size_class("mw_high")
    return raw.select(
        "facility_id",
        derived["label"].alias("derived_label"),
        derived["rank"].cast("int").alias("derived_rank"),
        reconciled_label("sizerank", derived["label"]).alias("sizerank_final"),
        reconciled_rank("sizerank_numeric", derived["rank"]).alias("sizerank_numeric_final"),
    )


def is_operating(status: str | Column = "status") -> Column:
    return F.lower(trimmed(F.col(status) if isinstance(status, str) else status)) == "operating"


def group_median_fill(raw: DataFrame) -> DataFrame:
    """Median mw_high of donors in the same size class, else over all donors, for every
    operating facility with mw_high NULL or <= 0; raises when there are no donors."""
    op = raw.where(is_operating()).join(size_rank(raw).select("facility_id", "sizerank_final"), "facility_id")
    donors = op.where(F.col("mw_high").isNotNull())
    by_class = exact_quantiles(donors, "mw_high", {"_class_median": 0.5}, ["sizerank_final"])
    overall = scalar_quantiles(donors, "mw_high", {"m": 0.5})["m"]
    if overall is None:
        raise ValueError("no facility reports capacity: nothing to take a median from")
    need = op.where(F.col("mw_high").isNull() | (F.col("mw_high") <= 0)).select("facility_id", "sizerank_final")
    return null_safe_join(need, by_class, ["sizerank_final"], "left").select(
        "facility_id", "sizerank_final", F.coalesce(F.col("_class_median"), F.lit(overall)).alias("mw_fill")
    )


# ---------------------------------------------------------------- models

def training_rows(features: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Rows with mw_high > 0, target log1p(mw_high), and a fold fixed by a seeded hash."""
    return features.where(F.col("mw_high") > 0).withColumn("label", F.log1p("mw_high")).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "facility_id"), F.lit(folds)).cast("int")
    )


def usable_numerics(train: DataFrame) -> list[str]:
    """Numeric features with at least one value among the fitting rows."""
    row = train.agg(*[F.count(c).alias(c) for c in NUM_FEATURES]).first()
    return [c for c in NUM_FEATURES if row[c] and row[c] > 0]


def category_bins(train: DataFrame) -> int:
    """maxBins large enough for every categorical level (plus the unseen bucket)."""
    row = train.agg(*[F.count_distinct(c).alias(c) for c in CAT_FEATURES]).first()
    return max(32, max((row[c] or 0) for c in CAT_FEATURES) + 2)


def build_pipeline(c: Candidate, numerics: list[str], bins: int, set_aside: str | None = None) -> Pipeline:
    """Feature preparation and boosted trees; with `set_aside`, a flag column, boosting stops as soon as
    the error on the flagged rows no longer falls."""
    stopping = {"validationIndicatorCol": set_aside, "validationTol": LEAST_GAIN} if set_aside else {}
    stages = []
    num_in = numerics
    if numerics:
        stages.append(Imputer(strategy="median", inputCols=numerics, outputCols=[f"{n}_imp" for n in numerics]))
        num_in = [f"{n}_imp" for n in numerics]
    idx = [f"{k}_idx" for k in CAT_FEATURES]
    stages.append(StringIndexer(inputCols=CAT_FEATURES, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"))
    cat_in = idx
    if c.one_hot:
        oh = [f"{k}_oh" for k in CAT_FEATURES]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep", dropLast=False))
        cat_in = oh
    stages.append(VectorAssembler(inputCols=[*num_in, *cat_in], outputCol="features", handleInvalid="keep"))
    stages.append(GBTRegressor(
        featuresCol="features", labelCol="label", maxDepth=c.depth, stepSize=c.rate, maxIter=c.rounds,
        maxBins=bins, seed=SEED, lossType="squared", **stopping,
    ))
    return Pipeline(stages=stages)


def fit_trees(c: Candidate, rows: DataFrame, bins: int | None = None, set_aside: str | None = None) -> PipelineModel:
    """Fit the pipeline of a candidate, storing the prepared features before the trees are grown.

    Each tree takes a dozen or more short jobs, whose tasks carry the whole plan of their input with them. So the
    trees read stored vectors, in as few partitions as the rows need; other fits keep the rest of a cluster busy."""
    *steps, trees = build_pipeline(c, usable_numerics(rows), bins or category_bins(rows), set_aside).getStages()
    prepared = Pipeline(stages=steps).fit(rows)
    vectors = materialize(prepared.transform(rows).select("features", "label", *([set_aside] if set_aside else [])), "vectors")
    try:
        model = trees.fit(vectors.coalesce(max(1, math.ceil(vectors.count() / ROWS_PER_TASK))))
    finally:
        drop_layer(vectors)
    return PipelineModel([*prepared.stages, model])


def tuned(c: Candidate, rows: DataFrame, bins: int | None = None) -> Candidate:
    """The candidate with the number of rounds after which the squared error on a part of the training
    rows, set aside, stops falling; at most its own number. Rows too few to set any aside leave the
    candidate as it is."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(SEED + 1), "facility_id"), F.lit(FOLDS)))
    parts = rows.agg(F.min("_part").alias("low"), F.max("_part").alias("high")).first()
    if parts["low"] == parts["high"]:
        return c
    rows = rows.withColumn("_set_aside", F.col("_part") == parts["low"])
    model = fit_trees(c, rows, bins, set_aside="_set_aside")
    return replace(c, rounds=model.stages[-1].getNumTrees)


@contextmanager
def side_by_side(df: DataFrame, work: Callable, items: Sequence) -> Iterator[list[AsyncResult]]:
    """Start `work` for every item in its own thread, and wait for all of them at the end of the block.

    An error shows when the result of its item is asked for. Fits are chains of short Spark jobs, so one
    alone leaves most of a cluster idle."""
    with ThreadPool(len(items)) as pool:
        try:
            run = inheritable_thread_target(df.sparkSession)(work)
            yield [pool.apply_async(run, (item,)) for item in items]
        finally:
            pool.close()
            pool.join()


def out_of_fold(features: DataFrame, candidates: list[Candidate], folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Per candidate and training facility: its fold, observed MW, and the prediction of
    the model tuned and fitted without that fold, mapped back by expm1. All folds of all candidates
    are fitted side by side. A candidate that Spark rejects for these rows is skipped with a warning;
    other failures, such as lost executors, raise."""
    train = materialize(training_rows(features, folds, seed).hint("rebalance"), "training")
    if train.select("fold").distinct().count() < 2:
        raise NoModel("too few known capacities to hold any out")
    bins = category_bins(train)

    def predict(task: tuple[Candidate, int]) -> DataFrame | IllegalArgumentException:
        c, k = task
        fit_rows, score_rows = train.where(F.col("fold") != k), train.where(F.col("fold") == k)
        try:
            model = fit_trees(tuned(c, fit_rows, bins), fit_rows, bins)
            return materialize(model.transform(score_rows).select(
                F.lit(c.name).alias("candidate"), "facility_id", "fold",
                F.col("mw_high").alias("mw_observed"), F.expm1("prediction").alias("oof_pred"),
            ), "oof")
        except IllegalArgumentException as error:
            return error

    tasks = [(c, k) for c in candidates for k in range(folds)]
    with ThreadPool(PARALLEL_FITS) as pool:
        done = pool.map(inheritable_thread_target(train.sparkSession)(predict), tasks, chunksize=1)
    parts = []
    for i, c in enumerate(candidates):
        found = done[i * folds : (i + 1) * folds]
        errors = [x for x in found if isinstance(x, IllegalArgumentException)]
        if errors:
            log.warning("imputation candidate %s skipped: %s", c.name, errors[0])
        else:
            parts += found
    if not parts:
        raise NoModel("no imputation candidate could be fitted")
    return reduce(lambda a, b: a.unionByName(b), parts)


def select_model(oof: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Pooled RMSE, MAE and R-squared in MW per candidate; the lowest RMSE is selected,
    the earlier candidate on ties."""
    err = F.col("oof_pred") - F.col("mw_observed")
    stats = oof.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (1 - F.sum(err * err) / F.nullif(F.var_pop("mw_observed") * F.count(F.lit(1)), F.lit(0.0))).alias("r2"),
    )
    rows = stats.collect()
    order = order or sorted(r["candidate"] for r in rows)
    best = min(rows, key=lambda r: (r["rmse"], order.index(r["candidate"]) if r["candidate"] in order else 99))
    return stats.select(
        "candidate", F.col("n").cast("long"), "rmse", "mae", "r2",
        (F.col("candidate") == F.lit(best["candidate"])).alias("selected"),
    )


def median_baseline_rmse(features: DataFrame) -> float:
    """RMSE in MW of predicting the training median for every training row."""
    train = training_rows(features)
    med = scalar_quantiles(train, "mw_high", {"m": 0.5})["m"]
    return train.agg(F.sqrt(F.avg((F.col("mw_high") - F.lit(med)) ** 2))).first()[0]


def impute_capped(features: DataFrame, candidate: Candidate) -> DataFrame:
    """Refit the candidate on all known rows, predict every operating facility and clip
    to [0, 1.5 x the training 0.995 quantile]; observed values win for training rows."""
    train = materialize(training_rows(features), "training")
    q = scalar_quantiles(train, "mw_high", {"q": CAP_QUANTILE})["q"]
    cap = CAP_FACTOR * q
    model = fit_trees(candidate, train)
    scored = model.transform(features.withColumn("label", F.lit(0.0)))
    pred = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(cap))
    is_train = F.coalesce(F.col("mw_high") > 0, F.lit(False))
    return scored.select(
        "facility_id", is_train.alias("is_training"), pred.alias("mw_pred"),
        F.when(is_train, F.col("mw_high")).otherwise(pred).alias("mw_final"), F.lit(cap).alias("cap"),
    )


@dataclass
class ImputationRun:
    """The outcome of one imputation job: selected candidate, metrics, per-facility output."""

    run_id: str
    run_ts: datetime
    algorithm: str | None
    metrics: dict
    params: dict
    output: DataFrame


def impute_facility_mw(lines: DataFrame, raw: DataFrame, candidates: list[Candidate] | None = None,
                       run_id: str | None = None, run_ts: datetime | None = None) -> ImputationRun:
    """Select, refit and apply the model; fill what remains with size-class medians, and
    everything where no model could be fitted."""
    candidates = candidates or default_candidates()
    feats = materialize(feature_frame(lines), "features")
    params = {
        "random_seed": SEED, "num_features": NUM_FEATURES, "cat_features": CAT_FEATURES,
        "target_transform": TARGET_TRANSFORM, "prediction_cap_rule": CAP_RULE,
    }
    # Each use of `raw` would otherwise sort and convert the whole export again.
    raw = materialize(raw.select("facility_id", "status", "mw_high", "sizerank", "sizerank_numeric"), "capacities")

    def refit(c: Candidate) -> tuple[Candidate, DataFrame]:
        best_rounds = tuned(c, training_rows(feats))
        return best_rounds, impute_capped(feats, best_rounds)

    try:
        with side_by_side(feats, refit, candidates) as refits:
            scores = select_model(out_of_fold(feats, candidates), [c.name for c in candidates])
        best = scores.where("selected").first()
        chosen, capped = refits[[c.name for c in candidates].index(best["candidate"])].get()
        algorithm, metrics = chosen.name, {m: best[m] for m in ("rmse", "mae", "r2")}
        params |= {"max_depth": chosen.depth, "learning_rate": chosen.rate, "rounds": chosen.rounds, "one_hot": chosen.one_hot}
    except NoModel as reason:
        log.warning("imputing by medians alone: %s", reason)
        algorithm, metrics = None, {"rmse": None, "mae": None, "r2": None}
        capped = feats.select("facility_id", F.lit(None).cast("double").alias("mw_pred"))
    params["algorithm"] = algorithm
    fill = group_median_fill(raw)
    ranks = size_rank(raw).select("facility_id", "sizerank_final", "sizerank_numeric_final")
    need = raw.where(is_operating() & (F.col("mw_high").isNull() | (F.col("mw_high") <= 0))).select("facility_id")
    out = (
        need.join(capped.select("facility_id", "mw_pred"), "facility_id", "left")
        .join(fill.select("facility_id", "mw_fill"), "facility_id", "left")
        .join(ranks, "facility_id", "left")
        .select(
            "facility_id",
            F.coalesce("mw_pred", "mw_fill").alias("mw_pred"),
            F.coalesce("mw_pred", "mw_fill").alias("mw_final"),
            "sizerank_final", F.col("sizerank_numeric_final").cast("int"),
        )
    )
    out = materialize(out, "imputed")
    if not out.where(F.col("mw_final").isNull()).isEmpty():
        raise ValueError("imputation left facilities without a capacity")
    return ImputationRun(
        run_id=run_id or str(uuid.uuid4()),
        run_ts=run_ts or datetime.now(timezone.utc).replace(microsecond=0),
        algorithm=algorithm, metrics=metrics, params=params, output=out,
    )


RUN_SCHEMA = "run_id string, run_ts timestamp, algorithm string, params string, metrics string, is_current boolean"


def register_run(spark, runs: DataFrame | None, run: ImputationRun) -> DataFrame:
    """Previous runs stay but are no longer current; the new run is appended as current."""
    new = spark.createDataFrame(
        [(run.run_id, run.run_ts, run.algorithm, json.dumps(run.params, sort_keys=True),
          json.dumps(run.metrics, sort_keys=True), True)],
        RUN_SCHEMA,
    )
    if runs is None:
        return new
    return runs.withColumn("is_current", F.lit(False)).unionByName(new)


def run_results(run: ImputationRun, inserted_at: Column | None = None) -> DataFrame:
    """One result row per imputed facility, with JSON diagnostics (NULLs written as null)."""
    o = run.output
    diag = F.to_json(
        F.struct(
            F.lit(run.run_id).alias("run_id"), "mw_pred", "mw_final", "sizerank_final", "sizerank_numeric_final"
        ),
        {"ignoreNullFields": "false"},
    )
    return o.select(
        F.lit(run.run_id).alias("run_id"), "facility_id", F.col("mw_final").alias("mw_imputed"), "mw_pred",
        diag.alias("diagnostics"),
        (inserted_at if inserted_at is not None else F.lit(run.run_ts).cast("timestamp")).alias("inserted_at"),
    )


def record_run(store: TableStore, run: ImputationRun) -> tuple[DataFrame, DataFrame]:
    """Append a run as the single current one, with its results; both become visible together.

    Results are stored by run, so those of earlier runs are neither read nor written."""
    results = run_results(run)
    runs = store.write(register_run(results.sparkSession, store.read(RUNS_TABLE), run), RUNS_TABLE, publish=False)
    store.write_slices(results, RESULTS_TABLE, F.col("run_id"), publish=False)
    store.publish()
    stored = store.read(RESULTS_TABLE)
    return runs, results if stored is None else stored


def backfill_result_columns(results: DataFrame, inserted_at: Column | None = None) -> DataFrame:
    """Bring result rows of an older layout to the current one: add missing columns and
    fill mw_imputed from mw_pred, else the diagnostics' mw_final, else their mw_pred."""
    out = results
    for name, typ in [("mw_imputed", "double"), ("mw_pred", "double"), ("diagnostics", "string"), ("inserted_at", "timestamp")]:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(typ))
    diag = F.col("diagnostics")
    out = out.withColumn("mw_pred", F.coalesce(F.col("mw_pred"), F.get_json_object(diag, "$.mw_pred").try_cast("double")))
    out = out.withColumn(
        "mw_imputed",
        F.coalesce(
            F.col("mw_imputed"), F.col("mw_pred"),
            F.get_json_object(diag, "$.mw_final").try_cast("double"),
            F.get_json_object(diag, "$.mw_pred").try_cast("double"),
        ),
    )
    out = out.withColumn("inserted_at", F.coalesce(F.col("inserted_at"), inserted_at if inserted_at is not None else F.current_timestamp()))
    return out.select("run_id", "facility_id", "mw_imputed", "mw_pred", "diagnostics", "inserted_at")


def current_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Results of the one current run with its algorithm and params; none without a
    current run. At most one run is current, so that side is broadcast."""
    current = runs.where(F.col("is_current")).select("run_id", "algorithm", "params")
    return results.join(F.broadcast(current), "run_id")


def stage_facilities_imputed(raw: DataFrame, staged: DataFrame, runs: DataFrame, results: DataFrame,
                             clock: Column | None = None) -> DataFrame:
    """Merge operating facilities without reported MW using the current run's values;
    a stored 'reported' row is never overwritten. Returns the whole stage table."""
    cur = current_results(runs, results).select(
        F.col("facility_id").alias("delivered_id"), "mw_imputed", "algorithm", "params"
    )
    facilities = operating_facilities(raw.where("mw_high is null"))
    label = F.concat(F.coalesce("algorithm", F.lit("median")), F.lit("("), F.coalesce(F.get_json_object("params", "$.k"), F.lit("?")), F.lit(")"))
    batch = facilities.join(cur, "delivered_id").select(
        "facility_id", "name", "state_code", "county", "city", "status", "status_detail", "sizerank",
        "sizerank_numeric", "lat", "long", "facility_size_sqft",
        F.lit(None).cast("double").alias("mw_reported"),
        F.col("mw_imputed"), F.col("mw_imputed").alias("mw_final"),
        F.lit("imputed").alias("mw_source"), label.alias("imputation_model"),
        F.lit(None).cast("string").alias("imputation_notes"),
        (clock if clock is not None else F.current_timestamp()).alias("updated_at"),
    ).select(*FACILITY_STAGE_COLUMNS)
    guard = F.coalesce(F.col("old.mw_source"), F.lit("")) != "reported"
    return merge(staged, batch, ["facility_id"], guard=guard)
