"""Model fitting and scoring: pooled MLlib models and per-series fits.

Pooled models are fitted once over the training rows of all series with
MLlib, which aggregates the data across executors. Per-series models are
fitted inside tasks, each on its series' weekly rows (bounded by the number of
weeks, not by the number of sales lines).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandplan.functions import forest
from demandplan.session import compute_partitions

# The grouped functions below run on executors; ship this module and the
# forest helper with them so that executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(forest)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Forest settings of the planning job: 375 trees of depth up to 10, at least
# 10 rows to split a node, seed 42.
FOREST_TREES = 375
FOREST_DEPTH = 10
FOREST_MIN_SPLIT = 10
FOREST_SEED = 42
# About how many rows a task of a pooled forest reads at most.
FOREST_TASK_ROWS = 500_000


def _fit(pipeline: Pipeline, train: DataFrame, task_rows: int | None = None) -> PipelineModel:
    """Fit with the training rows kept in memory (spilling to disk) for the fit only.

    Estimators read their input several times (statistics, then the solve or
    the tree passes); training rows are weekly rows, far smaller than the
    sales lines they come from, so keeping them avoids recomputing the whole
    lineage on every pass. They are released as soon as the model exists.

    With `task_rows` the fit reads them in a task per core, or in more if a
    task would get more rows than that.
    """
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if task_rows is None:
            return pipeline.fit(cached)
        cores = train.sparkSession.sparkContext.defaultParallelism
        return pipeline.fit(cached.coalesce(max(cores, -(-cached.count() // task_rows))))
    finally:
        cached.unpersist()


def fit_linear(train: DataFrame, features: Sequence[str], target: str) -> PipelineModel:
    """One unpenalized least-squares model with intercept over all rows.

    The normal-equation solver builds the Gram matrix with one distributed
    aggregation, so the solve is a single pass over the training rows.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol=target, predictionCol="_pred",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          solver="normal", standardization=True)
    return _fit(Pipeline(stages=[assembler, lr]), train.select(*features, target))


def fit_forest(train: DataFrame, features: Sequence[str], target: str,
               num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
               min_instances: int = FOREST_MIN_SPLIT // 2, seed: int = FOREST_SEED,
               max_memory_mb: int = 48) -> PipelineModel:
    """One random forest over all rows: bootstrap samples, all features per split.

    MLlib bins continuous features and limits child size rather than parent
    size, so ``min_instances`` half of the split minimum approximates it.
    ``max_memory_mb`` bounds the split statistics each task aggregates at
    once; every concurrent task on an executor holds that much, so a small
    bound trades a few more passes over the cached rows for a fit that
    cannot run the executors out of memory. Every task also hands on these
    statistics in every pass, so the rows are read in few, large partitions
    instead of the many small ones that a shuffle leaves.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    rf = RandomForestRegressor(featuresCol="_features", labelCol=target, predictionCol="_pred",
                               numTrees=num_trees, maxDepth=max_depth,
                               minInstancesPerNode=min_instances, featureSubsetStrategy="all",
                               bootstrap=True, subsamplingRate=1.0, seed=seed,
                               maxMemoryInMB=max_memory_mb)
    return _fit(Pipeline(stages=[assembler, rf]), train.select(*features, target), FOREST_TASK_ROWS)


def predict(model: PipelineModel, rows: DataFrame, name: str = "forecast",
            floor: bool = False) -> DataFrame:
    """Score rows; with `floor` negative predictions become 0."""
    out = model.transform(rows)
    pred = F.greatest(F.col("_pred"), F.lit(0.0)) if floor else F.col("_pred")
    return out.withColumn(name, pred).drop("_features", "_pred")


def _linear_min_norm(X: np.ndarray, y: np.ndarray, X_new: np.ndarray) -> np.ndarray:
    """Minimum-norm least squares with intercept on standardized features.

    Features are standardized with the training mean and population sd (sd 0
    uses 1), so constant and collinear columns are handled. The mean of equal
    values can differ from them in its last digit; such an sd counts as 0.
    """
    m = X.mean(axis=0)
    s = X.std(axis=0)
    s[s <= 1e-9 * np.maximum(1.0, np.abs(m))] = 1.0
    Z = np.column_stack([np.ones(len(X)), (X - m) / s])
    beta = np.linalg.lstsq(Z, y, rcond=None)[0]
    Zn = np.column_stack([np.ones(len(X_new)), (X_new - m) / s])
    return Zn @ beta


def _by_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series, with its rows in the array ``rows``, spread over the cluster's cores.

    A series is a few bytes but up to seconds of CPU to fit, so adaptive
    coalescing of a small shuffle would serialize the fits onto a few tasks. An
    explicit partition count is never coalesced, and it already clusters by series.
    """
    n = compute_partitions(rows.sparkSession)
    values = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.repartition(n, *keys).groupBy(*keys).agg(F.collect_list(values).alias("rows"))


def forecast_by_series(rows: DataFrame, keys: Sequence[str], features: Sequence[str],
                       target: str, method: str | Sequence[str] = "linear", role: str = "role",
                       n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                       min_split: int = FOREST_MIN_SPLIT, seed: int = FOREST_SEED,
                       wanted: Sequence[str] | None = None) -> DataFrame:
    """Fit and predict one model per series.

    `rows` holds each series' training rows (``role = 'train'``) and the
    rows to predict (any other role), with a ``week`` and a ``step`` column.
    Only the needed columns cross into Python. A series without training rows
    yields nothing. Output: keys, week, step, role, actual (target or NULL),
    forecast (not floored), for the rows of the `wanted` roles or of all.
    Several methods are fitted on the same rows in one pass and give one column
    each, such as ``linear_forecast``.

    Many series cross into Python together, as arrays, so that short series
    cost little more than their fits. Forests see features rounded to 9 places:
    means over sales lines differ in their last digits with the order of
    addition, which could tip a split.
    """
    fits = {"forecast": method} if isinstance(method, str) else {f"{m}_forecast": m for m in method}
    keys, feats = list(keys), list(features)
    src = rows.select(*keys, "week", F.col("step").cast("int").alias("step"), F.col(role).alias("role"),
                      F.col(target).cast("double").alias("actual"),
                      *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feats)])
    schema = T.StructType([*src.select(*keys, "week", "step", "role", "actual").schema.fields,
                           *[T.StructField(name, T.DoubleType()) for name in fits]])

    def fit(batches):
        draw = lru_cache(maxsize=64)(forest.bootstrap)
        for batch in batches:
            lists = batch.column("rows")
            table = pa.RecordBatch.from_struct_array(lists.flatten())
            series = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            order = np.lexsort((table.column("week").cast(pa.int32()).to_numpy(zero_copy_only=False), series))
            table, series = table.take(pa.array(order)), series[order]
            X = np.column_stack([table.column(f"x{i}").to_numpy(zero_copy_only=False) for i in range(len(feats))])
            y = table.column("actual").to_numpy(zero_copy_only=False)
            roles = table.column("role")
            trains = pc.equal(roles, "train").fill_null(False).to_numpy(zero_copy_only=False)
            asked = np.ones(len(series), dtype=bool) if wanted is None else pc.is_in(
                roles, value_set=pa.array(wanted, roles.type)).to_numpy(zero_copy_only=False)
            asked &= np.isin(series, series[trains])
            found = {name: np.empty(len(series)) for name in fits}
            ends = np.searchsorted(series, np.arange(len(lists) + 1))
            for start, end in zip(ends[:-1], ends[1:]):
                train, new = start + np.flatnonzero(trains[start:end]), start + np.flatnonzero(asked[start:end])
                if len(new):
                    for name, kind in fits.items():
                        found[name][new] = _forest(X[train], y[train], X[new], draw) if kind == "forest" else _linear_min_norm(X[train], y[train], X[new])
            out = pa.array(np.flatnonzero(asked))
            columns = [batch.column(k).take(pa.array(series[asked])) for k in keys]
            columns += [table.column(c).take(out) for c in ("week", "step", "role", "actual")]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(v[asked]) for v in found.values()], names=schema.names)

    def _forest(X, y, X_new, draw):
        return forest.fit_predict_forest(X.round(9), y, X_new.round(9), n_trees=n_trees, max_depth=max_depth,
                                         min_split=min_split, seed=seed, draw=draw)

    return _by_series(src, keys).mapInArrow(fit, schema).withColumnRenamed("role", role)


SEASON = 52  # weeks
ALPHAS, BETAS, GAMMAS = (0.1, 0.3, 0.5, 0.7, 0.9), (0.0, 0.1, 0.3), (None, 0.1, 0.3, 0.5)


def smooth(y: np.ndarray, horizon: int) -> tuple[float, float, float | None, np.ndarray]:
    """Exponential smoothing of at least two seasons: the best alpha, beta and gamma, and the forecast.

    All settings run side by side, an array element each. The one with the least
    squared one-step error after the first season wins; without a gamma there is
    no season. Ties go to the earliest gamma, then alpha, then beta.
    """
    settings = [(a, b, g) for g in GAMMAS for a in ALPHAS for b in BETAS]
    alpha, beta, gamma = (np.array([x[k] or 0.0 for x in settings]) for k in range(3))
    seasonal = np.array([g is not None for _, _, g in settings], float)
    first = y[:SEASON].mean()
    level = np.full(len(settings), first)
    trend = np.full(len(settings), (y[SEASON:2 * SEASON].mean() - first) / SEASON)
    season = [seasonal * (v - first) for v in y[:SEASON]]
    error = np.zeros(len(settings))
    for t in range(SEASON, len(y)):
        past = season[t - SEASON]
        error += (y[t] - level - trend - past) ** 2
        new = alpha * (y[t] - past) + (1 - alpha) * (level + trend)
        trend = beta * (new - level) + (1 - beta) * trend
        level = new
        season.append(seasonal * (gamma * (y[t] - level) + (1 - gamma) * past))
    k = int(error.argmin())
    steps = np.arange(1, horizon + 1)
    ahead = np.array([season[len(y) - SEASON + h - 1][k] for h in steps])
    return *settings[k], np.maximum(0.0, level[k] + steps * trend[k] + ahead)


def smoothing_forecast(dense: DataFrame, keys: Sequence[str] = ("product",), target: str = "units", horizon: int = 12) -> DataFrame:
    """Forecast each gap-filled weekly series by exponential smoothing tuned on the series itself.

    Returns keys, step, week, alpha, beta, gamma (NULL without a season) and
    forecast. Series of fewer than two years give no rows.
    """
    keys = list(keys)
    src = dense.select(*keys, "week", F.col(target).cast("double").alias("y"))
    schema = T.StructType([*src.select(*keys).schema.fields, T.StructField("step", T.IntegerType()), T.StructField("week", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("alpha", "beta", "gamma", "forecast")]])

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2 * SEASON:
            return pd.DataFrame(columns=schema.names)
        pdf = pdf.sort_values("week")
        alpha, beta, gamma, forecast = smooth(pdf["y"].to_numpy(), horizon)
        last = pd.Timestamp(pdf["week"].iloc[-1])
        return pd.DataFrame({**{k: pdf[k].iloc[0] for k in keys}, "step": range(1, horizon + 1),
                             "week": [(last + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)],
                             "alpha": alpha, "beta": beta, "gamma": np.nan if gamma is None else gamma, "forecast": forecast})

    out = src.repartition(compute_partitions(src.sparkSession), *keys).groupBy(*keys).applyInPandas(one, schema)
    return out.withColumn("gamma", F.nanvl("gamma", F.lit(None).cast("double")))
