"""Model fits against NumPy least squares, and forest repeatability and signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from demandplan.functions.forest import fit_predict_forest
from demandplan.operators import models


def test_pooled_linear_matches_lstsq(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 3))
    y = 2.0 + X @ np.array([1.5, -0.5, 3.0]) + rng.normal(scale=0.1, size=300)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = models.fit_linear(df, ["a", "b", "c"], "y")
    got = np.array([r["forecast"] for r in models.predict(model, df).collect()])
    Z = np.column_stack([np.ones(300), X])
    want = Z @ np.linalg.lstsq(Z, y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-6)


def test_pooled_forest_reads_all_rows_in_few_partitions(spark, monkeypatch):
    seen, fit = [], models.Pipeline.fit

    def watched(self, rows, *args):
        seen.append((rows.rdd.getNumPartitions(), rows.count()))
        return fit(self, rows, *args)

    monkeypatch.setattr(models.Pipeline, "fit", watched)
    df = spark.range(2000).repartition(50).selectExpr("double(id % 40) AS x", "IF(id % 40 < 20, 5D, 50D) AS y")
    model = models.fit_forest(df, ["x"], "y", num_trees=5)
    assert seen == [(spark.sparkContext.defaultParallelism, 2000)]
    got = {r["x"]: r["forecast"] for r in models.predict(model, df.distinct()).collect()}
    assert got[3.0] == pytest.approx(5) and got[30.0] == pytest.approx(50)


def test_pooled_linear_job_matches_lstsq(spark, sf001):
    from demandplan.plans.forecasting import UNIT_FEATURES, pooled_linear_fitted_history, split_table
    rows = split_table(spark, sf001).toPandas().sort_values(["product", "week"])
    got = pooled_linear_fitted_history(spark, sf001).toPandas().sort_values(["product", "week"])
    train = rows[rows["is_train"]]
    X = train[UNIT_FEATURES].to_numpy(float)
    m, s = X.mean(axis=0), X.std(axis=0)
    s[s == 0] = 1
    Z = np.column_stack([np.ones(len(X)), (X - m) / s])
    beta = np.linalg.lstsq(Z, train["units"].to_numpy(float), rcond=None)[0]
    Xa = rows[UNIT_FEATURES].to_numpy(float)
    want = np.column_stack([np.ones(len(Xa)), (Xa - m) / s]) @ beta
    assert len(got) == len(rows)
    assert np.allclose(got["forecast"].to_numpy(), want, rtol=1e-6, atol=1e-4)
    assert (got["type"] == "Historical").all()


def _history(spark, n, slope, product):
    start = dt.date(2022, 1, 3)
    rows = []
    for i in range(n):
        week = start + dt.timedelta(days=7 * i)
        rows.append((product, week, None, "train" if i < n - 4 else "valid", float(10 + slope * i), float(i),
                     float(i % 2)))
    for step in range(1, 4):
        week = start + dt.timedelta(days=7 * (n + step - 1))
        rows.append((product, week, step, "future", None, float(n + step - 1), 0.0))
    return rows


def test_per_series_linear_is_independent_and_exact(spark):
    rows = _history(spark, 30, 2.0, "A") + _history(spark, 30, -1.0, "B")
    df = spark.createDataFrame(rows, "product string, week date, step int, role string, units double, x double, "
                                     "c double")
    out = models.forecast_by_series(df, ["product"], ["x", "c"], "units").filter("role = 'future'")
    got = {(r["product"], r["step"]): r["forecast"] for r in out.collect()}
    # units = 10 + slope * x exactly, so the fit recovers the line; c is noise-free and irrelevant
    for step in range(1, 4):
        assert got[("A", step)] == pytest.approx(10 + 2.0 * (29 + step), abs=1e-6)
        assert got[("B", step)] == pytest.approx(10 - 1.0 * (29 + step), abs=1e-6)


def test_per_series_linear_handles_constant_and_collinear_features(spark):
    rows = []
    for i in range(25):
        rows.append(("P", dt.date(2022, 1, 3) + dt.timedelta(days=7 * i), None, "train",
                     float(3 * i), 5.0, float(i), float(2 * i)))
    df = spark.createDataFrame(rows, "product string, week date, step int, role string, units double, "
                                     "k double, x double, x2 double")
    out = models.forecast_by_series(df, ["product"], ["k", "x", "x2"], "units").collect()
    assert all(abs(r["forecast"] - r["actual"]) < 1e-6 for r in out)


def test_forest_is_repeatable_and_finds_a_planted_signal():
    rng = np.random.default_rng(7)
    X = rng.normal(size=(200, 4))
    y = np.where(X[:, 2] > 0, 50.0, 5.0) + rng.normal(scale=0.5, size=200)
    new = np.array([[0, 0, 1.5, 0], [0, 0, -1.5, 0]], dtype=float)
    a = fit_predict_forest(X, y, new, n_trees=30)
    b = fit_predict_forest(X, y, new, n_trees=30)
    assert np.array_equal(a, b)
    assert a[0] > 40 and a[1] < 15
    assert fit_predict_forest(X, y, X, n_trees=10).min() >= y.min() - 1e-9


def test_forest_splits_no_node_of_fewer_rows_than_asked():
    X, y = np.arange(9.0)[:, None], np.arange(9.0) ** 2
    few = fit_predict_forest(X, y, X, n_trees=50)  # nine rows, drawn more than ten times over
    assert np.ptp(few) < 1e-9
    assert np.ptp(fit_predict_forest(X, y, X, n_trees=50, min_split=3)) > 10


def test_constant_feature_with_an_inexact_mean_changes_nothing():
    X = np.column_stack([np.arange(7.0), np.full(7, 0.1)])
    got = models._linear_min_norm(X, 2 * X[:, 0], np.array([[10.0, 0.3]]))
    assert got[0] == pytest.approx(20, abs=1e-6)


def test_forest_equals_tree_by_tree_reference():
    from tests.forest_reference import fit_predict_forest as reference
    for trial in range(4):
        rng = np.random.default_rng(trial)
        n = 60 + 40 * trial
        X = rng.normal(size=(n, 6))
        X[:, 2] = rng.integers(0, 2, n)       # a flag with many ties
        X[:, 3] = 7.0                          # a constant column
        X[:, 4] = rng.integers(1, 53, n)      # week numbers
        y = np.round(X[:, 0] * 4 + X[:, 2] * 10 + rng.normal(size=n))
        new = np.vstack([X[:5], rng.normal(size=(3, 6))])
        got = fit_predict_forest(X, y, new, n_trees=25, seed=trial)
        want = reference(X, y, new, n_trees=25, seed=trial)
        assert np.array_equal(got, want), trial


def test_forecasts_do_not_depend_on_the_other_rows_asked_for():
    rng = np.random.default_rng(3)
    X = np.column_stack([rng.normal(size=80), rng.integers(1, 13, 80), rng.integers(0, 2, 80)])
    for y in (np.round(9 * X[:, 0] + X[:, 1]), 9 * X[:, 0] + X[:, 1] / 7):
        together = fit_predict_forest(X, y, X, n_trees=40)
        alone = [fit_predict_forest(X, y, X[i:i + 1], n_trees=40)[0] for i in range(0, 80, 9)]
        assert np.allclose(alone, together[::9], rtol=1e-12, atol=1e-12)


def test_only_the_wanted_roles_are_forecast(spark):
    rows = _history(spark, 30, 2.0, "A") + _history(spark, 40, -1.0, "B")
    df = spark.createDataFrame(rows, "product string, week date, step int, role string, units double, x double, c double")
    every = models.forecast_by_series(df, ["product"], ["x", "c"], "units", method=("linear", "forest"), n_trees=20)
    some = models.forecast_by_series(df, ["product"], ["x", "c"], "units", method=("linear", "forest"), n_trees=20, wanted=("valid", "future"))
    assert every.count() == 76
    assert sorted(map(tuple, some.collect()), key=str) == sorted(map(tuple, every.filter("role <> 'train'").collect()), key=str)
