"""Series diagnostics and data-quality reports.

The formulas and thresholds here are the library's own choices, stated in
each docstring: seasonal indices, Tukey fences, least-squares trends and the
demand-pattern classes of Syntetos, Boylan and Croston (2005).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cut-offs between demand patterns: average demand interval and squared
# coefficient of variation of demand sizes (Syntetos, Boylan and Croston 2005).
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49
# Service factor for the recommended stock level (about 95% one-sided).
SERVICE_Z = 1.65
# Days a weekly line may arrive after its week ends before the weekly
# stream ignores it.
LATE_AFTER_DAYS = 28


def seasonality(series: DataFrame, keys: Sequence[str] = ("product",), value: str = "units") -> DataFrame:
    """Monthly seasonal index: month mean over the series' overall mean.

    The month is that of each week's date. The peak and trough months are
    flagged; ties go to the earlier month; both are false when the index is
    NULL (a zero overall mean).
    """
    by_month = series.groupBy(*keys, F.month("week").alias("month")).agg(
        F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    mean_all = F.sum("_s").over(whole) / F.sum("_n").over(whole)
    out = by_month.withColumn("month_mean", F.col("_s") / F.col("_n")).withColumn(
        "index", F.try_divide(F.col("month_mean"), mean_all))
    out = out.withColumn("month", F.col("month").cast("int"))
    hi = Window.partitionBy(*keys).orderBy(F.col("index").desc_nulls_last(), "month")
    lo = Window.partitionBy(*keys).orderBy(F.col("index").asc_nulls_last(), "month")
    ok = F.col("index").isNotNull()
    return out.select(*keys, "month", "month_mean", "index",
                      (ok & (F.row_number().over(hi) == 1)).alias("is_peak"),
                      (ok & (F.row_number().over(lo) == 1)).alias("is_trough"))


def inventory_risk(plan: DataFrame, history: DataFrame, keys: Sequence[str] = ("product",),
                   z: float = SERVICE_Z, value: str = "units") -> DataFrame:
    """Recommended stock per plan week and how the projected stock compares.

    ``recommended = demand + z * sd * sqrt(max(L, 1))`` with sd the sample
    standard deviation of the series' history (0 with fewer than two weeks).
    Per series: weeks below the recommendation, the first week of negative
    stock, and the mean recommendation.
    """
    sd = history.groupBy(*keys).agg(F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("_sd"))
    j = plan.join(sd, list(keys), "left").fillna(0.0, subset=["_sd"])
    rec = F.col("base_demand") + F.lit(z) * F.col("_sd") * F.sqrt(
        F.greatest(F.coalesce(F.col("lead_time_weeks"), F.lit(0)), F.lit(1)).cast("double"))
    j = j.withColumn("_rec", rec)
    return j.groupBy(*keys).agg(
        F.count(F.when(F.col("inventory") < F.col("_rec"), 1)).alias("weeks_below"),
        F.min(F.when(F.col("inventory") < 0, F.col("week"))).alias("first_negative_week"),
        F.avg("_rec").alias("mean_recommended"))


def outlier_weeks(weekly: DataFrame, keys: Sequence[str] = ("product",), value: str = "units",
                  k: float = 1.5, min_weeks: int = 4) -> DataFrame:
    """Weeks outside the Tukey fences ``[q1 - k * iqr, q3 + k * iqr]``.

    Quartiles are exact, interpolating linearly between order statistics.
    Series with fewer than `min_weeks` weeks are skipped.
    """
    q = weekly.groupBy(*keys).agg(
        F.percentile(value, 0.25).alias("q1"), F.percentile(value, 0.75).alias("q3"),
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_weeks)
    j = weekly.join(q, list(keys), "inner")
    iqr = F.col("q3") - F.col("q1")
    direction = (F.when(F.col(value) < F.col("q1") - k * iqr, "low")
                 .when(F.col(value) > F.col("q3") + k * iqr, "high"))
    return (j.withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .select(*keys, "week", value, "q1", "q3", "direction"))


def trend(weekly: DataFrame, origin, keys: Sequence[str] = ("product",), value: str = "units",
          volatile_cv: float = 0.5, flat_pct: float = 0.1) -> DataFrame:
    """Least-squares slope per week, as units and percent of the mean, and a class.

    x is days since `origin` over 7. Class: ``none`` with fewer than two
    weeks or a mean <= 0; else ``volatile`` if sd / mean > `volatile_cv`;
    else ``increasing`` or ``decreasing`` beyond +-`flat_pct` percent a week;
    else ``stable``.
    """
    x = F.datediff("week", F.lit(origin).cast("date")) / 7.0
    g = weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.regr_slope(F.col(value), x).alias("_slope"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("_sd"))
    enough = F.col("n_weeks") >= 2
    pos = F.col("mean") > 0
    pct = F.when(enough & pos, 100 * F.col("_slope") / F.col("mean"))
    cv = F.col("_sd") / F.col("mean")
    cls = (F.when(~enough | ~pos, "none").when(cv > volatile_cv, "volatile")
           .when(pct > flat_pct, "increasing").when(pct < -flat_pct, "decreasing")
           .otherwise("stable"))
    return g.select(*keys, "n_weeks", F.when(enough, F.col("_slope")).alias("slope"), "mean",
                    pct.alias("pct_slope"), cls.alias("class"))


def demand_pattern(dense: DataFrame, keys: Sequence[str] = ("product",), value: str = "units",
                   adi_cut: float = ADI_CUTOFF, cv2_cut: float = CV2_CUTOFF) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy, from a gap-filled series.

    ``adi`` = weeks / weeks with demand; ``cv2`` = (population sd / mean)^2
    of demand sizes. Series without demand get ``none``.
    """
    d = F.when(F.col(value) > 0, F.col(value))
    g = dense.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.count(d).alias("demand_weeks"),
        F.stddev_pop(d).alias("_sd"), F.avg(d).alias("_m"))
    has = F.col("demand_weeks") > 0
    adi = F.when(has, F.col("n_weeks") / F.col("demand_weeks"))
    cv2 = F.when(has, F.pow(F.col("_sd") / F.col("_m"), 2))
    pattern = (F.when(~has, "none")
               .when((adi < adi_cut) & (cv2 < cv2_cut), "smooth")
               .when(adi < adi_cut, "erratic")
               .when(cv2 < cv2_cut, "intermittent").otherwise("lumpy"))
    return g.select(*keys, "n_weeks", "demand_weeks", adi.alias("adi"), cv2.alias("cv2"),
                    pattern.alias("pattern"))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     probs: Sequence[float] = (0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with mergeable sketches, plus exact counts.

    Relative rank error is about 1 / `accuracy`; partial sketches are merged
    after the shuffle, so no group is ever sorted whole.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    g = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return g.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def is_late(week: str = "week", loaded_at: str = "loaded_at", after_days: int = LATE_AFTER_DAYS):
    """True when a line arrived more than `after_days` after its week ended (UTC)."""
    limit_us = (F.unix_date(week) + 7 + after_days).cast("long") * 86400 * 1000000
    return F.unix_micros(loaded_at) > limit_us


def late_lines(lines: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per week: lines that arrived more than `after_days` after the week ended.

    Whole days of delay count from the Monday + 7 days, truncated.
    """
    # Seconds since the week ended (Monday + 7 days, midnight UTC), computed
    # from day and microsecond counts so the session time zone plays no part.
    week_end_s = (F.unix_date("week") + 7).cast("long") * 86400
    delay_s = F.unix_micros("loaded_at") / 1000000 - week_end_s
    late = lines.withColumn("_delay", delay_s).filter(F.col("_delay") > after_days * 86400)
    return late.groupBy("week").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("late_units"),
        F.floor(F.max("_delay") / 86400).cast("int").alias("max_delay_days"))


def duplicate_cells(lines: DataFrame, cell: Sequence[str] = ("store", "product", "week")) -> DataFrame:
    """Cells sent more than once under different line ids.

    Input lines must be counted once per id. The latest arrival (ties to the
    higher id) is found with ``max_by`` in the same partial aggregation.
    """
    g = lines.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("total_units"),
        F.max_by(F.struct("line_id", "units"), F.struct("loaded_at", "line_id")).alias("_l"))
    return g.filter(F.col("n_lines") >= 2).select(
        *cell, "n_lines", "total_units", F.col("_l.line_id").alias("latest_line_id"),
        F.col("_l.units").alias("latest_units"))


def promotion_lift(weekly: DataFrame, keys: Sequence[str] = ("product",), value: str = "units") -> DataFrame:
    """Mean weekly units in promoted weeks (display or feature) against other weeks.

    ``lift = promo_mean / base_mean - 1``; NULL when either kind of week is
    missing or the base mean is not positive.
    """
    promo = (F.col("display") == 1) | (F.col("feature") == 1)
    g = weekly.groupBy(*keys).agg(
        F.count(F.when(promo, 1)).alias("promo_weeks"),
        F.count(F.when(~promo, 1)).alias("base_weeks"),
        F.avg(F.when(promo, F.col(value))).alias("promo_mean"),
        F.avg(F.when(~promo, F.col(value))).alias("base_mean"))
    lift = F.when(F.col("base_mean") > 0, F.col("promo_mean") / F.col("base_mean") - 1)
    return g.withColumn("lift", lift)


def price_elasticity(weekly: DataFrame, keys: Sequence[str] = ("product",), value: str = "units",
                     price: str = "price", min_weeks: int = 3) -> DataFrame:
    """Log-log least-squares slope of units on price per series.

    Only weeks with positive units and price count; series with fewer than
    `min_weeks` of them, or a constant price, get NULL.
    """
    ok = (F.col(value) > 0) & (F.col(price) > 0)
    g = weekly.filter(ok).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.regr_slope(F.ln(F.col(value)), F.ln(F.col(price))).alias("_e"))
    return g.select(*keys, "n_weeks", F.when(F.col("n_weeks") >= min_weeks, F.col("_e")).alias("elasticity"))
