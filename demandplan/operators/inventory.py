"""Plan grids, inventory projection and planner edit scenarios.

Inventory runs are prefix sums over each product's weeks, written as window
aggregates, so no row-by-row loop is needed: with ``C`` the running demand,
stock at week t after an anchor a (the opening week, or a week whose closing
stock a planner fixed) is ``stock_a - (C_t - C_a)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPES = ("Unit", "Inventory")


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("week")


def _cum(keys: Sequence[str]) -> Window:
    return _w(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _as_col(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(float(x))


def complete_grid(adjusted: DataFrame, keys: Sequence[str] = ("product",),
                  series: DataFrame | None = None, value: str = "adjusted_forecast",
                  carry: Sequence[str] = ("lead_time_weeks",)) -> DataFrame:
    """The plan grid: every series times every week seen in the adjusted forecast.

    Demand is the series' adjusted forecast that week rounded half-even, or 0.
    The week list is a one-row aggregate read as a scalar subquery and
    exploded on each series row; each series' own forecast weeks are carried
    as a small map, so the grid needs one shuffle by series and no join.
    `series` adds series that have no forecast at all (zero demand). Columns
    in `carry` are per-series values (such as the lead time) kept on each row;
    a missing lead time becomes 0.
    """
    weeks = adjusted.select(F.array_sort(F.collect_set("week"))).scalar()
    carry = [c for c in carry if c in adjusted.columns]
    per = adjusted.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("week", value))).alias("_m"),
        *[F.max(c).alias(c) for c in carry])
    if series is not None:
        per = series.select(*keys).distinct().join(per, list(keys), "left")
    out = per.select(*keys, F.explode(weeks).alias("week"), "_m", *carry)
    carried = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) if c == "lead_time_weeks"
               else F.col(c) for c in carry]
    return out.select(*keys, "week",
                      F.coalesce(F.bround(F.element_at("_m", F.col("week")), 0),
                                 F.lit(0.0)).alias("base_demand"),
                      *carried)


def project_inventory(plan: DataFrame, keys: Sequence[str] = ("product",),
                      opening: Column | float | str = 5.0, demand: str = "base_demand",
                      name: str = "inventory") -> DataFrame:
    """Opening stock on the first week, then previous stock minus the week's demand.

    The first week's demand is not subtracted and stock may go negative.
    """
    c = F.sum(demand).over(_cum(keys))
    first = F.first(demand).over(_cum(keys))
    return plan.withColumn(name, _as_col(opening) - (c - first))


def normalize_overrides(log: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Planner edits in canonical form.

    The value type is trimmed and compared ignoring case; only Unit and
    Inventory are kept, spelled that way. Keys are trimmed, and an empty key
    becomes NULL, meaning every series that week. Edits without a value drop.
    """
    t = F.lower(F.trim(F.col("value_type")))
    vt = F.when(t == "unit", "Unit").when(t == "inventory", "Inventory")
    out = log.withColumn("value_type", vt).filter(
        F.col("value_type").isNotNull() & F.col("new_value").isNotNull())
    for k in keys:
        trimmed = F.trim(F.col(k))
        out = out.withColumn(k, F.when(trimmed != "", trimmed))
    return out


def latest_overrides(edits: DataFrame, keys: Sequence[str] = ("product",),
                     extra: Sequence[str] = ()) -> DataFrame:
    """Last write wins: the highest ``seq`` per series, week and value type.

    Input must be normalized (see `normalize_overrides`). ``max_by`` keeps the
    winner in one partial aggregation, so repeated edits of one hot cell are
    combined before the shuffle.
    """
    carry = ["new_value", "seq", *extra]
    return (edits.groupBy(*keys, "week", "value_type")
            .agg(F.max_by(F.struct(*carry), "seq").alias("_e"))
            .select(*keys, "week", "value_type", *[F.col(f"_e.{c}").alias(c) for c in carry]))


def _pivot_edits(latest: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per cell with the winning Unit and Inventory edit and their seq."""
    aggs = []
    for vt, tag in (("Unit", "unit"), ("Inventory", "inv")):
        hit = F.col("value_type") == vt
        aggs.append(F.max_by(F.when(hit, F.col("new_value")), F.when(hit, F.col("seq"))).alias(f"{tag}_v"))
        aggs.append(F.max(F.when(hit, F.col("seq"))).alias(f"{tag}_s"))
    return latest.groupBy(*by).agg(*aggs)


def apply_overrides(plan: DataFrame, overrides: DataFrame, keys: Sequence[str] = ("product",),
                    demand: str = "base_demand", inventory: str = "inventory",
                    within: Sequence[str] = ()) -> DataFrame:
    """Apply the winning edits to the plan.

    Unit edits replace demand; Inventory edits set that week's closing stock
    (``inventory_override``, which `reproject_inventory` restarts from). For
    each cell and type the keyed or blank edit with the higher ``seq`` wins.
    Edits that match no plan cell do nothing; no edits give the plan itself.
    `overrides` is the normalized edit log. A blank edit counts for every series
    that week, or for those that agree with it on the `within` keys.
    """
    # One aggregation finds, per cell, the highest-seq edit of each type;
    # rows whose keys are NULL are the blank edits of that week.
    cells = _pivot_edits(overrides, [*keys, "week"])
    blank_cond = F.lit(True)
    for k in keys:
        if k not in within:
            blank_cond = blank_cond & F.col(k).isNull()
    keyed = cells.filter(~blank_cond)
    blank = cells.filter(blank_cond).select(
        *within, "week", *[F.col(c).alias(f"b_{c}") for c in ("unit_v", "unit_s", "inv_v", "inv_s")])

    def winner(tag: str) -> Column:
        ks, bs = F.col(f"{tag}_s"), F.col(f"b_{tag}_s")
        return (F.when(ks.isNotNull() & (bs.isNull() | (ks > bs)), F.col(f"{tag}_v"))
                .when(bs.isNotNull(), F.col(f"b_{tag}_v")))

    if not within:
        blank = F.broadcast(blank)  # one row per week of the calendar
    joined = plan.join(keyed, [*keys, "week"], "left").join(blank, [*within, "week"], "left")
    unit = winner("unit")
    inv = winner("inv")
    out = joined.withColumns({
        "new_demand": F.coalesce(unit, F.col(demand)),
        "inventory_override": inv,
    })
    if inventory in plan.columns:
        out = out.withColumn("new_inventory", F.coalesce(F.col("inventory_override"), F.col(inventory)))
    return out.select(*plan.columns, "new_demand", "inventory_override",
                      *(["new_inventory"] if inventory in plan.columns else []))


def reproject_inventory(scenario: DataFrame, keys: Sequence[str] = ("product",),
                        opening: Column | float | str = 5.0, demand: str = "new_demand",
                        override: str = "inventory_override",
                        name: str = "new_inventory") -> DataFrame:
    """Inventory re-run with restarts at fixed closing stocks.

    An override is that week's closing stock and later weeks run down from
    it; before the first override the run starts from the opening stock on
    the first week. Without overrides this equals `project_inventory`.
    """
    w = _w(keys)
    c = F.sum(demand).over(_cum(keys))
    rn = F.row_number().over(w)
    anchor_val = F.when(F.col(override).isNotNull(), F.col(override)).when(rn == 1, _as_col(opening))
    staged = scenario.withColumn("_c", c).withColumn(
        "_a", F.when(anchor_val.isNotNull(), F.struct(anchor_val.alias("v"), F.col("_c").alias("c"))))
    last_anchor = F.last("_a", ignorenulls=True).over(_cum(keys))
    return (staged.withColumn(name, F.when(F.col(override).isNotNull(), F.col(override))
                              .otherwise(last_anchor["v"] - (F.col("_c") - last_anchor["c"])))
            .drop("_c", "_a"))


def consolidate_demand(df: DataFrame, keys: Sequence[str] = ("product",),
                       demand: str = "base_demand", lead_time: str = "lead_time_weeks",
                       name: str = "consolidated_demand") -> DataFrame:
    """Pull the first L weeks of demand into week L.

    L is the lead time on the series' first row (0 if missing). When L > 1
    and the series has at least L rows, earlier rows become 0 and row L gets
    the sum of rows 1..L; otherwise demand is unchanged. Totals are conserved.
    """
    w = _w(keys)
    whole = Window.partitionBy(*keys)
    lt = F.coalesce(F.first(F.col(lead_time)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)),
                    F.lit(0))
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(whole)
    applies = (lt > 1) & (n >= lt)
    total = F.sum(demand).over(_cum(keys))
    return df.withColumn(name, F.when(F.col(demand).isNull(), F.lit(None).cast("double"))
                         .when(applies & (rn < lt), F.lit(0.0))
                         .when(applies & (rn == lt), total)
                         .otherwise(F.col(demand)))


def compare_scenario(plan: DataFrame, scenario: DataFrame | None, keys: Sequence[str] = ("product",),
                     lead_time: str = "lead_time_weeks") -> DataFrame:
    """Baseline against scenario, week by week.

    The scenario's demand is consolidated by lead time first.
    ``demand_diff = base - new`` but ``inventory_diff = new - base`` (the
    signs differ on purpose), both rounded half-even to 2 places; NULL where
    the scenario lacks the row. When the scenario was derived from the plan
    (it carries the plan's columns), use `compare_scenario_rows` instead and
    skip the join.
    """
    base = plan.select(*keys, "week", "base_demand", "inventory", lead_time)
    if scenario is None:
        joined = base.withColumns({"new_demand": F.lit(None).cast("double"),
                                   "new_inventory": F.lit(None).cast("double")})
    else:
        joined = base.join(scenario.select(*keys, "week", "new_demand", "new_inventory"),
                           [*keys, "week"], "left")
    return compare_scenario_rows(joined, keys, lead_time)


def compare_scenario_rows(rows: DataFrame, keys: Sequence[str] = ("product",),
                          lead_time: str = "lead_time_weeks") -> DataFrame:
    """`compare_scenario` on one table holding both the plan and the scenario columns."""
    joined = consolidate_demand(rows, keys, demand="new_demand", lead_time=lead_time, name="_cons")
    return joined.select(
        *keys, "week", "base_demand", "inventory",
        F.col("_cons").alias("new_demand"), "new_inventory",
        F.bround(F.col("base_demand") - F.col("_cons"), 2).alias("demand_diff"),
        F.bround(F.col("new_inventory") - F.col("inventory"), 2).alias("inventory_diff"))


def override_history(edits: DataFrame, plan: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """Audit table: each surviving edit with the value it replaced.

    Blank edits count for every series of the plan that week; only edits of a
    plan cell count. The replaced value is the previous edit of that cell by
    ``seq``, else the plan's value (demand for Unit, inventory for Inventory).
    Only the last two edits of a cell matter, so each side keeps at most two
    per cell before blank edits are spread over the plan's series.
    """
    top2 = Window.partitionBy(*keys, "week", "value_type").orderBy(F.col("seq").desc())
    blank_cond = F.lit(True)
    for k in keys:
        blank_cond = blank_cond & F.col(k).isNull()
    cells = plan.select(*keys, "week", "base_demand", "inventory")
    e = edits.select(*keys, "week", "value_type", "new_value", "seq")
    keyed = (e.filter(~blank_cond).withColumn("_r", F.row_number().over(top2))
             .filter("_r <= 2").drop("_r")
             .join(cells.select(*keys, "week"), [*keys, "week"], "left_semi"))
    blank_top = Window.partitionBy("week", "value_type").orderBy(F.col("seq").desc())
    blank = (e.filter(blank_cond).drop(*keys).withColumn("_r", F.row_number().over(blank_top))
             .filter("_r <= 2").drop("_r"))
    # At most two edits per type and week of the calendar are broadcast.
    blank = cells.select(*keys, "week").join(F.broadcast(blank), ["week"])
    both = keyed.unionByName(blank)
    ranked = (both.withColumn("_r", F.row_number().over(top2))
              .withColumn("_prev", F.lead("new_value").over(top2))
              .filter("_r = 1"))
    joined = ranked.join(cells, [*keys, "week"], "inner")
    base_val = F.when(F.col("value_type") == "Unit", F.col("base_demand")).otherwise(F.col("inventory"))
    return joined.select("value_type", *keys, "week", "seq",
                         F.coalesce(F.col("_prev"), base_val).alias("original_value"),
                         "new_value")


def inventory_matrix(demand_rows: DataFrame, keys: Sequence[str] = ("product",),
                     opening: Column | float | str = 5.0, demand: str = "adjusted_forecast") -> DataFrame:
    """Inventory by series and week where a missing week blanks the rest.

    Weeks are all weeks present in `demand_rows`. A series without a row in
    a week, or in any earlier week of the list, gets NULL from there on;
    otherwise it runs down from the opening stock as in `project_inventory`.
    Pivot the result by week for the matrix layout.
    """
    weeks = demand_rows.select(F.array_sort(F.collect_set("week"))).scalar()
    extra = [c for c in ("opening_stock",) if c in demand_rows.columns]
    per = demand_rows.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("week", demand))).alias("_m"),
        *[F.first(c).alias(c) for c in extra])
    grid = per.select(*keys, *extra, F.explode(weeks).alias("week"),
                      F.element_at("_m", F.col("week")).alias("_d"))
    cum = _cum(keys)
    missing = F.max(F.col("_d").isNull().cast("int")).over(cum)
    run = _as_col(opening) - (F.sum("_d").over(cum) - F.first("_d").over(cum))
    return grid.select(*keys, "week", F.when(missing == 0, run).alias("inventory"))


def plan_signature(plan: DataFrame, keys: Sequence[str] = ("product",),
                   cols: Sequence[str] = ("week", "base_demand")) -> DataFrame:
    """Per series: row count and an order-independent hash of its rows."""
    h = F.xxhash64(*cols)
    return plan.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   F.bit_xor(h).alias("h_xor"),
                                   F.sum((h % F.lit(1000003)).cast("decimal(38,0)")).alias("h_sum"))


def changed_series(old_plan: DataFrame, new_plan: DataFrame,
                   keys: Sequence[str] = ("product",)) -> DataFrame:
    """Series whose plan rows differ between two plans, by content hash."""
    old = plan_signature(old_plan, keys).select(*keys, F.col("n").alias("n_old"),
                                                F.col("h_xor").alias("x_old"), F.col("h_sum").alias("s_old"))
    new = plan_signature(new_plan, keys).select(*keys, F.col("n").alias("n_new"),
                                                F.col("h_xor").alias("x_new"), F.col("h_sum").alias("s_new"))
    j = old.join(new, list(keys), "full")
    same = (F.col("n_old").eqNullSafe(F.col("n_new")) & F.col("x_old").eqNullSafe(F.col("x_new"))
            & F.col("s_old").eqNullSafe(F.col("s_new")))
    return j.select(*keys, F.coalesce("n_old", F.lit(0)).cast("long").alias("n_old"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
                    (~same).alias("changed"))


def inventory_at_week(series: DataFrame, weeks: Sequence, forecast: DataFrame,
                      recorded: DataFrame, keys: Sequence[str] = ("product",),
                      value: str = "forecast", inventory: str = "inventory") -> DataFrame:
    """An inventory figure per series at chosen weeks, as a whole number.

    The forecast that week if there is one, else recorded inventory, else 0;
    each truncated toward zero. ``source`` says which.
    """
    wk = F.array(*[F.lit(w).cast("date") for w in weeks])
    grid = series.select(*keys).distinct().select(*keys, F.explode(wk).alias("week"))
    f = forecast.select(*keys, "week", F.col(value).alias("_f"))
    r = recorded.select(*keys, "week", F.col(inventory).alias("_r"))
    j = grid.join(f, [*keys, "week"], "left").join(r, [*keys, "week"], "left")
    return j.select(*keys, "week",
                    F.coalesce(F.col("_f").cast("long"), F.col("_r").cast("long"), F.lit(0)).alias("value"),
                    F.when(F.col("_f").isNotNull(), "forecast")
                    .when(F.col("_r").isNotNull(), "recorded").otherwise("none").alias("source"))
