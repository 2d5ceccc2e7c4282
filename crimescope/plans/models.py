"""Models over the warehouse: weather effects on daily counts, offense prediction, hotspots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from crimescope.operators.joins import checked_broadcast
from crimescope.operators.windows import sequential_id
from crimescope.plans.prepare import WAREHOUSE_SQL
from crimescope.plans.quality import connected_components

# Weekday terms of the regression, Monday being the baseline; Spark numbers Sunday 1 .. Saturday 7.
WEEKDAYS = [("Tue", 3), ("Wed", 4), ("Thu", 5), ("Fri", 6), ("Sat", 7), ("Sun", 1)]


def weather_effect_regression(spark: SparkSession, daily_counts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Ordinary least squares of daily incident counts on weather and weekday indicators.

    Days are the labelled dates between the first and last incident date.  The design has one
    column per term, so Spark reduces the days to the small matrices X'X and X'y in one
    aggregate and the solve works on a matrix the size of the term list.
    """
    lo, hi = daily_counts.agg(F.min("occurred_on"), F.max("occurred_on")).first()
    days = daily_weather.filter(F.col("weather_date").between(F.lit(lo), F.lit(hi))).select("weather_date", "weather")
    counts = (daily_counts.groupBy(F.col("occurred_on").alias("weather_date"))
              .agg(F.sum("incidents").alias("y")))
    data = days.join(counts, "weather_date", "left").withColumn("y", F.coalesce("y", F.lit(0)))
    labels = data.groupBy("weather").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "weather").collect()
    if not labels:
        return spark.createDataFrame([], "term string, coefficient double, days bigint")
    baseline = labels[0]["weather"]
    terms = [("intercept", F.lit(1.0))]
    terms += [(f"weather={r['weather']}", (F.col("weather") == r["weather"]).cast("double"))
              for r in sorted(labels, key=lambda r: r["weather"]) if r["weather"] != baseline]
    dow = F.dayofweek("weather_date")
    terms += [(f"weekday={name}", (dow == num).cast("double")) for name, num in WEEKDAYS]
    design = data.select(*[expr.alias(f"x{i}") for i, (_, expr) in enumerate(terms)], F.col("y").cast("double"))
    p = len(terms)
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy_{i}") for i in range(p)]
    row = design.agg(*sums).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    # Few days may leave terms without a day, or terms that can't be told apart; of many fits, the smallest is taken.
    coefficients = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    out = [(name, float(coefficients[i]), int(round(xtx[i, i]))) for i, (name, _) in enumerate(terms) if xtx[i, i]]
    return spark.createDataFrame(out, "term string, coefficient double, days bigint")


def offense_naive_bayes(cube: DataFrame) -> DataFrame:
    """Most likely offense for every (area, bucket, weather) seen in training, with Laplace smoothing.

    Training rows are cube cells without NULLs, weighted by their counts.  For offense o,
    score(o) = P(o) * prod_f (c(o, v_f) + 1) / (c(o) + V_f) = base(o) * prod_f (1 + c(o, v_f)).
    Only offenses seen with one of the combination's values differ from their base score, so
    those candidates come from equi-joins on the feature values; every other offense scores
    base(o), whose sum is one global constant and whose best member is the first offense of a
    global ranking by base(o) that is not a candidate.  Common offenses become candidates of nearly every
    combination; combinations and offenses are both bounded by the code lists, however many incidents there are.
    """
    features = ["area_id", "time_bucket", "weather"]
    train = cube.filter(F.col("offense_id").isNotNull() & F.col("area_id").isNotNull()
                        & F.col("time_bucket").isNotNull() & F.col("weather").isNotNull())
    sizes = train.agg(F.sum("incidents").alias("n"),
                      *[F.count_distinct(f).alias(f"v_{f}") for f in features]).first()
    if not sizes["n"]:
        return train.limit(0).select(*features, "offense_id", F.lit(0.0).alias("probability"))
    n = float(sizes["n"])
    priors = train.groupBy("offense_id").agg(F.sum("incidents").alias("n_o"))
    base_log = F.log(F.col("n_o") / F.lit(n))
    for f in features:
        base_log = base_log - F.log(F.col("n_o") + F.lit(float(sizes[f"v_{f}"])))
    order = Window.orderBy(F.desc("_base_log"), "offense_id")
    priors = (priors.withColumn("_base_log", base_log)
              .withColumn("_r", F.row_number().over(order)))
    offense_count = priors.count()
    base_total = priors.agg(F.sum(F.exp("_base_log")).alias("t")).first()["t"]
    priors = checked_broadcast(priors.select("offense_id", "_base_log", "_r"))

    pairs = {f: train.groupBy("offense_id", f).agg(F.sum("incidents").alias(f"c_{f}")) for f in features}
    combos = train.select(*features).distinct()
    cand = None
    for f in features:
        part = combos.join(pairs[f].select("offense_id", f), f)
        cand = part if cand is None else cand.unionByName(part)
    cand = cand.distinct()
    scored = cand.join(priors, "offense_id")
    log_score = F.col("_base_log")
    for f in features:
        scored = scored.join(pairs[f], ["offense_id", f], "left")
        log_score = log_score + F.log1p(F.coalesce(F.col(f"c_{f}"), F.lit(0)).cast("double"))
    scored = scored.withColumn("_log", log_score).select(*features, "offense_id", "_r", "_base_log", "_log")

    inside = scored.groupBy(*features).agg(
        F.max_by(F.struct("offense_id", "_log"), F.struct(F.col("_log"), -F.col("offense_id"))).alias("_in"),
        (F.lit(base_total) + F.sum(F.exp("_log") - F.exp("_base_log"))).alias("_z"))
    starts = scored.select(*features, (F.col("_r") + 1).alias("_m")).unionByName(
        combos.select(*features, F.lit(1).alias("_m")))
    taken = scored.select(*features, F.col("_r").alias("_m"))
    first_free = (starts.join(taken, features + ["_m"], "left_anti")
                  .groupBy(*features).agg(F.min("_m").alias("_m"))
                  .filter(F.col("_m") <= offense_count))
    outside = first_free.join(priors.select(F.col("_r").alias("_m"), F.struct(
        F.col("offense_id"), F.col("_base_log").alias("_log")).alias("_out")), "_m").drop("_m")
    both = inside.join(outside, features, "left")
    out_wins = F.col("_out").isNotNull() & (
        (F.col("_out._log") > F.col("_in._log"))
        | ((F.col("_out._log") == F.col("_in._log")) & (F.col("_out.offense_id") < F.col("_in.offense_id"))))
    best = F.when(out_wins, F.col("_out")).otherwise(F.col("_in"))
    return both.select(*features, best.getField("offense_id").alias("offense_id"),
                       (F.exp(best.getField("_log")) / F.col("_z")).alias("probability"))


def incident_hotspot_clusters(facts: DataFrame, cell_degrees: float = 0.005, min_incidents: int | None = None,
                              density_factor: float = 4.0) -> DataFrame:
    """Hotspots: connected runs of dense grid cells.

    Points are snapped to cells of ``cell_degrees`` (about 500 m); a cell is hot when it holds at
    least ``min_incidents`` incidents, by default ``density_factor`` times the mean of occupied
    cells.  Hot cells that share an edge or a corner form one hotspot.  Points at (0, 0) are
    placeholders for a missing location and are left out.
    """
    pts = facts.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                       & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    cells = (pts.select(F.floor(F.col("lat") / cell_degrees).cast("long").alias("cy"),
                        F.floor(F.col("lon") / cell_degrees).cast("long").alias("cx"), "lat", "lon")
             .groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("incidents"),
                                      F.sum("lat").alias("_slat"), F.sum("lon").alias("_slon")))
    if min_incidents is None:
        threshold = (cells.agg(F.avg("incidents")).first()[0] or 0.0) * density_factor
        hot = cells.filter(F.col("incidents") >= F.lit(threshold))
    else:
        hot = cells.filter(F.col("incidents") >= min_incidents)
    hot = hot.withColumn("id", F.col("cy") * F.lit(1 << 32) + F.col("cx")).checkpoint()
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                      for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)])
    neighbours = (hot.select("id", "cy", "cx", F.explode(steps).alias("s"))
                  .select(F.col("id").alias("src"), (F.col("cy") + F.col("s.dy")).alias("ny"),
                          (F.col("cx") + F.col("s.dx")).alias("nx")))
    edges = neighbours.join(hot.select(F.col("id").alias("dst"), F.col("cy").alias("ny"), F.col("cx").alias("nx")),
                            ["ny", "nx"]).select("src", "dst")
    labels = connected_components(hot.select("id"), edges)
    clustered = hot.join(labels, "id")
    spots = clustered.groupBy("label").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("incidents").alias("incidents"),
        (F.sum("_slat") / F.sum("incidents")).alias("center_lat"),
        (F.sum("_slon") / F.sum("incidents")).alias("center_lon"),
        (F.min("cy") * F.lit(cell_degrees)).alias("lat_min"), ((F.max("cy") + 1) * F.lit(cell_degrees)).alias("lat_max"),
        (F.min("cx") * F.lit(cell_degrees)).alias("lon_min"), ((F.max("cx") + 1) * F.lit(cell_degrees)).alias("lon_max"))
    numbered = sequential_id(spots, [F.desc("incidents"), F.col("label")], id_col="hotspot_id")
    return numbered.select("hotspot_id", "cells", "incidents", "center_lat", "center_lon", "lat_min", "lat_max", "lon_min", "lon_max")


RATE_FACTORS = ["condition", "hour", "weekday", "month"]
# A finite maximum is reached in a handful of steps; without one, effects grow by about one a step for ever.
MAX_STEPS, STEP_SIZE = 50, 1e-10


def incident_rate_model(hours: DataFrame) -> DataFrame:
    """Poisson regression of hourly incidents on condition, hour of day, weekday and month.

    ``hours`` has occurred_on, hour, condition and the hour's incidents n; hours without a condition are
    left out, and so are levels without incidents, with all their hours.  In each factor the level with
    most hours is the reference.  Spark reduces the hours to one row for each combination of levels; their
    number is set by the calendar and the provider's conditions, and the fit runs on them.  Raises
    ValueError if the likelihood has no finite and unique maximum.
    """
    spark = hours.sparkSession
    schema = ("factor string, level string, hours bigint, incidents bigint, coefficient double, rate_ratio double, "
              "std_error double")
    factors = {"condition": F.col("condition"), "hour": F.col("hour").cast("string"),
               "weekday": F.date_format("occurred_on", "E"), "month": F.month("occurred_on").cast("string")}
    cells = (hours.filter("condition IS NOT NULL").groupBy(*[level.alias(name) for name, level in factors.items()])
             .agg(F.count(F.lit(1)).alias("hours"), F.sum("n").alias("incidents")).toPandas())
    silent = [cells.groupby(name)["incidents"].transform("sum") == 0 for name in RATE_FACTORS]
    cells = cells[~np.logical_or.reduce(silent)]
    if cells.empty:
        return spark.createDataFrame([], schema)

    levels = []  # factor, level, hours, incidents, column in the design or None for a reference
    design = [np.ones(len(cells))]
    for name in RATE_FACTORS:
        totals = cells.groupby(name)[["hours", "incidents"]].sum()
        reference = min(totals.index, key=lambda level: (-totals.hours[level], level))
        for level, total in totals.iterrows():
            levels.append((name, level, int(total.hours), int(total.incidents), None if level == reference else len(design)))
            if level != reference:
                design.append((cells[name] == level).to_numpy(float))
    x, exposure, y = np.column_stack(design), cells["hours"].to_numpy(float), cells["incidents"].to_numpy(float)
    if np.linalg.matrix_rank(x) < x.shape[1]:
        raise ValueError("the factors can't be told apart: the likelihood has no unique maximum")
    effects = np.zeros(x.shape[1])
    effects[0] = np.log(y.sum() / exposure.sum())
    for _ in range(MAX_STEPS):
        mean = exposure * np.exp(x @ effects)
        try:
            step = np.linalg.solve(x.T @ (mean[:, None] * x), x.T @ (y - mean))
        except np.linalg.LinAlgError:  # some hours' means have gone to zero
            step = np.array([np.inf])
            break
        # Long steps can overshoot, as the mean grows exponentially.
        effects += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < STEP_SIZE:
            break
    if np.abs(step).max() >= STEP_SIZE:
        raise ValueError("the likelihood has no finite maximum")
    mean = exposure * np.exp(x @ effects)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (mean[:, None] * x))))
    rows = [(name, level, n, incidents, *((0.0, 1.0, 0.0) if at is None else
                                          (float(effects[at]), float(np.exp(effects[at])), float(errors[at]))))
            for name, level, n, incidents, at in levels]
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect): naive Bayes by brute force over every combination and offense.
OFFENSE_NAIVE_BAYES_SQL = WAREHOUSE_SQL + """,
cube AS (SELECT weather, area_id, time_bucket, offense_id, count(*) AS incidents
         FROM facts JOIN daily_weather ON occurred_on = weather_date
         GROUP BY weather, area_id, time_bucket, offense_id),
train AS (SELECT * FROM cube WHERE weather IS NOT NULL AND area_id IS NOT NULL AND time_bucket IS NOT NULL
          AND offense_id IS NOT NULL),
sizes AS (SELECT sum(incidents) AS n, count(DISTINCT area_id) AS va, count(DISTINCT time_bucket) AS vb,
                 count(DISTINCT weather) AS vw FROM train),
priors AS (SELECT offense_id, sum(incidents) AS n_o FROM train GROUP BY offense_id),
ca AS (SELECT offense_id, area_id, sum(incidents) AS c FROM train GROUP BY ALL),
cb AS (SELECT offense_id, time_bucket, sum(incidents) AS c FROM train GROUP BY ALL),
cw AS (SELECT offense_id, weather, sum(incidents) AS c FROM train GROUP BY ALL),
combos AS (SELECT DISTINCT area_id, time_bucket, weather FROM train),
scored AS (
  SELECT g.area_id, g.time_bucket, g.weather, p.offense_id,
         (p.n_o / s.n) * ((coalesce(ca.c, 0) + 1) / (p.n_o + s.va)) * ((coalesce(cb.c, 0) + 1) / (p.n_o + s.vb))
           * ((coalesce(cw.c, 0) + 1) / (p.n_o + s.vw)) AS score
  FROM combos g CROSS JOIN priors p CROSS JOIN sizes s
  LEFT JOIN ca ON ca.offense_id = p.offense_id AND ca.area_id = g.area_id
  LEFT JOIN cb ON cb.offense_id = p.offense_id AND cb.time_bucket = g.time_bucket
  LEFT JOIN cw ON cw.offense_id = p.offense_id AND cw.weather = g.weather)
SELECT area_id, time_bucket, weather, offense_id, probability FROM (
  SELECT *, score / sum(score) OVER (PARTITION BY area_id, time_bucket, weather) AS probability,
         row_number() OVER (PARTITION BY area_id, time_bucket, weather ORDER BY score DESC, offense_id) AS rn
  FROM scored) WHERE rn = 1"""
