"""The hourly rate model against the conditions that its maximum fulfils, and models on exports without lines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import data_dir
from crimescope import jobs
from crimescope.plans import models, risk
from crimescope.plans.warehouse import warehouse_from_lines


def hours_frame(spark, rows):
    return spark.createDataFrame(rows, "occurred_on date, hour int, condition string, n long")


@pytest.fixture(scope="module")
def hours():
    chooser, rows = np.random.default_rng(7), []
    for day in range(400):
        date = dt.date(2020, 1, 1) + dt.timedelta(day)
        for hour in (0, 6, 15):
            condition = chooser.choice(["Clear", "Rain", "Fog", None], p=[0.6, 0.2, 0.1, 0.1])
            rate = 2.0 * (0.5 if condition == "Rain" else 1) * (1.5 if hour == 15 else 1) * (1.2 if date.weekday() > 4 else 1)
            rows.append((date, hour, condition and str(condition), int(chooser.poisson(rate))))
    return rows + [(dt.date(2020, 1, 1), 9, "Smoke", 0), (dt.date(2020, 1, 2), 6, "Smoke", 0)]  # levels without incidents


def test_fit_is_the_maximum(spark, hours):
    got = {(row.factor, row.level): row for row in models.incident_rate_model(hours_frame(spark, hours)).collect()}
    assert ("condition", "Smoke") not in got and ("hour", "9") not in got
    used = [row for row in hours if row[2] not in (None, "Smoke")]
    labels = [(("condition", c), ("hour", str(h)), ("weekday", d.strftime("%a")), ("month", str(d.month))) for d, h, c, _ in used]
    assert {level for row in labels for level in row} == set(got)
    y = np.array([n for *_, n in used], float)
    mean = np.exp([sum(got[level].coefficient for level in row) for row in labels])
    mean *= y.sum() / mean.sum()  # the intercept
    free = [level for level, row in got.items() if row.std_error]
    x = np.array([[1.0] + [float(level in row) for level in free] for row in labels])
    # The likelihood is concave, so its slope is zero at the maximum only.
    assert np.abs(x.T @ (y - mean)).max() < 1e-6
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (mean[:, None] * x))))[1:]
    assert [got[level].std_error for level in free] == pytest.approx(errors.tolist())
    for level, row in got.items():
        inside = np.array([level in labels_ for labels_ in labels])
        assert (row.hours, row.incidents) == (inside.sum(), y[inside].sum())
        assert row.rate_ratio == pytest.approx(np.exp(row.coefficient))
    assert got["condition", "Clear"].coefficient == 0


def test_no_finite_or_no_unique_maximum(spark):
    day = dt.date(2020, 1, 6)
    with pytest.raises(ValueError, match="finite"):  # rain at 1 never has incidents, though both levels do
        models.incident_rate_model(hours_frame(spark, [
            (day, 0, "Clear", 3), (day, 1, "Clear", 2), (day, 0, "Clear", 3), (day, 1, "Fog", 0), (day, 0, "Fog", 1),
            (day, 2, "Clear", 0), (day, 2, "Rain", 1), (day, 2, "Rain", 2)]))
    with pytest.raises(ValueError, match="unique"):  # fog comes exactly at 1
        models.incident_rate_model(hours_frame(spark, [(day, 0, "Clear", 3), (day, 1, "Fog", 2)]))


def test_models_on_an_export_without_lines(spark):
    folder = data_dir("sf0.001")
    raw, observations = jobs._raw(spark, folder).limit(0), jobs._weather(spark, folder)
    wh = warehouse_from_lines(raw, observations)
    assert models.weather_effect_regression(spark, wh.daily_counts, wh.daily_weather).collect() == []
    assert models.offense_naive_bayes(wh.cube).collect() == []
    assert models.incident_hotspot_clusters(wh.facts).collect() == []
    assert models.incident_rate_model(risk.observed_hours(raw, observations)).collect() == []
    assert risk.weather_as_of_incidents(raw, observations).collect() == []
