"""Shipping seasons and level shifts against plain versions, on series made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

from cosecha.operators import stretches

SUNDAY = dt.date(2020, 1, 5)


def plain_seasons(weights):
    quiet = [w < sum(weights) / len(weights) / 4 for w in weights]
    gap = [False] * len(weights)
    for i in range(len(weights) - 3):
        if all(quiet[i:i + 4]):
            gap[i:i + 4] = [True] * 4
    parts = [[i for i, _ in part] for _, part in groupby(enumerate(gap), key=lambda g: g[1])]
    return [(not gap[part[0]], part[0], part[-1]) for part in parts]


def test_seasons_equal_a_plain_version(spark):
    draw = random.Random(1)
    series = {f"h{k}": [draw.choice([0.0, 0.0, 1.0, 50.0]) if draw.random() < 0.4 else 0.0 if (i // 9 + k) % 3 else 40.0 for i in range(120)] for k in range(12)}
    series |= {"steady": [5.0] * 30, "once": [7.0], "none": [0.0] * 9, "late": [0.0] * 3 + [9.0] * 5 + [0.0] * 4}
    rows = [(h, SUNDAY + dt.timedelta(7 * i), i % 4, w) for h, weights in series.items() for i, w in enumerate(weights)]
    got = stretches.shipping_seasons(spark.createDataFrame(rows, "heading string, week_end date, shipments long, net_weight double"))
    found = {}
    for r in got.orderBy("heading", "first_day").collect():
        found.setdefault(r["heading"], []).append(
            (r["in_season"], (r["first_day"] - SUNDAY).days // 7 + 1, (r["last_day"] - SUNDAY).days // 7))
        part = slice(found[r["heading"]][-1][1], found[r["heading"]][-1][2] + 1)
        assert r["weeks"] == part.stop - part.start and math.isclose(r["net_weight"], sum(series[r["heading"]][part]))
        assert r["shipments"] == sum(i % 4 for i in range(part.start, part.stop))
    assert found == {h: plain_seasons(w) for h, w in series.items()} and len(found["late"]) == 2 and len(found["none"]) == 1


def plain_levels(values, first, shortest):
    m, mean = len(values), sum(values) / len(values)
    squares = lambda part: sum((v - sum(part) / len(part))**2 for v in part)
    whole = squares(values)
    gains = [(round(whole - squares(values[:n]) - squares(values[n:]), 6), -n) for n in range(shortest, m - shortest + 1)]
    if gains and max(gains)[0] > whole * 3 * math.log(m) / m:
        n = -max(gains)[1]
        return plain_levels(values[:n], first, shortest) + plain_levels(values[n:], first + n, shortest)
    return [(first, first + m - 1, round(mean, 6))]


def test_levels_equal_an_exhaustive_search(spark):
    draw = random.Random(2)
    noise = lambda n, level: [round(level + draw.gauss(0, 1), 3) for _ in range(n)]
    series = {"two": noise(60, 0) + noise(50, 4), "four": noise(40, 0) + noise(40, 5) + noise(40, 1) + noise(45, 9), "flat": noise(130, 3),
              "constant": [1.234] * 100, "short": noise(5, 1), "one": [3.0], "tie": [0.0] * 30 + [1.0] * 30 + [0.0] * 30}
    shifted = {f"{h}+": [round(v + 1000.1, 3) for v in values] for h, values in series.items()}
    rows = [(h, "usd_kg", SUNDAY + dt.timedelta(i), v) for h, values in (series | shifted).items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "heading string, measure string, ds date, y double")
    found, change = {}, {}
    for r in stretches.level_shifts(table, shortest=20).orderBy("heading", "first_day").collect():
        found.setdefault(r["heading"], []).append(((r["first_day"] - SUNDAY).days, (r["last_day"] - SUNDAY).days, round(r["level"], 6)))
        assert r["days"] == (r["last_day"] - r["first_day"]).days + 1
        change.setdefault(r["heading"], []).append(r["change"])
    assert {h: found[h] for h in series} == {h: plain_levels(v, 0, 20) for h, v in series.items()}
    assert len(found["four"]) == 4 and len(found["constant"]) == len(found["constant+"]) == 1
    assert all([s[:2] for s in found[h]] == [s[:2] for s in found[f"{h}+"]] for h in series)
    assert change["two"][0] is None and 3 < change["two"][1] < 5
