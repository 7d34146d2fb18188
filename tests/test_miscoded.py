"""Scores of product codes by their descriptions against a plain version, on made-up rows."""

from __future__ import annotations

import math
import random
import re

import pytest

from cosecha.operators import miscoded


@pytest.mark.parametrize("cells", [0, miscoded.CELLS])
def test_scores_equal_a_plain_version(spark, cells):
    draw = random.Random(6)
    texts = {"07": ["Palta HASS lote 12", "palta", "PALTA fuerte"], "08": ["uva fresca", "Uva red globe lote 7", "UVA"], "09": ["mango kent", "mango"]}
    rows = [(h, draw.choice(texts[h])) for h in draw.choices(["07", "08", "09"], [5, 3, 1], k=200)]
    rows += [("07", "uva fresca"), ("08", ""), ("08", None), ("09", "123"), ("08", "fresca UVA, uva"), (None, "uva"), (None, "")]
    got = miscoded.score_headings(spark.createDataFrame(rows, "heading string, description string"), cells)
    assert got.columns == ["heading", "description", "score", "suggested_heading"] and got.count() == len(rows)

    words = lambda text: {w for w in re.split(r"\W+", (text or "").lower()) if w and not re.search(r"\d", w)}
    named = [r for r in rows if r[0]]
    total = {h: sum(r[0] == h for r in named) for h in texts}
    held = {(h, w): sum(r[0] == h and w in words(r[1]) for r in named) for h in texts for w in set().union(*(words(r[1]) for r in named))}

    def fits(text):
        return {h: math.log(total[h] / len(named)) + sum(math.log((held[h, w] + 0.1) / (total[h] + 0.2)) for w in words(text))
                for h in texts if any(held[h, w] for w in words(text))}

    for heading, text, score, suggested in got.collect():
        fit = fits(text)
        if heading and fit:
            assert math.isclose(score, math.log(sum(map(math.exp, fit.values()))) - fit[heading], abs_tol=1e-9)
        else:
            assert math.isclose(score, -math.log(total[heading] / len(named) if heading else 0.1 / (len(named) + 0.1)))
        assert suggested == (None if not text else max(fit, key=fit.get) if fit else "07")
    scores = {(r["heading"], r["description"]): r["score"] for r in got.collect()}
    assert scores["07", "uva fresca"] > max(s for (h, t), s in scores.items() if h and t and (h, t) != ("07", "uva fresca") and t != "123")
    assert scores["08", "fresca UVA, uva"] == scores["08", "uva fresca"]
    assert miscoded.score_headings(got.limit(0).select("heading", "description"), cells).count() == 0
