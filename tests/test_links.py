"""Linked exporters, connected components and mappings against plain versions.

All names and codes here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from cosecha.operators import companies, links


def groups_of(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_equal_plain_labels(spark):
    draw = random.Random(3)
    pairs = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]  # a long chain
    pairs += [("hub", f"s{i:03}") for i in range(300)]
    pairs += [(f"r{draw.randrange(200):03}", f"r{draw.randrange(200):03}") for _ in range(120)]
    table = spark.createDataFrame(pairs + [(None, "x"), ("y", "y"), ("hub", "s001")], "a string, b string")
    got = {r["node"]: r["root"] for r in links.connected_components(table).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == groups_of(linked, [p for p in pairs if p[0] != p[1]])
    assert links.connected_components(table.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain(name):
    return "".join(c for c in (name or "").upper() if c.isalpha() or c.isdigit())


def made_up_names(n):
    draw = random.Random(8)
    names = []
    for _ in range(n):
        word = draw.choice(["EXPORTADORA", "AGRO", "Fundo Ñusta", ""]) + " " + "".join(draw.choices("ABENORSTU", k=draw.choice([3, 5, 9, 14, 30])))
        names.append(word + draw.choice([" S.A.C.", " SRL", "", " - SAC"]))
        for _ in range(draw.randrange(3)):  # misspellings
            i = draw.randrange(len(word))
            names.append(word[:i] + draw.choice(["", "X", word[i] + word[i]]) + word[i + draw.randrange(2):])
    return names


@pytest.mark.parametrize("block", [3, 1000])
def test_alike_names_equal_all_pairs(spark, block):
    names = sorted({plain(n) for n in made_up_names(250)} - {""})
    table = spark.createDataFrame([(n,) for n in names], "plain string")
    got = sorted(map(tuple, companies.alike_names(table, block).collect()))
    want = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]
            if abs(len(a) - len(b)) <= max(len(a), len(b)) // 10 and distance(a, b) <= max(len(a), len(b)) // 10]
    assert len(want) > 50 and got == want


def test_few_names_are_still_compared_by_many_tasks(spark):
    table = spark.createDataFrame([(plain(n),) for n in made_up_names(50)], "plain string").distinct()
    pairs = companies.alike_names(table)
    compared = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [part" in compared and pairs.count() > 0


def test_exporters_are_linked(spark):
    rows = [("20", "AGRICOLA LOS ANDES SAC"), ("20", "AGRICOLA LOS ANDES SAC"), ("10", "AGRICOLA LOS ANDEZ S.A.C."), ("15", "agricola, los andes sac"),
            ("20", "OTRO NOMBRE DEL MISMO"), ("30", "OTRO NOMBRE DEL MISMA"), ("40", "CORTO"), ("41", "CORTA"), ("42", "CORTO."), ("50", None), ("50", "..."),
            ("51", "---"), ("60", "No Disponible"), ("61", "NaN"), ("No Disponib", "CORTO"), ("NaN", "CORTO"), (None, "CORTO")]
    got = {(r["exporter_id"], r["name"]): (r["company"], r["shipments"])
           for r in companies.link_exporters(spark.createDataFrame(rows, "ndoc string, dnombre string")).collect()}
    assert got[("20", "AGRICOLA LOS ANDES SAC")] == ("10", 2)
    assert {i: {c for (other, _), (c, _) in got.items() if other == i} for i, _ in got} == {
        "10": {"10"}, "15": {"10"}, "20": {"10"}, "30": {"10"}, "40": {"40"}, "41": {"41"}, "42": {"40"}, "50": {"50"}, "51": {"51"}, "60": {"60"}, "61": {"61"}}
    assert ("60", None) in got and ("61", None) in got and len(got) == 13


def followed(mapping, code):
    path = [code]
    while mapping[path[-1]] in mapping:
        after = mapping[path[-1]]
        if after in path:
            target = min(path[path.index(after):])
            return target, path.index(target), True, None
        path.append(after)
    return path[-1], len(path) - 1, False, mapping[path[-1]]


def test_mappings_are_followed_to_their_ends(spark):
    draw = random.Random(4)
    mapping = {f"{i:03}": draw.choice([f"{draw.randrange(120):03}", None, "gone"]) if i % 3 else f"{(i * 7 + 1) % 120:03}" for i in range(120)}
    mapping |= {f"a{i:03}": f"a{i + 1:03}" for i in range(200)} | {"a200": None}  # a long chain
    mapping |= {f"b{i:03}": f"b{(i + 1) % 65:03}" for i in range(65)} | {"t1": "t2", "t2": "b040", "self": "self"}  # a long cycle
    table = spark.createDataFrame(list(mapping.items()), "heading string, mapped_to string")
    got = {r["heading"]: (r["target"], r["hops"], r["in_cycle"], r["missing"]) for r in links.follow_mappings(table).collect()}
    assert got == {code: followed(mapping, code) for code in mapping}
    assert links.follow_mappings(table.limit(0)).count() == 0
