"""Nearest records and nearest names against plain comparisons of all pairs."""

from __future__ import annotations

import datetime
import random

from tumorbank.operators.nearest import nearest_in_time
from tumorbank.operators.spelling import nearest_names


def test_nearest_record_equals_all_pairs(spark):
    rng = random.Random(1)
    day = lambda: rng.choice([None, *[datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(60)) for _ in range(9)]])
    rows = [(i, rng.choice(["a", "b", "c", None]), day()) for i in range(200)]
    records = [(rng.choice(["a", "b", None]), day(), f"s{i % 40:02}") for i in range(70)]
    found = nearest_in_time(spark.createDataFrame(rows, "id int, owner string, date date"), spark.createDataFrame(records, "owner string, date date, name string"), ["owner"], "date", "name")
    expected = {}
    for i, owner, date in rows:
        near = [(abs((date - d).days), d, name) for o, d, name in records if owner and o == owner and date and d]
        expected[i] = min(near)[1:] if near else None
    assert {r.id: r.nearest and tuple(r.nearest) for r in found.collect()} == expected and found.count() == len(rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_name_equals_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcé", k=rng.choice([1, 2, 3, 6, 11, 14])))
    known = {word() for _ in range(120)}
    names = {word() for _ in range(150)}
    for name in sorted(known)[::2]:  # typing errors in known names
        at = rng.randrange(len(name))
        names |= {name, name[:at] + name[at + 1 :] + "x", name[:at] + "zz" + name[at:]}
    names -= {""}
    frames = [spark.createDataFrame([(x,) for x in sorted(s)], "name string") for s in (names, known)]
    for most in (1, 2):
        expected = set()
        for name in names:
            near = [(d, k) for k in known if (d := edits(name, k)) <= most]
            if near:
                expected.add((name, min(near)[1], min(near)[0], sum(d == min(near)[0] for d, _ in near)))
        assert set(map(tuple, nearest_names(*frames, most).collect())) == expected
