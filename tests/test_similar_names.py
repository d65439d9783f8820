"""Airports recovered by similar names, against a comparison of all names."""

import random

import pytest

from airstar.plans import dimensions as D


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, name):
    """The name with up to a third of its characters replaced, removed or added."""
    name = list(name)
    for _ in range(rng.randint(0, max(1, len(name) // 3))):
        at = rng.randrange(len(name) + 1)
        name[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b a"])
    return "".join(name)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_matches_equal_a_comparison_of_all_names(spark, threshold):
    # Made-up names; few letters give many repeated pieces and ties.
    rng = random.Random(int(threshold * 10))
    base = ["".join(rng.choice("ab é") for _ in range(rng.randint(1, 14))) for _ in range(60)]
    base += [f"{x} Airport" for x in base[:30]] + ["aaaaaaaaaa", "a", "", None]
    names = [("FR" if k % 3 else "NA", f"I{k % 50}", k, x) for k, x in enumerate(base)]
    labels = {(None if x is None else changed(rng, x), f"{c}_Q{k % 40}") for k, (c, _, _, x) in enumerate(names)} | {("x", None)}
    found = D.fuzzy_match_airports(
        spark.createDataFrame(sorted(labels, key=str), "label string, code string"),
        spark.createDataFrame(names, "iso_country string, ident string, id long, name string"), threshold)
    expected = set()
    for label, code in labels:
        scores = [(-(1.0 - distance(label, x) / max(len(label), len(x))), ident, i) for c, ident, i, x in names
                  if label is not None and x is not None and code and code[:2] == c and (label or x)]
        if scores and -min(scores)[0] >= threshold:
            score, ident, i = min(scores)
            expected.add((code, label, ident, i, -score))
    assert len(expected) > 20 and {tuple(r) for r in found.collect()} == expected


def test_a_large_country_adds_few_candidates(spark):
    rng = random.Random(1)
    names = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) + " Airport" for _ in range(3000)]
    gazetteer = spark.createDataFrame([("FR", f"I{k}", k, x) for k, x in enumerate(names)],
                                      "iso_country string, ident string, id long, name string")
    members = spark.createDataFrame([(names[k][1:], f"FR_{k}") for k in range(100)], "label string, code string")
    assert D.name_candidates(members, gazetteer, 0.7).count() < 100 * 3000 / 4
    assert D.fuzzy_match_airports(members, gazetteer).count() == 100
