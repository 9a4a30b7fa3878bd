"""Similar names are found by few entries, and joined without collecting one side on the driver."""

import random

from pyspark.sql import functions as F

from keelson.operators import name_matching
from keelson.operators.name_matching import match_records, similar_names


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_entries_of_names_are_not_broadcast(spark):
    # Names made up for the test.
    names = spark.createDataFrame([("Doe, Mr. Jon",), ("Doe, Mr. John",), ("Roe, Ms. Ann",)], "name string")
    pairs = similar_names(names, names, "name")
    assert "Broadcast" not in _plan(pairs)
    assert pairs.count() == 5
    booked = names.selectExpr("length(name) AS id", "name", "'T1' AS ticket").where("name <> 'Doe, Mr. Jon'")
    matched = match_records(names.selectExpr("name", "'T1' AS ticket"), booked, "id", "name", "ticket")
    assert "Broadcast" not in _plan(matched)
    assert {(r["name"], r["n_candidates"], r["matched_id"]) for r in matched.collect()} == {
        ("Doe, Mr. Jon", 1, 13), ("Doe, Mr. John", 1, 13), ("Roe, Ms. Ann", 1, 12)}


def _one_apart(a, b):
    """Whether two texts are equal or differ by one inserted, missing or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return len(b) - len(a) < 2 and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:])


def test_similar_names_match_brute_force(spark):
    rng = random.Random(5)
    # Names made up for the test: short ones of few characters, and long ones with up to two changes.
    names = {"", " ", "a", "é", "😀", "😀a", "a😀", "\n"} | {"".join(rng.choices("aAbé😀 ", k=rng.randint(1, 5))) for _ in range(150)}
    for _ in range(100):
        text = list("Roe-Doe, Mrs. Ann (Müller) 12")
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choices("aeR, 7é", k=rng.randint(0, 1))
        names.add("".join(text))
    known = sorted(names)[::2]
    tables = [spark.createDataFrame([(n,) for n in (*some, *some[:9], None)], "name string") for some in (sorted(names), known)]
    got = [tuple(r) for r in similar_names(*tables, "name").collect()]
    assert sorted(got) == sorted((a, b) for a in names for b in known if _one_apart(a, b))


def test_long_names_have_no_more_entries_than_short_ones(spark):
    names = spark.createDataFrame([("Ann",), ("Ann " * 50,)], "name string")
    entries = name_matching._entries(F.split("name", ""))
    assert [r[0] for r in names.select(F.size(entries)).collect()] == [8, 8]


def test_matches_equal_brute_force_and_read_each_input_once(spark):
    rng = random.Random(8)
    # Names and tickets made up for the test.
    names, tickets = ["Roe, Ann", "Roe, Anne", "Roe, An", "Doe, Jon", "", "x", None], ["T1", "T2", "", None]
    booked = [(rng.randint(1, 60), rng.choice(names), rng.choice(tickets)) for _ in range(70)]
    asked = [(i, rng.choice([*names, "Poe, Tim"]), rng.choice([*tickets, "T9"])) for i in (*range(60), 3, 3)]
    passengers = spark.createDataFrame(booked, "id long, name string, ticket string")
    records = spark.createDataFrame(asked, "row long, name string, ticket string")
    matched = match_records(records, passengers, "id", "name", "ticket")
    want = []
    for row, name, ticket in asked:
        near = [(i, t) for i, n, t in booked if None not in (n, name) and _one_apart(n, name)]
        same = [i for i, t in near if t == ticket]
        want.append((row, name, ticket, len(near), same[0] if len(same) == 1 else None))
    assert sorted(map(str, map(tuple, matched.collect()))) == sorted(map(str, want))
    assert "ExistingRDD" not in _plan(matched)
    assert match_records(records.limit(0), passengers, "id", "name", "ticket").count() == 0
    assert {r.n_candidates for r in match_records(records, passengers.limit(0), "id", "name", "ticket").collect()} == {0}
