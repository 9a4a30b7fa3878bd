"""Jobs that learn about a passenger from others, against plain computations over the same tables."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.operators.name_matching import match_records
from keelson.operators.target_rates import ALL, encode_rates
from keelson.plans import enrichment
from keelson.plans import expected_sql as X
from keelson.plans.manifests import Manifests
from tests.helpers import assert_same_rows, duck


def plain_parties(rows):
    root = {r.PassengerId: r.PassengerId for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    first = {}
    for r in rows:
        surname, comma, _ = (r.Name or "").partition(",")
        family = ("family", surname, r.Fare) if comma and surname and r.Fare and r.Fare > 0 else None
        for key in (r.Ticket and ("ticket", r.Ticket), family):
            if key:
                a, b = sorted((find(r.PassengerId), find(first.setdefault(key, r.PassengerId))))
                root[b] = a
    known, survived, party = set(), set(), defaultdict(set)
    for r in rows:
        party[find(r.PassengerId)].add(r.PassengerId)
        known |= {r.PassengerId} if r.Survived is not None else set()
        survived |= {r.PassengerId} if r.Survived == 1 else set()
    return Counter((i, p, len(ids), len((ids & known) - {i}), len((ids & survived) - {i})) for p, ids in party.items() for i in ids)


def test_companions_of_all_folds_are_found_at_once(spark):
    # Invented passengers: parties of up to three by ticket, some without an outcome.
    rows = [(i, f"T{i // 3}", None if i % 5 == 0 else i % 2, "No Family", 1.0) for i in range(60)]
    merged = spark.createDataFrame(rows, "PassengerId bigint, Ticket string, Survived int, Name string, Fare double")
    s = Manifests(spark, "").spec
    own = enrichment.keyed_fold(s.id_col, s.folds, s.seed)
    found = {r.PassengerId: r for r in enrichment.companion_rates(merged, s).collect()}
    for fold in range(2):
        hidden = merged.withColumn("Survived", F.when(own != fold, F.col("Survived")))
        for r in enrichment.find_parties(hidden, s).collect():
            rate = r.others_survived / r.others_known if r.others_known else None
            assert (found[r.PassengerId].party_size, found[r.PassengerId][f"others_rate_{fold}"]) == (r.party_size, rate)


def test_only_passengers_between_groups_are_links(spark, monkeypatch):
    # Invented families: the first two share ticket, surname and fare; the last passenger has family in both.
    rows = [(i, f"T{i // 3}", None, f"Family{i // 3}, Mr. A", 5.0 + i // 3) for i in range(6)] + [(9, "T0", 1, "Family1, Mr. B", 6.0), (10, "T9", 1, None, 1.0)]
    merged = spark.createDataFrame(rows, "PassengerId bigint, Ticket string, Survived int, Name string, Fare double")
    links, connected = [], enrichment.connected
    monkeypatch.setattr(enrichment, "connected", lambda df, purpose: links.extend(df.collect()) or connected(df, purpose))
    found = {r.PassengerId: tuple(r)[1:] for r in enrichment.find_parties(merged, Manifests(spark, "").spec).collect()}
    assert [tuple(r) for r in links] == [(3, 0)]
    assert found == {i: (0, 7, 1, 1) for i in range(6)} | {9: (0, 7, 0, 0), 10: (10, 1, 0, 0)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_travel_parties(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = plain_parties(Manifests(spark, folder).merged.collect())
    assert Counter(map(tuple, enrichment.travel_parties(spark, folder).collect())) == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(enrichment.imputed_ages, X.IMPUTED_AGES), (enrichment.out_of_fold_encoding, X.OUT_OF_FOLD_ENCODING)])
def test_job_matches_statement(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_kept_medians_and_rates_serve_new_records(spark, sf0001):
    enrichment.imputed_ages(spark, sf0001)
    enrichment.out_of_fold_encoding(spark, sf0001)
    new = spark.createDataFrame([(1, None, "Mr", 3, "male"), (2, 5.0, "Mr", 3, "female"), (3, None, None, None, "never seen")],
                                "id int, Age double, Title string, Pclass int, Sex string")
    ages = {r.id: r for r in enrichment.fill_ages(new, enrichment.saved_table(spark, sf0001, "age_medians")).collect()}
    merged = Manifests(spark, sf0001).clean.where("Age >= 0").collect()
    assert ages[1].age_filled == statistics.median(r.Age for r in merged if r.Title == "Mr" and r.Pclass == 3)
    assert (ages[1].source, ages[2].source, ages[2].age_filled) == ("title_class", "own", 5.0)
    rates = encode_rates(new, enrichment.saved_table(spark, sf0001, "category_rates"), ["Sex"], F.lit(ALL))
    rate = {r.id: r.Sex_rate for r in rates.collect()}
    labels = [r.Survived for r in merged if r.Survived is not None]
    assert rate[1] < rate[3] < rate[2] and abs(rate[3] - sum(labels) / len(labels)) < 0.05


def one_apart(a, b):
    return a == b or any(a == b[:i] + b[i + 1:] or b == a[:i] + a[i + 1:] or (
        len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:]) for i in range(max(len(a), len(b))))


def test_names_one_character_apart(spark):
    # Names made up for this test.
    random.seed(3)
    names = ["", "a", "é", None] + ["".join(random.choice("abé ") for _ in range(random.randrange(1, 6))) for _ in range(150)]
    tickets = ["1", "2", None]
    people = [(i, n, random.choice(tickets)) for i, n in enumerate(names * 2)]
    asked = [(n, random.choice(tickets), 7) for n in names[::2] + ["no such name"]]
    df = spark.createDataFrame(asked, "name string, ticket string, n int")
    found = match_records(df, spark.createDataFrame(people, "id bigint, name string, ticket string"), "id", "name", "ticket")
    want = []
    for name, ticket, n in asked:
        near = [(i, t) for i, x, t in people if name is not None and x is not None and one_apart(name, x)]
        same = [i for i, t in near if t == ticket]
        want.append((name, ticket, n, len(near), same[0] if len(same) == 1 else None))
    assert Counter(map(tuple, found.collect())) == Counter(want)
