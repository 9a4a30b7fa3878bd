"""Column expressions: fixed cases, and agreement with plain-Python statements of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions import (
    equals_flag, extract_title, keyed_fold, keyed_hash, keyword_class, leading_char, letter_code,
    recode, row_sum, token_count,
)
from keelson.plans.spec import TICKET_CLASS_RULES, TITLE_GROUPS


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _title(c):
    return recode(extract_title(c), TITLE_GROUPS)


def test_titles(spark):
    cases = {
        "Doe, Mr. Al": "Mr",
        'Doe, Mrs. Al (Bea")"': "Mrs",
        "O'Doe, Ms. Bea": "Mrs",
        "Doe, Col. Al": "Military",
        "Doe, Rev. Al": "Rev",
        "Doe y Roe, Dona. Bea": "Royalty",
        "Doe, the Countess. of (A. B)": "Royalty",
        "St. Doe, Mlle. Bea": "Miss",
        "Doe, col. Al": "col",
        "Doe,Mr. Al": "r",
        "nobody": None,
        "Doe, Al": None,
        "Doe, . Al": None,
        "Doe,.Mr. Al": "Mr",
        None: None,
    }
    assert _one(spark, _title, list(cases)) == list(cases.values())


def test_ticket_codes_and_classes(spark):
    cases = [
        ("12345", None, "NA"), ("A/4 123", "A", "NA"), ("W.E.P. 123", "WEP", "NA"),
        ("STON/O2. 123", "STO", "SC"), ("PC 123", "PC", "PC"), ("SC/AH 123", "SCA", "CA"),
        ("C.A. 123", "CA", "CA"), ("SOTON/O.Q. 123", "SOT", "SC"), ("S.O.C. 123", "SOC", "SC"),
        ("SC/Paris 123", "SCP", "SC"), ("sc/paris 1", "SCP", "SC"), (None, None, None),
    ]
    tickets = [c[0] for c in cases]
    assert _one(spark, lambda c: letter_code(c, 3), tickets) == [c[1] for c in cases]
    assert _one(spark, lambda c: keyword_class(c, TICKET_CLASS_RULES, "NA"), tickets) == [c[2] for c in cases]


def test_cabins(spark):
    cases = [(None, None, 0), ("B1", "B", 1), ("B1 B3 B5 B7", "B", 4), ("F G12", "F", 2), ("D", "D", 1),
             ("A1 ", "A", 1), ("A1  B2", "A", 3), ("  ", " ", 0), ("", None, 0), (" A1", " ", 2)]
    cabins = [c[0] for c in cases]
    assert _one(spark, leading_char, cabins) == [c[1] for c in cases]
    assert _one(spark, token_count, cabins) == [c[2] for c in cases]


def test_family_size_and_fill(spark):
    df = spark.createDataFrame([(0, 0), (1, 9), (None, 1)], "a int, b int")
    assert [r[0] for r in df.select(row_sum("a", "b")).collect()] == [0, 10, None]


def test_equals_flag_is_exact(spark):
    assert _one(spark, lambda c: equals_flag(c, "female"), ["female", "Female", "FEMALE", None, " female"]) == [1, 0, 0, 0, 0]


def test_keyed_hash_matches_python(spark):
    import hashlib

    ids = [0, 1, 42, 12614, 9_000_000_001, -5]
    got = spark.createDataFrame([(i,) for i in ids], "id bigint").select(keyed_hash("id"), keyed_fold("id", 4)).collect()
    for i, (h, f) in zip(ids, got):
        want = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert (h, f) == (want, want % 4)


# --- properties -------------------------------------------------------------

def py_title(name):
    if name is None or "," not in name:
        return None
    rest = name[name.index(","):]
    end = rest.find(".")
    if end < 2:
        return None
    raw = rest[2:end]
    if not raw:
        return None
    for group, members in TITLE_GROUPS.items():
        if raw in members:
            return group
    return raw


def py_letter_code(t):
    if t is None:
        return None
    code = "".join(ch for ch in t if ch.isalpha()).upper()[:3]
    return code or None


def py_token_count(c):
    if c is None:
        return 0
    t = c.rstrip(" ")
    return 0 if t == "" else len(t.split(" "))


def py_leading_char(c):
    return c[0] if c else None


def py_ticket_class(t):
    if t is None:
        return None
    low = "".join(ch for ch in t if ch.isalpha()).lower()
    for label, keywords in TICKET_CLASS_RULES:
        if any(k in low for k in keywords):
            return label
    return "NA"


_TEXT = st.one_of(st.none(), st.text(alphabet="abcCAPSOTNmrM., /-'\"0123456789éø", max_size=24))


@settings(max_examples=30, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=40))
def test_text_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(_title(F.col("v")), letter_code("v"), token_count("v"),
                    keyword_class("v", TICKET_CLASS_RULES, "NA"), leading_char("v")).collect()
    for v, row in zip(values, got):
        want = (py_title(v), py_letter_code(v), py_token_count(v), py_ticket_class(v), py_leading_char(v))
        assert tuple(row) == want, v
