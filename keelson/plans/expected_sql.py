"""Expected results of the catalog's exact queries, stated as DuckDB SQL.

Each constant is a complete statement over the input tables (registered as
views under their table names) that returns what the catalog query of the same
name must return.  The tests run both and compare.  Approximate, model-based and
free-form queries have no statement here; they are checked by their laws.
"""

from __future__ import annotations

_MERGED = r"""
merged AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM manifest_labelled
  UNION ALL
  SELECT PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM manifest_unlabelled
)"""

_TITLED = r"""
titled AS (
  SELECT *, NULLIF(regexp_extract(Name, '(?s)^[^,]*,.([^.]*)\.', 1), '') AS raw_title FROM merged
)"""

_TITLE_GROUP = r"""CASE WHEN raw_title IN ('Capt', 'Col', 'Major') THEN 'Military'
       WHEN raw_title IN ('Don', 'Dona', 'Jonkheer', 'Lady', 'Sir', 'the Countess') THEN 'Royalty'
       WHEN raw_title = 'Mlle' THEN 'Miss'
       WHEN raw_title IN ('Mme', 'Ms') THEN 'Mrs'
       ELSE raw_title END"""


def _clean_from(source: str, keep: str) -> str:
    return rf"""SELECT {keep},
    {_TITLE_GROUP} AS Title,
    CAST(SibSp + Parch AS INTEGER) AS FamilySize,
    NULLIF(substring(upper(regexp_replace(Ticket, '[^\p{{L}}]', '', 'g')), 1, 3), '') AS TicketCode,
    NULLIF(substring(Cabin, 1, 1), '') AS Deck,
    CAST(CASE WHEN Cabin IS NULL OR rtrim(Cabin, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(Cabin, ' '), ' ')) END AS INTEGER) AS NumCabins
  FROM (SELECT *, NULLIF(regexp_extract(Name, '(?s)^[^,]*,.([^.]*)\.', 1), '') AS raw_title FROM {source})"""


_CLEAN = f"""
clean AS (
  {_clean_from("merged", "PassengerId, Survived, Pclass, Sex, Age, Fare, Embarked")}
)"""

_CATEGORIES = ("Sex", "Embarked", "Title", "TicketCode", "Deck")


def _stacked(source: str, cols, value_type: str = "VARCHAR", extra: str = "") -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS {value_type}) AS value{extra} FROM {source}" for c in cols
    )


_VOCAB = f"""
stacked AS (
  {_stacked("clean", _CATEGORIES)}
),
counted AS (
  SELECT feature, value AS category, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY feature, value
),
vocab AS (
  SELECT feature, category,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1 AS INTEGER) AS idx,
         CAST(n AS BIGINT) AS n
  FROM counted
),
sizes AS (SELECT feature, count(*) AS k FROM vocab GROUP BY feature)"""


def _index(c: str) -> str:
    return (f"CAST(COALESCE((SELECT v.idx FROM vocab v WHERE v.feature = '{c}' AND v.category = c.{c}),"
            f" (SELECT s.k FROM sizes s WHERE s.feature = '{c}')) AS DOUBLE) AS {c}_discrete")


_DISCRETE = f"""
discrete AS (
  SELECT c.PassengerId, c.Survived, c.Pclass, c.Age, c.Fare, c.FamilySize, c.NumCabins,
         {', '.join(_index(c) for c in _CATEGORIES)}
  FROM clean c
)"""

_FEATURES = ("Pclass", "Age", "Fare", "FamilySize", "NumCabins", "Sex_discrete", "Embarked_discrete",
             "Title_discrete", "TicketCode_discrete", "Deck_discrete")

_KEYED = "CAST(('0x' || substring(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS BIGINT)"

MERGE_MANIFESTS = f"WITH {_MERGED}\nSELECT * FROM merged"

CLEAN_MANIFEST = f"WITH {_MERGED},{_CLEAN}\nSELECT * FROM clean"

CATEGORY_VOCABULARY = f"WITH {_MERGED},{_CLEAN},{_VOCAB}\nSELECT feature, category, idx, n FROM vocab"

DISCRETIZE_MANIFEST = f"WITH {_MERGED},{_CLEAN},{_VOCAB},{_DISCRETE}\nSELECT * FROM discrete"

FEATURE_MATRIX = f"""WITH {_MERGED},{_CLEAN},{_VOCAB},{_DISCRETE}
SELECT PassengerId, CAST(Survived AS DOUBLE) AS label,
       [{', '.join(f'COALESCE(CAST({c} AS DOUBLE), 0.0)' for c in _FEATURES)}] AS features
FROM discrete"""

KEYED_SPLIT = f"""WITH {_MERGED}
SELECT PassengerId, CASE WHEN {_KEYED} / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM merged WHERE Survived IS NOT NULL"""

FOLD_ASSIGNMENT = f"""WITH {_MERGED}
SELECT PassengerId, CAST({_KEYED} % 4 AS INTEGER) AS fold FROM merged WHERE Survived IS NOT NULL"""

LABEL_BALANCE = f"""WITH {_MERGED}
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Survived IS NOT NULL) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE Survived IS NULL) AS BIGINT) AS n_unlabelled
FROM merged"""

_MERGED_COLUMNS = ("PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket",
                   "Fare", "Cabin", "Embarked")

MISSING_VALUE_PROFILE = f"WITH {_MERGED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM merged"
    for c in _MERGED_COLUMNS
)

DUPLICATE_PASSENGERS = f"""WITH {_MERGED},
by_row AS (
  SELECT {', '.join(_MERGED_COLUMNS)}, count(*) AS c FROM merged GROUP BY ALL
)
SELECT PassengerId, CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN Survived IS NOT NULL THEN c ELSE 0 END) AS BIGINT) AS n_labelled,
       CAST(count(*) AS BIGINT) AS n_distinct
FROM by_row GROUP BY PassengerId HAVING sum(c) >= 2"""

RAW_TITLE_COUNTS = f"""WITH {_MERGED},{_TITLED}
SELECT raw_title, {_TITLE_GROUP} AS title, CAST(count(*) AS BIGINT) AS n FROM titled GROUP BY raw_title"""

TICKET_CLASS = rf"""WITH {_MERGED},
lettered AS (SELECT *, lower(regexp_replace(Ticket, '[^\p{{L}}]', '', 'g')) AS l FROM merged)
SELECT PassengerId, Ticket,
       CASE WHEN Ticket IS NULL THEN NULL
            WHEN contains(l, 'pc') THEN 'PC'
            WHEN contains(l, 'ca') THEN 'CA'
            WHEN contains(l, 'sc') OR contains(l, 'soc') OR contains(l, 'soton') OR contains(l, 'stono') THEN 'SC'
            ELSE 'NA' END AS ticket_class
FROM lettered"""

_RATE_FEATURES = ("Pclass", "Sex", "Embarked", "Title", "TicketCode", "Deck", "FamilySize", "NumCabins")

SURVIVAL_RATE_BY_FEATURE = f"""WITH {_MERGED},{_CLEAN},
lab AS (SELECT * FROM clean WHERE Survived IS NOT NULL),
stacked AS (
  {_stacked("lab", _RATE_FEATURES, extra=", Survived")}
)
SELECT feature, value, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM stacked GROUP BY feature, value"""

TICKET_GROUP_SIZES = f"""WITH {_MERGED}
SELECT Ticket AS ticket, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Survived IS NOT NULL) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS n_survived
FROM merged WHERE Ticket IS NOT NULL GROUP BY Ticket"""

CATEGORY_FREQUENCY_BY_SPLIT = f"""WITH {_MERGED},{_CLEAN},
stacked AS (
  {_stacked("clean", _CATEGORIES, extra=", Survived")}
)
SELECT feature, value,
       CAST(count(*) FILTER (WHERE Survived IS NOT NULL) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE Survived IS NULL) AS BIGINT) AS n_unlabelled
FROM stacked GROUP BY feature, value"""

TOP_TICKET_CODES = f"""WITH {_MERGED},{_CLEAN},
codes AS (SELECT TicketCode AS ticket_code, CAST(count(*) AS BIGINT) AS n FROM clean
          WHERE TicketCode IS NOT NULL GROUP BY TicketCode)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ticket_code) AS INTEGER) AS rank, ticket_code, n
FROM codes ORDER BY n DESC, ticket_code LIMIT 10"""

FEATURE_AUC = f"""WITH {_MERGED},{_CLEAN},{_VOCAB},{_DISCRETE},
lab AS (SELECT * FROM discrete WHERE Survived IS NOT NULL),
fstacked AS (
  {"  UNION ALL  ".join(f"SELECT '{c}' AS feature, Survived AS label, COALESCE(CAST({c} AS DOUBLE), 0.0) AS v FROM lab" for c in _FEATURES)}
),
per AS (
  SELECT feature, v, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM fstacked GROUP BY feature, v
),
run AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY feature ORDER BY v
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per
)
SELECT feature,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (neg_below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
       END AS auc
FROM run GROUP BY feature"""

GENDER_BASELINE_SUBMISSION = """SELECT PassengerId, CAST(CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS INTEGER) AS Survived
FROM manifest_unlabelled"""

GENDER_BASELINE_ERROR = """SELECT CAST(count(*) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE CASE WHEN Sex = 'female' THEN 1 ELSE 0 END <> Survived) AS BIGINT) AS n_wrong,
       CASE WHEN count(*) > 0 THEN
         count(*) FILTER (WHERE CASE WHEN Sex = 'female' THEN 1 ELSE 0 END <> Survived) / count(*) END AS error_rate
FROM manifest_labelled"""

_CSV_TYPES = (("PassengerId", "BIGINT"), ("Survived", "INTEGER"), ("Pclass", "INTEGER"), ("Name", "VARCHAR"),
              ("Sex", "VARCHAR"), ("Age", "DOUBLE"), ("SibSp", "INTEGER"), ("Parch", "INTEGER"),
              ("Ticket", "VARCHAR"), ("Fare", "DOUBLE"), ("Cabin", "VARCHAR"), ("Embarked", "VARCHAR"))

_FIELDS = r"""list_transform(regexp_extract_all(',' || {body}, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                WHEN f = '' THEN NULL ELSE f END)"""


def _csv_value(c: str, t: str) -> str:
    value = f"CASE WHEN list_position(names, '{c}') IS NOT NULL AND list_position(names, '{c}') <= len(fields) THEN fields[list_position(names, '{c}')] END"
    return value if t == "VARCHAR" else f"NULLIF({value}, '')"


def _csv_ok(c: str, t: str) -> str:
    v = f"v_{c}"
    if t in ("BIGINT", "INTEGER"):
        return f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS {t}) IS NOT NULL))"
    if t == "DOUBLE":
        return rf"({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({v} AS DOUBLE)))"
    return "TRUE"


_CLASSIFIED = rf"""
lines AS (
  SELECT batch_id, line_no, line, regexp_replace(line, '(\r\n|\n)$', '') AS raw FROM manifest_csv
),
headers AS (
  SELECT batch_id, raw AS header, suffix(line, chr(13) || chr(10)) AS crlf,
         {_FIELDS.format(body="raw")} AS names
  FROM lines WHERE line_no = 1
),
parsed AS (
  SELECT l.batch_id, l.line_no, l.raw, h.header, h.crlf, h.names,
         {_FIELDS.format(body="l.raw")} AS fields
  FROM lines l LEFT JOIN headers h ON l.batch_id = h.batch_id
),
valued AS (
  SELECT *, {', '.join(f'{_csv_value(c, t)} AS v_{c}' for c, t in _CSV_TYPES)} FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'file_header'
         WHEN raw = '' THEN 'blank'
         WHEN raw = header THEN 'header'
         WHEN names IS NULL OR len(fields) <> len(names) THEN 'field_count'
         WHEN NOT ({' AND '.join(_csv_ok(c, t) for c, t in _CSV_TYPES)}) THEN 'bad_value'
         ELSE 'valid' END AS status
  FROM valued
)"""

INGEST_MANIFEST_CSV = f"""WITH {_CLASSIFIED}
SELECT {', '.join(f'TRY_CAST(v_{c} AS {t}) AS {c}' for c, t in _CSV_TYPES)}, batch_id, line_no
FROM classified WHERE status = 'valid'"""

CSV_REJECT_REPORT = f"""WITH {_CLASSIFIED}
SELECT batch_id, line_no, status AS reason, raw FROM classified
WHERE status IN ('blank', 'header', 'field_count', 'bad_value')"""

CSV_BATCH_REPORT = f"""WITH {_CLASSIFIED}
SELECT batch_id,
       max(CASE WHEN line_no = 1 THEN header END) AS header,
       COALESCE(bool_or(line_no = 1 AND list_contains(names, 'Survived')), FALSE) AS has_label,
       bool_or(line_no = 1 AND crlf) AS crlf,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE status = 'valid') AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE status IN ('blank', 'header', 'field_count', 'bad_value')) AS BIGINT) AS n_rejected
FROM classified GROUP BY batch_id"""

_KEPT = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY received_at, delivery_id) AS rn
    FROM boarding_feed) WHERE rn = 1
)"""

STREAM_INGEST_BOARDING = f"""WITH {_KEPT}
SELECT delivery_id, PassengerId,
       CAST(boarded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS boarded_at,
       CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
       Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM kept"""

UNSEEN_CATEGORIES = f"""WITH {_MERGED},{_CLEAN},{_VOCAB},{_KEPT},
kept_clean AS (
  {_clean_from("kept", "PassengerId, Sex, Embarked")}
),
arriving AS (
  {_stacked("kept_clean", _CATEGORIES)}
)
SELECT a.feature, a.value, CAST(count(*) AS BIGINT) AS n
FROM arriving a
WHERE a.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v.feature = a.feature AND v.category = a.value)
GROUP BY a.feature, a.value"""

_KNOWN_AGE = "CASE WHEN NOT isnan(Age) AND Age >= 0 THEN Age END"

IMPUTED_AGES = f"""WITH {_MERGED},{_CLEAN},
known AS (SELECT *, {_KNOWN_AGE} AS known_age FROM clean),
title_class AS (SELECT Title, Pclass, median(known_age) AS age FROM known GROUP BY ALL),
title AS (SELECT Title, median(known_age) AS age FROM known GROUP BY ALL),
class AS (SELECT Pclass, median(known_age) AS age FROM known GROUP BY ALL),
filled AS (
  SELECT k.*, a.age AS a, b.age AS b, c.age AS c, (SELECT median(known_age) FROM known) AS d
  FROM known k LEFT JOIN title_class a USING (Title, Pclass) LEFT JOIN title b USING (Title) LEFT JOIN class c USING (Pclass)
)
SELECT PassengerId, Survived, Age, COALESCE(known_age, a, b, c, d) AS age_filled,
       CASE WHEN known_age IS NOT NULL THEN 'own' WHEN a IS NOT NULL THEN 'title_class' WHEN b IS NOT NULL THEN 'title'
            WHEN c IS NOT NULL THEN 'class' WHEN d IS NOT NULL THEN 'all' ELSE 'none' END AS source
FROM filled"""


def _rate(c: str) -> str:
    counted = f"FROM folded o WHERE o.Survived IS NOT NULL AND o.fold IS DISTINCT FROM k.held"
    same = f"{counted} AND o.{c} IS NOT DISTINCT FROM k.{c}"
    return f"""(SELECT k.held, k.{c}, ((SELECT count(*) FILTER (o.Survived = 1) {same})
      + 10 * (SELECT avg(o.Survived) {counted})) / ((SELECT count(*) {same}) + 10) AS rate
    FROM (SELECT DISTINCT held, {c} FROM folded) k)"""


OUT_OF_FOLD_ENCODING = f"""WITH {_MERGED},{_CLEAN},
folded AS (SELECT *, {_KEYED} % 4 AS fold, CASE WHEN Survived IS NULL THEN -1 ELSE {_KEYED} % 4 END AS held FROM clean)
SELECT f.PassengerId, f.Survived, {', '.join(f'r{i}.rate' for i in range(len(_CATEGORIES)))}
FROM folded f
{chr(10).join(f'JOIN {_rate(c)} r{i} ON r{i}.held = f.held AND r{i}.{c} IS NOT DISTINCT FROM f.{c}' for i, c in enumerate(_CATEGORIES))}"""
