"""Parsing raw CSV export lines: quoting, terminators, reordered headers and rejection reasons."""

from pyspark.sql import functions as F

from keelson.sources import csv_lines

HEADER_L = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
HEADER_U = "PassengerId,Fare,Name,Pclass,Sex,Age,SibSp,Parch,Ticket,Cabin,Embarked"


def _lines(spark, files):
    rows = [(b, i + 1, line) for b, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "batch_id bigint, line_no int, line string")


def test_parse_classify_and_report(spark):
    # Made-up export files covering quoting and every rejection reason.
    files = {
        1: [HEADER_L + "\r\n",
            '1,0,3,"Doe, Mr. Al",male,47,0,0,A/5 1,7.25,,S\r\n',
            '2,1,1,"Roe, Mrs. ""Bea"" (Ann)",female,,1,0,PC 1,71.2833,C85 C87,C\r\n',
            "\r\n",
            HEADER_L + "\r\n",
            "3,0,3,Short,male,22\r\n",
            "4,0,third,Poe,male,22,0,0,1,8,,S\r\n",
            "5,0,3,Poe,male,abt 30,0,0,1,8,,S\r\n",
            "6,1,2,Zed,female,1e1,0,0,1,.5,,Q"],
        2: [HEADER_U + "\n",
            '7,8.05,"Moe, Master. Cy",3,male,0.42,1,1,"C,A 5",,S\n',
            '7,8.05,"Moe, Master. Cy",3,male,0.42,1,1,"C,A 5",,S\n',
            " \n"],
    }
    classified = csv_lines.classify_lines(_lines(spark, files)).cache()
    valid = {(r.batch_id, r.line_no): r for r in csv_lines.valid_rows(classified).collect()}
    assert sorted(valid) == [(1, 2), (1, 3), (1, 9), (2, 2), (2, 3)]
    r = valid[(1, 3)]
    assert (r.Name, r.Age, r.Cabin, r.Fare) == ('Roe, Mrs. "Bea" (Ann)', None, "C85 C87", 71.2833)
    assert valid[(1, 2)].Age == 47.0 and valid[(1, 9)].Age == 10.0 and valid[(1, 9)].Embarked == "Q"
    m = valid[(2, 2)]
    assert (m.PassengerId, m.Survived, m.Pclass, m.Ticket, m.Fare, m.Cabin) == (7, None, 3, "C,A 5", 8.05, None)
    rejected = {(r.batch_id, r.line_no): (r.reason, r.raw) for r in csv_lines.rejected_rows(classified).collect()}
    assert rejected == {
        (1, 4): ("blank", ""),
        (1, 5): ("header", HEADER_L),
        (1, 6): ("field_count", "3,0,3,Short,male,22"),
        (1, 7): ("bad_value", "4,0,third,Poe,male,22,0,0,1,8,,S"),
        (1, 8): ("bad_value", "5,0,3,Poe,male,abt 30,0,0,1,8,,S"),
        (2, 4): ("field_count", " "),
    }
    report = {r.batch_id: r for r in csv_lines.batch_report(classified).collect()}
    assert (report[1].header, report[1].has_label, report[1].crlf) == (HEADER_L, True, True)
    assert (report[2].has_label, report[2].crlf) == (False, False)
    for b, r in report.items():
        assert r.n_valid + r.n_rejected + 1 == r.n_lines == len(files[b])


def test_laws_on_the_export_table(spark, odd):
    from keelson.plans import catalog

    lines = spark.read.parquet(f"{odd}/manifest_csv.parquet")
    report = catalog.csv_batch_report(spark, odd)
    assert report.where("n_valid + n_rejected + 1 != n_lines").count() == 0
    total = lines.count() - lines.select("batch_id").distinct().count()
    assert catalog.ingest_manifest_csv(spark, odd).count() + catalog.csv_reject_report(spark, odd).count() == total


def test_quotes_inside_fields_and_long_fields(spark):
    # Made-up fields: quotes around a part only, an unclosed quote, and very long text.
    long = "x, " * 40_000
    lines = {
        '1,"Doe, Mr. Al" Jr,S': ["1", '"Doe, Mr. Al" Jr', "S"],
        'Doe "Al" Roe,,"",""""': ['Doe "Al" Roe', None, "", '"'],
        '2,"never closed, at all': ["2", '"never closed, at all'],
        f'3,"{long}""{long}",Q': ["3", f'{long}"{long}', "Q"],
        "": [None],
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for r in df.select("line", csv_lines.parse_line(F.col("line")).alias("fields")).collect():
        assert r.fields == lines[r.line]


def test_lines_are_parsed_once(spark, odd):
    stored = csv_lines.classify_lines(spark.read.parquet(f"{odd}/manifest_csv.parquet"))
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    # Once for the lines and once for the headers of their files.
    assert plan.count("regexp_extract_all") == 2


def test_numbers_are_read_whole_or_not_at_all(spark):
    # Made-up ages: what follows a number must not get lost, and a quoted empty number is empty.
    ages = {"3.5": 3.5, '""': None, "": None, "1e3": 1000.0, "3.5\u2028": "bad_value", "5\r": "bad_value", "5 ": "bad_value", "1e999": "bad_value", "NaN": "bad_value"}
    lines = ["PassengerId,Age,SibSp\n", *(f"{i},{age},1\n" for i, age in enumerate(ages))]
    types = {"PassengerId": "bigint", "Age": "double", "SibSp": "int"}
    rows = csv_lines.classify_lines(_lines(spark, {1: lines}), types=types).where("line_no > 1").orderBy("line_no").collect()
    assert [r.Age if r.status == "valid" else r.status for r in rows] == [*ages.values()]
