"""Headed CSV files: reading with inference, quoting, single-file writes and existing paths."""

import os

import pytest
from pyspark.errors import AnalysisException

from keelson.sources.csv_files import read_csv, write_csv


def test_inferred_read_handles_quotes(spark, tmp_path):
    path = tmp_path / "in.csv"
    # A made-up unlabelled export with a quoted comma and doubled quotes.
    path.write_text('PassengerId,Name,Age,Fare\r\n'
                    '892,"Doe, Mr. Al",34.5,7.8292\r\n'
                    '893,"Roe, Mrs. ""Bea""",,\r\n')
    df = read_csv(spark, str(path))
    assert df.dtypes == [("PassengerId", "int"), ("Name", "string"), ("Age", "double"), ("Fare", "double")]
    assert [tuple(r) for r in df.orderBy("PassengerId").collect()] == [
        (892, "Doe, Mr. Al", 34.5, 7.8292), (893, 'Roe, Mrs. "Bea"', None, None)]


def test_single_file_write_and_existing_path(spark, tmp_path):
    df = spark.createDataFrame([(i, f" v{i} ") for i in range(50)], "id int, v string").repartition(5)
    out = str(tmp_path / "out")
    write_csv(df, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, out, "id int, v string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(AnalysisException):
        write_csv(df, out)
