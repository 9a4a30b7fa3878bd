"""CSV files with a header row: reading and writing whole tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = False, null_value: str | None = None) -> DataFrame:
    """Read CSV with a header; quoted fields may hold commas and doubled quotes.

    Give ``schema`` in production: inference costs an extra pass over the data.
    Empty fields come back as null, quoted empty fields as empty strings.
    ``multi_line`` allows line breaks inside quoted fields (each file is then
    read by one task).  ``null_value`` names the text that stands for null;
    without it an empty field, quoted or not, is read as null.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multi_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              null_value: str | None = None) -> None:
    """Write CSV with a header, in parallel unless ``single_file`` is asked for.

    ``single_file`` adds one shuffle into one task: use it only for small outputs.
    An existing path is refused.  Spaces are kept.  ``null_value`` writes nulls as that text, so that empty
    strings and nulls stay apart when the file is read back.
    """
    out = df.repartition(1) if single_file else df
    writer = (out.write.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def read_named_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """CSV with a header, its columns found by name and cast to ``types``; others stay text.

    Empty fields, quoted or not, are null.  A value that doesn't fit its type is an error.
    """
    text = spark.read.option("header", True).option("escape", '"').csv(path)
    return text.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in text.columns])
