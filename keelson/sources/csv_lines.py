"""Raw CSV exports stored one text line per row: parse, validate and quarantine.

Each export file (``batch``) is a header line naming its columns in the file's
own order, then data lines.  Fields split at commas outside double quotes;
fields enclosed in quotes lose them and doubled quotes become one; the line
terminator is removed and nothing is trimmed; an empty field is null, and so is
a quoted empty number.

All parsing is Spark SQL (regular expressions and higher-order array functions),
so it runs in the executors' generated code.  The header of each batch is
attached to its lines by a join on the batch id; a file holds a bounded number
of lines, so no batch is large.  Every line after the header gets a status:
``valid`` or the first rejection reason among ``blank``, ``header``,
``field_count`` and ``bad_value``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target columns and types of the typed table, in output order.
MANIFEST_TYPES: dict[str, str] = {
    "PassengerId": "bigint", "Survived": "int", "Pclass": "int", "Name": "string",
    "Sex": "string", "Age": "double", "SibSp": "int", "Parch": "int", "Ticket": "string",
    "Fare": "double", "Cabin": "string", "Embarked": "string",
}

_TERMINATOR = r"(\r\n|\n)\z"
# One field after a leading comma: text without commas, and quoted parts, which may hold commas.  An unclosed
# quote runs to the end of the line.  The quantifiers never give text back, so long fields need no deep stack.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# A field that is enclosed in quotes as a whole.
_ENCLOSED = r'\A"(?:[^"]++|"")*+"\z'
# Whole numbers and decimals; ``$`` would also allow a line break or separator at the end.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

VALID = "valid"
REASONS = ("blank", "header", "field_count", "bad_value")


def strip_terminator(line: Column) -> Column:
    """The line without one trailing ``\\r\\n`` or ``\\n``."""
    return F.regexp_replace(line, _TERMINATOR, "")


def split_fields(body: Column) -> Column:
    """``array<string>`` of the raw fields of a line body, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_FIELD), 1)


def unquote_fields(fields: Column) -> Column:
    """Remove the quotes of fields enclosed as a whole, undouble inner ones, and turn empty fields into null."""
    def one(f: Column) -> Column:
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return (F.when(f.rlike(_ENCLOSED), inner)
                .when(f == F.lit(""), F.lit(None).cast("string"))
                .otherwise(f))
    return F.transform(fields, one)


def parse_line(body: Column) -> Column:
    """Field values of a line body (see :func:`split_fields`, :func:`unquote_fields`)."""
    return unquote_fields(split_fields(body))


def _parses(value: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        return value.isNull() | (value.rlike(_INTEGER) & value.try_cast(dtype).isNotNull())
    if dtype == "double":
        return value.isNull() | (value.rlike(_DECIMAL) & (F.abs(value.try_cast(dtype)) < float("inf")))
    return F.lit(True)


def classify_lines(
    lines: DataFrame,
    batch_col: str = "batch_id",
    line_no_col: str = "line_no",
    line_col: str = "line",
    types: Mapping[str, str] = MANIFEST_TYPES,
) -> DataFrame:
    """Every line with its batch header, status and typed values.

    Columns: the typed ``types`` columns, ``batch_col``, ``line_no_col``, ``raw``
    (the line without terminator), ``status`` (``file_header`` for line 1),
    ``header``, ``has_label`` and ``crlf`` of the batch.
    """
    line = F.col(line_col)
    headers = (lines.where(F.col(line_no_col) == 1)
               .select(F.col(batch_col).alias("__batch"),
                       strip_terminator(line).alias("header"),
                       line.endswith("\r\n").alias("crlf")))
    headers = headers.withColumn("__names", parse_line(F.col("header")))
    body = lines.select(batch_col, line_no_col, strip_terminator(line).alias("raw"))
    joined = body.join(headers, body[batch_col] == headers["__batch"], "left").drop("__batch")
    joined = joined.withColumn("__fields", parse_line(F.col("raw")))

    def value(name: str, dtype: str) -> Column:
        pos = F.array_position(F.col("__names"), F.lit(name))
        text = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos.cast("int")))
        return text if dtype == "string" else F.nullif(text, F.lit(""))

    raw_values = {c: value(c, t) for c, t in types.items()}
    parses = None
    for c, t in types.items():
        ok = _parses(raw_values[c], t)
        parses = ok if parses is None else (parses & ok)
    count_mismatch = F.coalesce(F.size("__fields") != F.size("__names"), F.lit(True))
    status = (F.when(F.col(line_no_col) == 1, F.lit("file_header"))
              .when(F.col("raw") == F.lit(""), F.lit("blank"))
              .when(F.col("raw") == F.col("header"), F.lit("header"))
              .when(count_mismatch, F.lit("field_count"))
              .when(~parses, F.lit("bad_value"))
              .otherwise(F.lit(VALID)))
    typed = {c: (raw_values[c] if t == "string" else raw_values[c].try_cast(t)).alias(c) for c, t in types.items()}
    return joined.select(
        *typed.values(), batch_col, line_no_col, "raw", status.alias("status"), "header",
        F.coalesce(F.array_contains(F.col("__names"), F.lit("Survived")), F.lit(False)).alias("has_label"),
        "crlf",
    )


def store_lines(classified: DataFrame, path: str) -> DataFrame:
    """Write classified lines to the new folder ``path``, one part per status, and return the stored table.

    Every line is parsed once, here.  Only rejected lines keep their raw text.
    """
    kept = classified.drop("header", "has_label", "crlf").withColumn("raw", F.when(F.col("status").isin(*REASONS), F.col("raw")))
    kept.write.partitionBy("status").parquet(path)
    return classified.sparkSession.read.schema(kept.schema).parquet(path)


def valid_rows(classified: DataFrame, types: Mapping[str, str] = MANIFEST_TYPES,
               batch_col: str = "batch_id", line_no_col: str = "line_no") -> DataFrame:
    """Typed rows of the valid data lines, with their batch and line number."""
    return classified.where(F.col("status") == VALID).select(*types, batch_col, line_no_col)


def rejected_rows(classified: DataFrame, batch_col: str = "batch_id", line_no_col: str = "line_no") -> DataFrame:
    """Data lines that are not valid: ``batch, line_no, reason, raw``."""
    return (classified.where(F.col("status").isin(*REASONS))
            .select(batch_col, line_no_col, F.col("status").alias("reason"), "raw"))


def batch_report(classified: DataFrame, batch_col: str = "batch_id", line_no_col: str = "line_no") -> DataFrame:
    """Per batch: header, label presence, line ending and line counts (one aggregation)."""
    first = F.col(line_no_col) == 1
    return classified.groupBy(batch_col).agg(
        F.max(F.when(first, F.col("header"))).alias("header"),
        F.max(F.when(first, F.col("has_label"))).alias("has_label"),
        F.max(F.when(first, F.col("crlf"))).alias("crlf"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == VALID).alias("n_valid"),
        F.count_if(F.col("status").isin(*REASONS)).alias("n_rejected"),
    )
