"""Customer CSV files uploaded as text: validate headers and parse rows.

Each upload is one row holding the whole file. Files may carry a byte-order
mark, CRLF line ends, reordered or extra columns, or lack required columns.
Validation looks only at the header; parsing explodes the data lines and
takes every value by header name, so column order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import PLAIN_NUMBER, canonical_text, churn_label, parse_charges, trimmed_text
from churnlens.schema import CUSTOMER_COLUMNS, DOMAINS

REQUIRED_COLUMNS = list(CUSTOMER_COLUMNS)
BOM = "\ufeff"
# Split on commas that are outside double quotes.
CSV_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
PLAIN_INT = r"^-?[0-9]+$"

UPLOAD_ROW_COLUMNS = ["upload_id", "line_no"] + CUSTOMER_COLUMNS + ["label"]


def _files(uploads: DataFrame) -> DataFrame:
    """``upload_id``, ``file_name``, the ``lines`` of each file and the column names of its ``header``.

    ``inline`` splits every file once, where a plain column would be split anew wherever it is used.
    """
    content = F.col("content")
    text = F.when(content.startswith(BOM), content.substr(F.lit(2), F.length(content))).otherwise(content)
    lines = F.split(text, "\r?\n")
    return uploads.select("upload_id", "file_name", F.inline(F.array(F.struct(
        lines.alias("lines"), F.split(F.element_at(lines, 1), ",").alias("header")))))


def _data_lines() -> Column:
    return F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))


def validate_uploads(uploads: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """upload_id, file_name, accepted, missing_columns (required order), n_rows."""
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains("header", c))
    n_rows = F.size(F.filter(_data_lines(), lambda ln: ln != F.lit(""))).cast("long")
    return _files(uploads).select("upload_id", "file_name", (F.size(missing) == 0).alias("accepted"),
                                  missing.alias("missing_columns"), n_rows.alias("n_rows"))


def _texts(line: Column, header: Column) -> Column:
    """The trimmed texts of a data line in the order of CUSTOMER_COLUMNS, null if the file lacks the column."""
    # Looking for quotes ahead of every comma takes long, and few lines have any.
    values = F.when(line.contains('"'), F.split(line, CSV_SPLIT)).otherwise(F.split(line, ","))
    places = F.array(*[F.array_position(header, F.lit(c)).cast("int") for c in CUSTOMER_COLUMNS])
    # As an argument of the outer function, the values of a line are split once for all columns.
    return F.element_at(F.transform(F.array(values), lambda v: F.transform(places, lambda at: F.when(
        at > 0, trimmed_text(F.regexp_replace(F.try_element_at(v, at), '"', ""))))), 1)


def parse_uploaded_rows(uploads: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One cleaned account row per non-empty data line of each accepted upload.

    Cleaning matches the snapshot cleaning: trimmed text mapped onto domain
    spellings, service placeholders to 'No', TotalCharges a double (0 unless a
    plain number); SeniorCitizen and tenure integers, MonthlyCharges a double
    (null when unparsable). Empty cells are null.
    """
    accepted = _files(uploads).filter(
        F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains("header", c)))
    lines = accepted.select("upload_id", "header", F.posexplode(_data_lines()).alias("at", "line")).filter(F.col("line") != "")
    rows = lines.select("upload_id", (F.col("at") + 1).cast("int").alias("line_no"),
                        F.explode(F.array(_texts(F.col("line"), F.col("header")))).alias("texts"))
    cols = {}
    for i, name in enumerate(CUSTOMER_COLUMNS):
        t = F.col("texts")[i]
        v = F.when(t != "", t)
        if name in DOMAINS:
            cols[name] = canonical_text(v, DOMAINS[name])
        elif name in ("SeniorCitizen", "tenure"):
            cols[name] = F.when(v.rlike(PLAIN_INT), v.try_cast("int"))
        elif name == "MonthlyCharges":
            cols[name] = F.when(v.rlike(PLAIN_NUMBER), v.cast("double"))
        elif name == "TotalCharges":
            cols[name] = parse_charges(v)
        else:
            cols[name] = v
    out = rows.select("upload_id", "line_no", *[cols[c].alias(c) for c in CUSTOMER_COLUMNS])
    return out.withColumn("label", churn_label("Churn"))
