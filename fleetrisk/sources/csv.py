"""CSV as an exchange format: exact export, comparison after reading back, and
ingest of delivered files whose types nobody declared.

Exports keep what plain CSV settings lose: the fraction of a second, outer spaces,
backslashes, line breaks in text, and the difference between null (nothing
between the commas) and empty text (``""``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: An unquoted empty field is null and a quoted one empty text.  The reader tells them
#: apart only if null has a name of its own; no text is expected to equal this one.
READ = {**FORMAT, "nullValue": "\0null\0"}
#: Types that an undeclared column may turn out to have, in order of preference, each with a
#: pattern that all its values match.  A failed cast raises an error inside Spark, which takes
#: far longer than the pattern, so only text of the right shape is cast.
INFERRED = {
    "bigint": r"^[\x00-\x20\x7F]*[+-]?[0-9]+[\x00-\x20\x7F]*$",
    "double": r"^[\x00-\x20\x7F]*[+-]?([0-9.]+([eE][+-]?[0-9]+)?[dDfF]?|0[xX].*|[iInN][a-zA-Z]+)[\x00-\x20\x7F]*$",
    "timestamp_ntz": r"(?s)^[\x00-\x20\x7F]*[+-]?([0-9]{4,6}[\x00-\x20\x7F]*|T.*|[0-9]+[-:].*)$",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Replace the export at ``path``; every file starts with the column names.

    A file with line breaks in text can only be read by one task, so a large
    table is written as more files, not as larger ones."""
    df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=rows_per_file).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An export with its column types.  Text may hold line breaks, so a file is read by one task."""
    return spark.read.schema(schema).options(**READ, multiLine="true", enforceSchema="false").csv(path, header=True)


def _row_hashes(df: DataFrame, sign: int) -> DataFrame:
    """128 bits per row, in which nulls count by their place."""
    cells: list[Column] = [x for c in df.columns for x in (F.isnull(c), F.col(c))]
    return df.select(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit("second"), *cells).alias("b"), F.lit(sign).alias("sign"))


def compare_rows(written: DataFrame, back: DataFrame) -> tuple[int, int]:
    """Rows of ``back``, and rows of ``written`` that it lacks, copies counted each time.

    Only a hash per row is shuffled, never the rows."""
    counts = _row_hashes(written, 1).unionAll(_row_hashes(back, -1)).groupBy("a", "b").agg(
        F.sum("sign").alias("lost"), F.count(F.when(F.col("sign") < 0, 1)).alias("back")
    )
    found = counts.agg(F.sum("back"), F.sum(F.greatest("lost", F.lit(0)))).first()
    return found[0] or 0, found[1] or 0


# --- ingest of delivered files --------------------------------------------------------


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record, fields)`` of headed CSV files, one record per line.

    ``fields`` is a struct of text by the names in the header, or null for a
    record with more or fewer fields.  Every file starts with the same header."""
    lines = spark.read.text(path).filter("value <> ''")
    header = lines.first()
    if header is None:
        raise ValueError(f"no header in {path}")
    names = spark.read.options(**READ).csv(path, header=True).columns
    text = ", ".join(f"`{n}` string" for n in [*names, "__broken"])
    parsed = F.from_csv("value", text, {**READ, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken"})
    # exploding the parsed record keeps later steps from parsing it again for every field they use
    rows = lines.filter(F.col("value") != F.lit(header.value)).select(F.col("value").alias("record"), F.explode(F.array(parsed)).alias("all"))
    fields = F.struct(*[F.col("all").getField(n).alias(n) for n in names])
    return rows.select("record", F.when(F.col("all").getField("__broken").isNull(), fields).alias("fields"))


def cast_text(text: Column, kind: str) -> Column:
    """``text`` as one of :data:`INFERRED` or string; null where it does not fit."""
    return F.when(text.rlike(INFERRED[kind]), text.try_cast(kind)) if kind in INFERRED else text


def inferred_types(records: DataFrame) -> dict[str, str]:
    """The type of each column, from all records: the one of :data:`INFERRED` that
    fits the most filled values, or string if none fits half of them."""
    names = records.select("fields.*").columns
    filled = lambda c: F.count(F.col("fields").getField(c))
    fitting = lambda c, t: F.count(cast_text(F.col("fields").getField(c), t))
    counts = records.agg(*[x for c in names for x in (filled(c), *[fitting(c, t) for t in INFERRED])]).first()
    types, width = {}, len(INFERRED) + 1
    for i, c in enumerate(names):
        total, *fits = counts[i * width : (i + 1) * width]
        types[c] = list(INFERRED)[fits.index(max(fits))] if total and 2 * max(fits) >= total else "string"
    return types


def typed_records(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """``(record, broken, row)``: the typed row of each record, and why a record has none."""
    cast = F.struct(*[cast_text(F.col("fields").getField(c), t).alias(c) for c, t in types.items()])
    rows = records.select("record", "fields", F.explode(F.array(cast)).alias("row"))  # exploded: cast once, not again to find misfits
    misfits = [F.when(F.col("fields").getField(c).isNotNull() & F.col("row").getField(c).isNull(), F.lit(f"{c} is no {t}")) for c, t in types.items()]
    broken = F.when(F.col("fields").isNull(), F.lit("number of fields")).otherwise(F.coalesce(*misfits))
    return rows.select("record", broken.alias("broken"), "row")
