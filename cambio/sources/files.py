"""File sources and sinks: JSON Lines candle folders and CSV rate exports."""

from __future__ import annotations

import uuid
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from cambio.schemas import RATE_CANDLES

#: Text layout of instants in CSV files.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: How records are told apart: quotes are doubled within quotes, and a quoted text may have line breaks.
CSV_LAYOUT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_ROWS_PER_FILE = 1_000_000


def _with_epoch_ms(df: DataFrame) -> DataFrame:
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    return df.select(*[F.unix_millis(c).alias(c) if c in times else F.col(c) for c in df.columns])


def _epoch_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f.name, LongType(), True) if isinstance(f.dataType, TimestampType) else f for f in schema.fields]
    )


def write_candles_jsonl(candles: DataFrame, folder: str, by: str = "base_currency") -> None:
    """Write candles as JSON Lines, one sub-folder per value of ``by``.

    Times are written as epoch milliseconds.  The folder value is a copy of
    ``by``, so the records keep the exact original text; only the currencies
    present in ``candles`` are replaced on rewrite.
    """
    out = _with_epoch_ms(candles).withColumn("currency", F.col(by))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("currency")
        .json(folder)
    )


def read_candles_jsonl(spark: SparkSession, folder: str, schema: StructType = RATE_CANDLES, glob: str = "*.json") -> DataFrame:
    """Scan every JSON Lines file under ``folder`` (all currency sub-folders)
    with the declared schema; epoch milliseconds become timestamps."""
    raw = (
        spark.read.schema(_epoch_schema(schema))
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .json(folder)
    )
    times = {f.name for f in schema.fields if isinstance(f.dataType, TimestampType)}
    return raw.select(*[F.timestamp_millis(f.name).alias(f.name) if f.name in times else F.col(f.name) for f in schema.fields])


def write_csv(df: DataFrame, folder: str) -> bool:
    """Replace the CSV data set at ``folder`` (with a header).

    Quotes are doubled, null is an empty field and empty text a pair of quotes,
    decimals are written out and times have microseconds, so ``read_csv`` gets
    every value back.  A record with a line break spans lines, for which each
    file is read by one task: files end after ``CSV_ROWS_PER_FILE`` rows.
    Nothing is written when ``df`` has no rows; returns whether it wrote.
    """
    if df.isEmpty():
        return False
    plain = [_plain(f).alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name) for f in df.schema.fields]
    (
        df.select(*plain)
        .write.mode("overwrite")
        .options(**CSV_LAYOUT, timestampFormat=CSV_TIME_FORMAT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        .csv(folder)
    )
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed CSV scan of a file or folder, in which no value is lost or bent to its type.

    A header that differs from ``schema`` fails at once and names the columns.  A
    value that does not fit its column's type fails the scan, with the column and
    the value: also a decimal with too many places, which a cast would round.
    """
    header = spark.read.options(**CSV_LAYOUT).csv(path).columns
    if header != schema.fieldNames():
        wrong = [f"{want or 'no column'} expected, {have or 'no column'} found" for want, have in zip_longest(schema.fieldNames(), header) if want != have]
        raise ValueError(f"the header of {path} does not conform to the declared columns: {'; '.join(wrong)}")
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    # Null is an empty field; no text can be taken for it, since this one is made up for each scan.
    no_value = uuid.uuid4().hex
    rows = spark.read.schema(text).options(**CSV_LAYOUT, enforceSchema=False, mode="FAILFAST", nullValue=no_value).csv(path)
    return rows.select(*[_typed(f).alias(f.name) for f in schema.fields])


def _plain(field: StructField) -> Column:
    """A decimal column written out in digits, never with an exponent."""
    return F.replace(F.format_number(field.name, field.dataType.scale), F.lit(","), F.lit(""))


def _typed(field: StructField) -> Column:
    """The text of a CSV column as its declared type."""
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DecimalType):
        form = rf"-?\d{{1,{kind.precision - kind.scale}}}(\.\d{{1,{kind.scale}}})?" if kind.scale else rf"-?\d{{1,{kind.precision}}}"
    elif isinstance(kind, TimestampType):
        form = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    else:
        form = r"\S+"
    value = F.when(text.rlike(f"^(?:{form})$"), text.try_cast(kind))
    message = F.concat(F.lit(f"column {field.name} is declared as {kind.simpleString()}, which this value is not: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message).cast(kind))


def read_csv_inferred(spark: SparkSession, path: str, time_column: str | None = None) -> DataFrame:
    """CSV scan with inferred types, parsing ``time_column`` as a timestamp."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    if time_column:
        df = df.withColumn(time_column, F.to_timestamp(time_column))
    return df
