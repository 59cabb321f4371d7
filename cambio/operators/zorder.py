"""Z-order clustering: lay rows out so that nearby values of several columns
share files, which lets min/max statistics skip files for filters on any of them.

Each column is mapped to a bucket number by its approximate quantiles (so
skewed columns still spread evenly), the bucket numbers' bits are interleaved
into one key, and rows are dealt to files by ranges of that key and sorted by
it.  The ranges come from the same sample as the quantiles, so the rows
themselves are computed and read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cambio.operators.sampling import bounded_sample

BITS = 8
#: Rows, chosen by hash, from which the boundaries are taken, at most.
SAMPLE = 20_000
#: A task sorts the rows of its file in memory.
ROWS_PER_FILE = 500_000


def _orderable(df: DataFrame, col: str) -> Column:
    """A key with the same order as ``col`` that can be compared with sampled values."""
    return F.unix_micros(col) if isinstance(df.schema[col].dataType, TimestampType) else F.col(col)


def _bounds(values: list, parts: int) -> list:
    """Up to ``parts - 1`` distinct values that cut the sorted ``values`` into equal parts."""
    return list(dict.fromkeys(values[i * len(values) // parts] for i in range(1, parts))) if values else []


def _with_bucket(df: DataFrame, name: str, key: str, bounds: list) -> DataFrame:
    """``df`` with column ``name``: how many of the sorted ``bounds`` are at or below column ``key``.

    A binary search in a row of small steps: each row costs log2(len(bounds)),
    and the code that Spark generates stays short enough to be compiled.
    """
    df = df.withColumn(name, F.lit(0))
    table = F.array(*bounds)
    for i in reversed(range(len(bounds).bit_length())):
        ahead = F.get(table, F.col(name) + F.lit(2**i - 1))
        df = df.withColumn(name, F.col(name) + F.when(ahead <= F.col(key), 2**i).otherwise(0))
    return df


def _interleave(a: Column, b: Column, bits: int = BITS) -> Column:
    """Bits of ``a`` and ``b`` interleaved (a takes the odd positions)."""
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1).cast("bigint"))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i).cast("bigint"))
    return z


def zorder(
    df: DataFrame, columns: Sequence[str], files: int | None = None, bits: int = BITS, sample_from: DataFrame | None = None
) -> DataFrame:
    """Rows of ``df`` (unchanged) partitioned into ``files`` ranges of the
    Z-order key of two ``columns`` and sorted within each; by default a file
    has about ``ROWS_PER_FILE`` rows.

    Values are compared whole, so long ids with a common beginning are told
    apart.  The boundaries (at most ``2**bits - 1`` per column) are the quantiles
    of up to ``SAMPLE`` rows, the only ones fetched to the driver.  These are taken
    from ``sample_from``, a frame with about the same values that is cheaper to
    read than ``df``, if given.
    """
    if len(columns) != 2:
        raise ValueError("zorder interleaves exactly two columns")
    source = df if sample_from is None else sample_from
    files = files or max(1, -(-source.count() // ROWS_PER_FILE))
    keys = source.select(_orderable(source, columns[0]).alias("_k0"), _orderable(source, columns[1]).alias("_k1"))
    sample = bounded_sample(keys, SAMPLE, ["_k0", "_k1"]).toArrow()
    bounds = {k: _bounds(sorted(v for v in sample[k].to_pylist() if v is not None), 2**bits) for k in ("_k0", "_k1")}
    # Within a cell rows are ranged by their values, so a crowded cell is split over files.
    order = ["_z", "_k1", "_k0"]

    def ranked(rows: DataFrame) -> DataFrame:
        for k, values in bounds.items():
            rows = _with_bucket(rows, f"{k}_bucket", k, [F.lit(v) for v in values])
        return rows.withColumn("_z", _interleave(F.col("_k0_bucket"), F.col("_k1_bucket"), bits)).withColumn("_at", F.struct(*order))

    placed = ranked(df.sparkSession.createDataFrame(sample)).select("_at")
    starts = _bounds([r._at for r in placed.orderBy("_at").collect()], files)
    at = placed.schema["_at"].dataType
    starts = [F.struct(*[F.lit(r[c]).cast(at[c].dataType).alias(c) for c in order]) for r in starts]
    out = ranked(df.withColumn("_k0", _orderable(df, columns[0])).withColumn("_k1", _orderable(df, columns[1])))
    out = _with_bucket(out, "_file", "_at", starts).repartitionById(files, "_file")
    return out.sortWithinPartitions(*order).select(*df.columns)
