"""Rate acquisition: build the hourly USDT rate table from landed API payloads.

The inputs are the transactions (which currencies need rates, over which time
range), the landed responses of the pair-listing API and the landed pages of
the candle API.  Everything is a lazy plan; no payload passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.operators.dedup import all_columns_order, latest_per_key
from cambio.functions.calendar import utc_instant
from cambio.functions.text import strip_spaces
from cambio.schemas import CANDLE_COLUMNS

QUOTE = "USDT"
PEG_SYMBOL = QUOTE + QUOTE

#: Length of one candle request window.
WINDOW_DAYS = 30

LISTING_SCHEMA = "struct<symbols: array<struct<symbol: string, status: string, baseAsset: string, quoteAsset: string>>>"
PAGE_SCHEMA = "array<array<string>>"

#: A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def transaction_currencies(txns: DataFrame, legs=("destination",)) -> DataFrame:
    """Distinct non-null currencies of the given legs, exactly as stored."""
    parts = [txns.select(F.col(f"{leg}_currency").alias("currency")) for leg in legs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("currency").isNotNull()).distinct()


def time_bounds(txns: DataFrame) -> DataFrame:
    """[midnight of the first transaction day, midnight after the last day)."""
    return txns.agg(
        F.date_trunc("day", F.min("created_at")).alias("start_ts"),
        (F.date_trunc("day", F.max("created_at")) + F.expr("INTERVAL 1 DAY")).alias("end_ts"),
    )


def tradable_pairs(listings: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Trading pairs quoted in ``quote`` from the latest well-formed listing.

    Bodies that are not an object with a ``symbols`` array (error objects,
    invalid JSON) are skipped.  The latest listing is found by its landing
    time alone (a one-row aggregate, broadcast back), so only that body's
    entries are exploded.  When a base asset is listed more than once, the
    entry that comes last in the array wins.
    """
    parsed = listings.select("fetched_at", F.from_json("body", LISTING_SCHEMA).alias("doc")).filter(
        F.col("doc.symbols").isNotNull()
    )
    latest = parsed.agg(F.max("fetched_at").alias("fetched_at"))
    chosen = parsed.join(F.broadcast(latest), "fetched_at", "left_semi")
    entries = chosen.select(F.posexplode("doc.symbols").alias("pos", "s"))
    ok = entries.filter((F.col("s.status") == "TRADING") & (F.col("s.quoteAsset") == quote))
    return ok.groupBy(F.col("s.baseAsset").alias("currency")).agg(F.max_by("s.symbol", "pos").alias("symbol"))


def classify_currencies(currencies: DataFrame, pairs: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Each currency with its USDT symbol and whether it is supported.

    The quote currency itself is supported as the peg series.  The pair
    catalog has one row per listed base asset, so it is joined as a lookup.
    """
    joined = currencies.join(pairs, "currency", "left")
    symbol = F.when(F.col("currency") == quote, F.lit(PEG_SYMBOL)).otherwise(F.col("symbol"))
    return joined.select("currency", symbol.alias("symbol"), symbol.isNotNull().alias("supported"))


def bounds_values(txns: DataFrame):
    """The acquisition range as two scalars (start, end); (None, None) without transactions."""
    row = time_bounds(txns).select(F.unix_micros("start_ts"), F.unix_micros("end_ts")).first()
    return utc_instant(row[0]), utc_instant(row[1])


def backfill_windows(classified: DataFrame, start, end, quote: str = QUOTE,
                     days: int = WINDOW_DAYS, max_windows: int | None = None) -> DataFrame:
    """Request windows of at most ``days`` days, at most ``max_windows`` per symbol if given.

    Window k covers [start + k * days, min(start + (k + 1) * days, end)), in
    epoch milliseconds; only windows starting before ``end`` exist.
    """
    symbols = classified.filter(F.col("supported") & (F.col("currency") != quote)).select("symbol")
    if start is None or end is None:
        return symbols.select("symbol", F.lit(0).alias("window_no"), F.lit(0).cast("bigint").alias("start_ms"),
                              F.lit(0).cast("bigint").alias("end_ms")).limit(0)
    start_ms = F.unix_millis(F.lit(start).cast("timestamp"))
    end_ms = F.unix_millis(F.lit(end).cast("timestamp"))
    width = F.lit(days * 86_400_000)
    count = F.ceil((end_ms - start_ms) / width).cast("int")
    if max_windows is not None:
        count = F.least(count, F.lit(max_windows))
    windows = symbols.select("symbol", F.explode(F.sequence(F.lit(0), count - 1)).alias("window_no")).filter(
        F.col("window_no") >= 0
    )
    lo = start_ms + width * F.col("window_no")
    return windows.select(
        "symbol",
        F.col("window_no").cast("int").alias("window_no"),
        lo.alias("start_ms"),
        F.least(lo + width, end_ms).alias("end_ms"),
    )


def _number(text: Column, dtype: str) -> Column:
    return F.when(F.trim(text).rlike(PLAIN_NUMBER), F.trim(text).try_cast(dtype))


def decode_candles(pages: DataFrame, quote: str = QUOTE) -> DataFrame:
    """One typed row per positional 12-element candle of every array page.

    Error objects, invalid JSON and empty arrays give no rows; text that is
    not a plain decimal number becomes null.  Times are epoch milliseconds.
    """
    rows = pages.select(
        "symbol", "base_currency", "page_no", "fetched_at",
        F.explode(F.from_json("body", PAGE_SCHEMA)).alias("c"),
    )
    dec = "decimal(38,10)"

    def e(i: int) -> Column:
        return F.get(F.col("c"), i)

    def ms(i: int) -> Column:
        return F.timestamp_millis(_number(e(i), "bigint"))

    return rows.select(
        ms(0).alias("open_time"),
        _number(e(1), dec).alias("open"),
        _number(e(2), dec).alias("high"),
        _number(e(3), dec).alias("low"),
        _number(e(4), dec).alias("close"),
        _number(e(5), dec).alias("volume"),
        ms(6).alias("close_time"),
        _number(e(7), dec).alias("quote_asset_volume"),
        _number(e(8), "int").alias("number_of_trades"),
        _number(e(9), dec).alias("taker_buy_base_asset_volume"),
        _number(e(10), dec).alias("taker_buy_quote_asset_volume"),
        _number(e(11), "int").alias("ignore"),
        "symbol",
        "base_currency",
        F.lit(quote).alias("quote_currency"),
        "page_no",
        "fetched_at",
    )


def latest_candles(decoded: DataFrame) -> DataFrame:
    """One decoded row per (symbol, open_time): latest landed page, then highest
    page number; further ties (identical pages) are broken on every column."""
    order = all_columns_order(
        decoded, [F.col("fetched_at").desc(), F.col("page_no").desc()], skip=["fetched_at", "page_no"]
    )
    return latest_per_key(decoded, ["symbol", "open_time"], order)


def stitch_pages(decoded: DataFrame) -> DataFrame:
    """One candle per (symbol, open_time), without overlap between pages."""
    return latest_candles(decoded).select(*CANDLE_COLUMNS)


def peg_series(currencies: DataFrame, start, end, quote: str = QUOTE) -> DataFrame:
    """Hourly constant ``quote``/``quote`` candles over [start, end), when ``quote`` is a currency.

    The hours are generated as a distributed range, one row per hour.
    """
    spark = currencies.sparkSession
    one = F.lit(1).cast("decimal(38,10)")
    zero = F.lit(0).cast("decimal(38,10)")
    hours = 0
    if start is not None and end is not None:
        hours = max(0, int((end - start).total_seconds() // 3600))
    needed = currencies.filter(F.col("currency") == quote).select(F.lit(0).cast("bigint").alias("_k")).distinct()
    grid = spark.range(0, hours).withColumn("_k", F.lit(0).cast("bigint"))
    series = grid.join(F.broadcast(needed), "_k", "left_semi")
    first = F.lit(start).cast("timestamp") if start is not None else F.lit(None).cast("timestamp")
    open_time = F.timestamp_micros(F.unix_micros(first) + F.col("id") * F.lit(3_600_000_000))
    return series.select(
        open_time.alias("open_time"),
        one.alias("open"), one.alias("high"), one.alias("low"), one.alias("close"), zero.alias("volume"),
        F.timestamp_micros(F.unix_micros(first) + F.col("id") * F.lit(3_600_000_000) + F.lit(3_599_000_000)).alias("close_time"),
        zero.alias("quote_asset_volume"),
        F.lit(0).alias("number_of_trades"),
        zero.alias("taker_buy_base_asset_volume"),
        zero.alias("taker_buy_quote_asset_volume"),
        F.lit(0).alias("ignore"),
        F.lit(PEG_SYMBOL).alias("symbol"),
        F.lit(quote).alias("base_currency"),
        F.lit(quote).alias("quote_currency"),
    )


def build_rates(txns: DataFrame, listings: DataFrame, pages: DataFrame, quote: str = QUOTE, bounds=None,
                legs=("destination",)) -> DataFrame:
    """The rate table: stitched candles of every supported currency inside the
    transaction range, plus the peg series when the quote currency is used.

    By default only destination currencies are looked up, as the acquisition
    job always has; ``legs=("source", "destination")`` covers both legs.
    Currencies without a pair and pairs without candles give no rows.
    ``bounds`` is the (start, end) pair of ``bounds_values``, computed when
    not given.
    """
    start, end = bounds if bounds is not None else bounds_values(txns)
    currencies = transaction_currencies(txns, legs)
    pairs = tradable_pairs(listings, quote)
    # The pair catalog comes from one listing body, so it is bounded by that payload's size.
    wanted = F.broadcast(currencies.join(pairs, "currency").select("symbol", "currency"))
    # Pages of other pairs are dropped before their bodies are parsed.
    candles = stitch_pages(decode_candles(pages.join(wanted.select("symbol"), "symbol", "left_semi"), quote))
    if start is None:
        in_range = candles.limit(0)
    else:
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
        in_range = candles.filter((F.col("open_time") >= lo) & (F.col("open_time") < hi))
    coins = in_range.join(wanted, "symbol").withColumn("base_currency", F.col("currency")).withColumn(
        "quote_currency", F.lit(quote)
    )
    return coins.select(*CANDLE_COLUMNS).unionByName(peg_series(currencies, start, end, quote))


def rate_coverage(classified: DataFrame, rates: DataFrame) -> DataFrame:
    """Candles per currency and whether it loaded, failed or is unsupported."""
    counts = rates.groupBy(F.col("base_currency").alias("currency")).agg(F.count(F.lit(1)).alias("candles"))
    joined = classified.join(counts, "currency", "left")
    candles = F.coalesce(F.col("candles"), F.lit(0).cast("bigint"))
    outcome = F.when(~F.col("supported"), "unsupported").when(candles > 0, "loaded").otherwise("failed")
    return joined.select("currency", "symbol", "supported", candles.alias("candles"), outcome.alias("outcome"))


def missing_hours(rates: DataFrame, start, end) -> DataFrame:
    """(base_currency, hour_start) for every hour of [start, end) in which a
    currency of ``rates`` has no row; rows with a null or zero close count as present.

    Each currency expands into its own hour grid (a generator, not a join) and
    the hours that exist are removed with an anti join on (currency, hour).
    """
    currencies = rates.select("base_currency").distinct()
    if start is None or end is None or end <= start:
        return currencies.select("base_currency", F.lit(None).cast("timestamp").alias("hour_start")).limit(0)
    hour = F.expr("INTERVAL 1 HOUR")
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    grid = currencies.select("base_currency", F.explode(F.sequence(lo, hi - hour, hour)).alias("hour_start"))
    present = rates.select("base_currency", "hour_start").distinct()
    return grid.join(present, ["base_currency", "hour_start"], "left_anti")


def rate_reconciliation(candles: DataFrame, stitched: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Hours on which loaded candles and landed pages disagree, per symbol.

    ``not_loaded`` and ``not_landed`` hours are on one side only; in
    ``close_differs`` none of the hour's loaded candles has the landed close.
    Symbols are compared without spaces around them; the peg is never landed and
    is left out, as are landed candles without a time.
    """
    symbol = strip_spaces("symbol")
    loaded = candles.filter((strip_spaces("quote_currency") == quote) & (symbol != PEG_SYMBOL))
    # Repeated candles are counted before the join, and only different closes meet the landed one.
    loaded = loaded.groupBy(symbol.alias("symbol"), "open_time", "close").agg(F.count(F.lit(1)).alias("n"))
    landed = stitched.filter("open_time is not null").select("symbol", "open_time", F.col("close").alias("landed_close"), F.lit(True).alias("landed"))
    same = F.col("n").isNotNull() & F.col("landed") & F.col("close").eqNullSafe(F.col("landed_close"))
    hours = loaded.join(landed, ["symbol", "open_time"], "full").groupBy("symbol", "open_time").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("loaded_rows"),
        F.max("landed").alias("landed"),
        F.max("landed_close").alias("landed_close"),
        F.max(F.coalesce(same, F.lit(False))).alias("same"),
    )
    outcome = F.when(F.col("loaded_rows") == 0, "not_loaded").when(F.col("landed").isNull(), "not_landed").otherwise("close_differs")
    return hours.filter(~F.col("same")).select("symbol", "open_time", outcome.alias("outcome"), "landed_close", "loaded_rows")
