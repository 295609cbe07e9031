"""Exchange-rate operators: cross rates, inversion and rate movements.

A quote row means "1 from_currency buys rate to_currency".  Cross rates are
triangulated through one base feed (GBP by default): for a currency X and a
target T on day d, ``rate(X -> T) = rate(base -> T) / rate(base -> X)``.  Only
quotes of the chosen base take part, so a second feed on another base is never
mixed in.  The quote file is a daily file, so every table here is bounded by
days x currencies and does not grow with the transaction volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.money import exact_ratio, rounded_ratio


def base_quotes(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Dated quotes of one base currency, compared exactly (case matters)."""
    return clean_rates.filter((F.col("from_currency") == F.lit(base))
                              & F.col("effective_date").isNotNull())


def quote_pairs(clean_rates: DataFrame, target: str, base: str = "GBP") -> DataFrame:
    """Per day and quoted currency X: the base->target and base->X quotes.

    Days without a base->target quote give no rows.  Columns: effective_date,
    from_currency (X), to_currency (the target), target_quote, source_quote.
    """
    quotes = base_quotes(clean_rates, base)
    target_quotes = quotes.filter(F.col("to_currency") == F.lit(target)).select(
        "effective_date", F.col("rate").alias("target_quote"))
    return quotes.join(target_quotes, "effective_date", "inner").select(
        "effective_date",
        F.col("to_currency").alias("from_currency"),
        F.lit(target).alias("to_currency"),
        "target_quote",
        F.col("rate").alias("source_quote"),
    )


def cross_rates(clean_rates: DataFrame, target: str = "EUR", base: str = "GBP",
                scale: int | None = 3) -> DataFrame:
    """Daily rate from every base-quoted currency into ``target``.

    With ``scale`` the exact quotient is rounded half away from zero to that
    many places (3 by default: note that this loses precision on weak
    currencies, e.g. JPY to EUR 0.008401 becomes 0.008).  With ``scale=None``
    the rate is the unrounded quotient as a double.  NULL when either quote is
    NULL or the divisor is 0.
    """
    pairs = quote_pairs(clean_rates, target, base)
    if scale is None:
        rate = F.try_divide(F.col("target_quote"), F.col("source_quote"))
    else:
        rate = rounded_ratio(F.col("target_quote"), F.col("source_quote"), scale)
    return pairs.select("effective_date", "from_currency", "to_currency",
                        rate.alias("rate"))


def conversion_rates(clean_rates: DataFrame, target: str = "EUR", base: str = "GBP",
                     scale: int | None = 3) -> DataFrame:
    """Cross rates with the decimal multiplier used to convert amounts.

    ``rate`` is the reported double; ``multiplier`` is the same rate as an exact
    decimal: the rounded rate, or the exact quotient when ``scale`` is None.
    """
    pairs = quote_pairs(clean_rates, target, base)
    if scale is None:
        rate = F.try_divide(F.col("target_quote"), F.col("source_quote"))
        multiplier = exact_ratio(F.col("target_quote"), F.col("source_quote"))
    else:
        rate = rounded_ratio(F.col("target_quote"), F.col("source_quote"), scale)
        multiplier = F.round(exact_ratio(F.col("target_quote"), F.col("source_quote")),
                             scale)
    return pairs.select("effective_date", "from_currency", "to_currency",
                        rate.alias("rate"), multiplier.alias("multiplier"))


def cross_rate_matrix(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Unrounded daily rate between every ordered pair of base-quoted currencies.

    A day with k quotes gives k * k rows.  The pairing is an equi-join on the
    day; k is bounded by the number of currencies quoted against the base.
    """
    quotes = base_quotes(clean_rates, base).select(
        "effective_date", "to_currency", "rate")
    src = quotes.select("effective_date", F.col("to_currency").alias("from_currency"),
                        F.col("rate").alias("source_quote"))
    dst = quotes.select("effective_date", "to_currency",
                        F.col("rate").alias("target_quote"))
    return src.join(dst, "effective_date", "inner").select(
        "effective_date", "from_currency", "to_currency",
        F.try_divide(F.col("target_quote"), F.col("source_quote")).alias("rate"))


def invert_rates(clean_rates: DataFrame) -> DataFrame:
    """Swap each quote's currencies and take the reciprocal; NULL for 0 or NULL."""
    return clean_rates.select(
        "exchange_rate_id",
        "effective_date",
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        F.try_divide(F.lit(1.0), F.col("rate")).alias("rate"),
    )


def percent_change(current: str = "rate", following: str = "next_rate"):
    """``(following - current) / current * 100``; NULL on a 0 or NULL rate."""
    return F.try_divide(F.col(following) - F.col(current), F.col(current)) * F.lit(100.0)


def next_quote_change(quotes: DataFrame) -> DataFrame:
    """Each quote with its currency's next available quote and the percent change.

    Gaps are skipped, not filled: "next" is the next row by date of the same
    (from_currency, to_currency).  Adds next_date, next_rate and
    rate_change_percentage; the last row of each currency gets NULLs.  The window
    is partitioned by currency pair, so each partition holds one row per quoted
    day of that pair.
    """
    w = Window.partitionBy("from_currency", "to_currency").orderBy("effective_date")
    with_next = quotes.withColumns({
        "next_date": F.lead("effective_date").over(w),
        "next_rate": F.lead("rate").over(w),
    })
    return with_next.withColumn("rate_change_percentage", percent_change())


def daily_rate_change(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Percent change of every base quote to its next available quote."""
    return next_quote_change(base_quotes(clean_rates, base))


def date_window(df: DataFrame, start: dt.date, days: int = 15,
                column: str = "effective_date") -> DataFrame:
    """Rows dated from ``start`` to ``start + days``, both inclusive."""
    end = start + dt.timedelta(days=days)
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def rate_window_quotes(clean_rates: DataFrame, start: dt.date, days: int = 15,
                       base: str = "GBP") -> DataFrame:
    """The base quotes in force on the ``days + 1`` dates from ``start``, in date order."""
    quotes = date_window(base_quotes(clean_rates, base), start, days)
    return quotes.orderBy("effective_date", "to_currency")


def rate_evolution(clean_rates: DataFrame, start: dt.date, days: int = 15,
                   base: str = "GBP") -> DataFrame:
    """Step-by-step percent change of each base rate over ``days + 1`` dates.

    The window filter is applied before looking ahead, so each currency's last
    row in the window is NULL even when a later quote exists.  Rows come in
    ascending date (then currency) order.
    """
    quotes = date_window(base_quotes(clean_rates, base), start, days)
    moved = next_quote_change(quotes)
    return moved.select("from_currency", "to_currency", "effective_date",
                        "rate_change_percentage").orderBy("effective_date",
                                                          "to_currency")


def rate_evolution_from(clean_rates: DataFrame, starts: Iterable[dt.date], days: int = 15,
                        base: str = "GBP") -> DataFrame:
    """``rate_evolution`` for each start date, with ``start_date``; repeated dates count once.

    A quote goes into the span of each start date it lies in, so one pass serves all.
    """
    starts = F.array(*[F.lit(day) for day in sorted(set(starts))]).cast("array<date>")
    quotes = base_quotes(clean_rates, base).withColumn("start_date", F.explode(F.filter(
        starts, lambda day: F.col("effective_date").between(day, F.date_add(day, days)))))
    following = F.lead("rate").over(Window.partitionBy(
        "start_date", "to_currency").orderBy("effective_date"))
    return quotes.withColumn("next_rate", following).select(
        "start_date", "from_currency", "to_currency", "effective_date",
        percent_change().alias("rate_change_percentage"))


def feed_reconciliation(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Quotes of other base currencies against what the ``base`` quotes of the day imply.

    For 1 B = ``rate`` X, ``implied_rate`` is base->X divided by base->B.
    """
    def quoted(currency: str, name: str) -> DataFrame:
        return base_quotes(clean_rates, base).select(
            "effective_date", F.col("to_currency").alias(currency), F.col("rate").alias(name))

    others = clean_rates.filter((F.col("from_currency") != F.lit(base))
                                & F.col("effective_date").isNotNull())
    both = others.join(quoted("to_currency", "__to"), ["effective_date", "to_currency"],
                       "left").join(quoted("from_currency", "__from"),
                                    ["effective_date", "from_currency"], "left")
    compared = both.withColumn("implied_rate", F.try_divide("__to", "__from"))
    return compared.select(
        "exchange_rate_id", "from_currency", "to_currency", "effective_date", "rate",
        "implied_rate", F.round(percent_change("implied_rate", "rate"), 6).alias(
            "deviation_percentage"))


def rate_jump_alerts(changes: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Quotes whose move to the next quote is at least ``threshold`` percent."""
    return changes.filter(
        F.abs(F.col("rate_change_percentage")) >= F.lit(threshold)).select(
        "to_currency", "effective_date", "next_date", "rate", "next_rate",
        "rate_change_percentage")


def rate_gaps(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Calendar days on which a base-quoted currency has no usable quote.

    The span runs from the earliest to the latest dated base quote.  Missing
    days are found between consecutive usable quote days of each currency (a
    window over that currency's days) and expanded with ``sequence``, so the
    work is proportional to the quotes plus the gaps, with no calendar-by-
    currency product.
    """
    quotes = clean_rates.filter(F.col("from_currency") == F.lit(base))
    span = quotes.agg(F.min("effective_date").alias("lo"),
                      F.max("effective_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return quotes.select("to_currency", F.col("effective_date").alias("missing_date")
                             ).limit(0)
    lo, hi = span["lo"], span["hi"]
    usable = quotes.filter(F.col("effective_date").isNotNull()
                           & (F.col("rate") > 0)).select(
        "to_currency", F.col("effective_date").alias("day"))
    currencies = quotes.select("to_currency").distinct()
    fences = currencies.select(
        "to_currency",
        F.explode(F.array(F.lit(lo - dt.timedelta(days=1)),
                          F.lit(hi + dt.timedelta(days=1)))).alias("day"))
    days = usable.unionByName(fences).distinct()
    w = Window.partitionBy("to_currency").orderBy("day")
    steps = days.withColumn("next_day", F.lead("day").over(w)).filter(
        F.datediff("next_day", "day") > 1)
    return steps.select(
        "to_currency",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
                  ).alias("missing_date"))


def sample_stddev(values):
    """Sample standard deviation of a sorted array of doubles; NULL below two values.

    The sums are folded in array order, so the result is the same however the
    rows were partitioned.  Used on arrays bounded by the calendar (the quotes
    of one month).
    """
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    squares = F.aggregate(values, F.lit(0.0),
                          lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(squares / (n - 1)))


def rate_monthly_stats(clean_rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Monthly count, mean, range and day-to-day volatility of each base rate.

    A month holds at most 31 quotes per currency, so its moves are gathered into
    one sorted array per (currency, month) and their deviation folded in order.
    """
    quotes = base_quotes(clean_rates, base)
    month = F.date_format("effective_date", "yyyy-MM")
    level = quotes.filter(F.col("rate").isNotNull()).groupBy(
        "to_currency", month.alias("month")).agg(
        F.count(F.lit(1)).alias("quote_days"),
        # Exact decimal sum, so the mean does not depend on the order rows meet in.
        (F.sum(F.col("rate").try_cast("decimal(38,12)")).cast("double")
         / F.count("rate")).alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    moves = next_quote_change(quotes).groupBy(
        "to_currency", month.alias("month")).agg(
        F.array_sort(F.collect_list("rate_change_percentage")).alias("moves"))
    moves = moves.select("to_currency", "month",
                         sample_stddev(F.col("moves")).alias("change_stddev"))
    return level.join(moves, ["to_currency", "month"], "left").select(
        "to_currency", "month", "quote_days", "avg_rate", "min_rate", "max_rate",
        "change_stddev")


def carried_forward_rates(cross: DataFrame) -> DataFrame:
    """Cross rates for every calendar day, carrying the latest earlier rate forward.

    ``cross`` has one row per (effective_date, from_currency) with a ``rate``
    (and optionally ``multiplier``).  Each currency's usable rows (non-NULL
    rate) are spread over the days up to its next usable row with
    ``sequence``, so the result has one row per currency and day from its first
    quote to the last quoted day of any currency, plus ``quote_date``, the day the rate was quoted.  The
    work is bounded by days x currencies; no calendar product is built.
    """
    usable = cross.filter(F.col("rate").isNotNull())
    w = Window.partitionBy("from_currency").orderBy("effective_date")
    spans = usable.withColumn("__next", F.lead("effective_date").over(w))
    end = usable.agg(F.max("effective_date")).first()[0]
    last_day = F.coalesce(F.date_sub("__next", 1), F.lit(end).cast("date"))
    days = spans.withColumn("__day", F.explode(F.sequence("effective_date", last_day)))
    extra = [c for c in cross.columns
             if c not in ("effective_date", "from_currency", "to_currency", "rate")]
    return days.select(F.col("__day").alias("effective_date"), "from_currency",
                       "to_currency", "rate", *extra,
                       F.col("effective_date").alias("quote_date"))


def best_paths(clean_rates: DataFrame, target: str = "EUR") -> DataFrame:
    """Per day, the rate into ``target`` over the shortest chain of quotes, of all bases.

    A quote converts both ways.  Of chains with equally few ``steps`` the one with the
    highest rate counts; ``path`` names its currencies.  Each round goes one step further
    from the currencies last reached, so a day costs at most its quotes times its steps.
    """
    quotes = clean_rates.filter("effective_date IS NOT NULL AND rate > 0").select(
        "effective_date", F.col("from_currency").alias("start"), F.col("to_currency").alias("end"),
        F.col("rate").alias("hop"))
    hops = quotes.unionByName(quotes.select(
        "effective_date", F.col("end").alias("start"), F.col("start").alias("end"),
        (1 / F.col("hop")).alias("hop"))).checkpoint()
    reached = latest = hops.filter(F.col("start") == target).select(
        "effective_date", F.col("start").alias("from_currency"), F.lit(0).alias("steps"),
        F.lit(1.0).alias("rate"), F.lit(target).alias("path")).distinct().checkpoint()
    while not latest.isEmpty():
        further = hops.join(latest.withColumnRenamed("from_currency", "end"),
                            ["effective_date", "end"]).select(
            "effective_date", F.col("start").alias("from_currency"), F.col("steps") + 1,
            F.col("rate") * F.col("hop"), F.concat_ws(">", "start", "path")).toDF(*reached.columns)
        latest = further.join(reached, ["effective_date", "from_currency"], "left_anti").groupBy(
            "effective_date", "from_currency", "steps").agg(
            F.max(F.struct("rate", "path")).alias("best")).select(
            "effective_date", "from_currency", "steps", "best.*").checkpoint()
        reached = reached.unionByName(latest)
    return reached
