"""Shared watermarks, returned per row as a lateness audit.

A watermark here is shared by all keys, as a stream assigner placed before
any key-by would produce: a row sees the greatest event time of all rows
before it in arrival order, minus a lag, and NULL before the first row. Its
own time does not count. The running maximum is an ``ordered_scan`` over the
arrival order, so no step funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import shifted, window_start
from eventide.plans.scan import Agg, ordered_scan

ARRIVAL_ORDER = ("arrival_ms", "seq")


def with_watermark(events: DataFrame, lag: int, ts: str = "ts_ms",
                   order: tuple | list = ARRIVAL_ORDER, out: str = "watermark_ms",
                   after: str | None = None,
                   seed_max: int | None = None) -> DataFrame:
    """Add ``out``: greatest earlier ``ts`` minus ``lag`` (NULL for the first).

    With ``after`` set, also add the watermark just after the row (its own
    time included), which early-firing triggers compare against.
    ``seed_max`` is the greatest time of rows that came before this input
    (the carried state of a stream), or ``None``.
    """
    aggs = {"_wm_prior": Agg("max", ts, inclusive=False)}
    if after:
        aggs["_wm_upto"] = Agg("max", ts, inclusive=True)
    scanned = ordered_scan(events, list(order), aggs)
    seed = F.lit(seed_max).cast("bigint")
    cols = {out: shifted(F.greatest(F.col("_wm_prior"), seed), -lag)}
    if after:
        cols[after] = shifted(F.greatest(F.col("_wm_upto"), seed), -lag)
    return scanned.withColumns(cols).drop(*aggs)


def with_bounded_watermark(events: DataFrame, lag: int = 5000, **kw) -> DataFrame:
    """Watermark tolerating ``lag`` ms of disorder."""
    return with_watermark(events, lag, **kw)


def with_ascending_watermark(events: DataFrame, **kw) -> DataFrame:
    """Watermark for input assumed in event-time order: greatest time - 1 ms."""
    return with_watermark(events, 1, **kw)


def with_periodic_watermark(events: DataFrame, period: int = 60000, lag: int = 10000,
                            ts: str = "ts_ms", clock: str = "arrival_ms",
                            out: str = "watermark_ms") -> DataFrame:
    """Watermark published once per ``period`` of the arrival clock.

    A row arriving in period ``p`` (epoch-aligned) sees the greatest event
    time of all rows of earlier periods, minus ``lag``; rows of one period
    never see each other. The running maximum is a window over one row per
    period.
    """
    with_period = events.withColumn("_wm_period", window_start(F.col(clock), period))
    per_period = with_period.groupBy("_wm_period").agg(F.max(ts).alias("_wm_period_max"))
    earlier = Window.orderBy("_wm_period").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_period.select("_wm_period", shifted(F.max("_wm_period_max").over(earlier), -lag).alias(out))
    return with_period.join(prior, "_wm_period").drop("_wm_period")


def with_union_watermark(events: DataFrame, source: str = "channel",
                         sources: tuple = ("left", "right"), lag: int = 1, ts: str = "ts_ms",
                         order: tuple | list = ARRIVAL_ORDER,
                         out: str = "watermark_ms", seeds: dict[str, int] | None = None) -> DataFrame:
    """Watermark of merged inputs: the lowest of the inputs' own watermarks.

    Each input's watermark is its greatest earlier time minus ``lag``; the
    merged one stays NULL until every input has had a row. ``seeds`` are the
    inputs' greatest times before these rows.
    """
    names = [f"_wm_in{i}" for i in range(len(sources))]
    tagged = events.withColumns({
        f"{n}_ts": F.when(F.col(source) == F.lit(s), F.col(ts)) for n, s in zip(names, sources)})
    scanned = ordered_scan(tagged, list(order),
                           {n: Agg("max", f"{n}_ts", inclusive=False) for n in names})
    before = {n: F.lit((seeds or {}).get(s)).cast("bigint") for n, s in zip(names, sources)}
    scanned = scanned.withColumns({n: F.greatest(F.col(n), seed) for n, seed in before.items()})
    all_seen = F.lit(True)
    for n in names:
        all_seen = all_seen & F.col(n).isNotNull()
    lowest = shifted(F.least(*[F.col(n) for n in names]), -lag)
    return (scanned.withColumn(out, F.when(all_seen, lowest))
            .drop(*names, *[f"{n}_ts" for n in names]))
