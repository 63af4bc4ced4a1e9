"""Two-input operators: control-stream gating and interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import shifted
from eventide.plans.scan import Agg, ordered_scan

# Order of simultaneous gate events: closes first, then switches, then readings.
CLOSE, OPEN, ROW = 0, 1, 2


def gate_events(rows: DataFrame, switches: DataFrame, key: str = "sensor_id",
                clock: str = "arrival_ms", duration: str = "duration_ms", seq: str = "seq",
                seeds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The gate rule (see ``gate_by_control``) returning ``(passed, events)``:
    the passed rows and every merged gate event with the gate state after it
    (``_gate``). ``seeds`` (``key, _t, _kind, state``) are gate events carried
    from earlier input: a key's gate state and its closes still to come."""
    valid = switches.where(F.col(key).isNotNull() & (F.col(duration) > 0))
    opens = valid.select(key, F.col(clock).alias("_t"), F.lit(OPEN).alias("_kind"),
                         F.lit(1).alias("_state"), seq)
    # A close beyond the last time there is never comes.
    closes = valid.select(key, F.try_add(clock, duration).alias("_t"),
                          F.lit(CLOSE).alias("_kind"), F.lit(0).alias("_state"), seq).where("_t IS NOT NULL")
    data = rows.withColumns({"_t": F.col(clock), "_kind": F.lit(ROW),
                             "_state": F.lit(None).cast("int")})
    merged = data.unionByName(opens, allowMissingColumns=True).unionByName(
        closes, allowMissingColumns=True)
    if seeds is not None:
        merged = merged.unionByName(
            seeds.select(key, "_t", "_kind", F.col("state").cast("int").alias("_state"),
                         F.lit(-1).cast("bigint").alias(seq)), allowMissingColumns=True)
    scanned = ordered_scan(merged, ["_t", "_kind", seq], {"_gate": Agg("last_valid", "_state")},
                           by=[key])
    passed = scanned.where((F.col("_kind") == ROW) & (F.col("_gate") == 1)).select(*rows.columns)
    return passed, scanned


def gate_by_control(rows: DataFrame, switches: DataFrame, key: str = "sensor_id",
                    clock: str = "arrival_ms", duration: str = "duration_ms",
                    seq: str = "seq") -> DataFrame:
    """Rows that arrive while their key's gate is open.

    A switch arriving at ``a`` opens the gate and schedules a close at
    ``a + duration``; every close closes the gate when due, even after a
    newer switch, so overlapping switches do not extend it. At equal times
    closes come first, then switches, then rows. The gate state a row sees
    is the last open/close event before it - a running ``last_valid`` over
    one merged, per-key ordered feed, computed by ``ordered_scan``.
    Switches need a key and a positive duration.
    """
    return gate_events(rows, switches, key, clock, duration, seq)[0]


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Pairs with equal non-NULL keys and ``left_ts + lower <= right_ts <=
    left_ts + upper`` (both bounds inclusive).

    An equality join on the key alone would compare every pair of a hot key
    in one task. Instead both sides are cut into time buckets as wide as the
    interval: each right row lies in one bucket, each left row is copied to
    the (at most ``width / bucket + 2``) buckets its interval touches, and the
    join is an equi-join on ``(key, bucket)`` plus the exact bound filter.
    """
    width = max(upper - lower, 1)
    lo = shifted(F.col(left_ts), lower)
    hi = shifted(F.col(left_ts), upper)
    left_b = left.where(F.col(key).isNotNull()).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(lo / width), F.floor(hi / width)).cast("array<bigint>")))
    right_b = right.where(F.col(key).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(right_ts) / width).cast("bigint"))
    joined = left_b.alias("l").join(right_b.alias("r"), [key, "_bucket"])
    return joined.where((F.col(f"r.{right_ts}") >= shifted(F.col(f"l.{left_ts}"), lower))
                        & (F.col(f"r.{right_ts}") <= shifted(F.col(f"l.{left_ts}"), upper)))


def interval_counts(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                    lower: int, upper: int, left_id: list[str], out: str = "n") -> DataFrame:
    """Every left row with the number of right rows in its interval, zero
    included. Each end of an interval asks how many right rows the key has had
    so far, and the answers are subtracted; no pair of rows is made.
    ``left_id`` tells left rows apart; repeated ones stay repeated."""
    asked = left.where(F.col(key).isNotNull()).select(key, left_ts, *left_id).distinct()
    # At equal times an interval begins before the right rows and ends after them.
    marks = F.explode(F.array(
        F.struct(shifted(F.col(left_ts), lower).alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_sign")),
        F.struct(shifted(F.col(left_ts), upper).alias("_t"), F.lit(2).alias("_kind"), F.lit(1).alias("_sign"))))
    ends = asked.withColumn("_end", marks).select("*", "_end.*").drop("_end").withColumn("_one", F.lit(0))
    seen = right.where(F.col(key).isNotNull()).groupBy(key, F.col(right_ts).alias("_t")).agg(
        F.count(F.lit(1)).alias("_one")).withColumn("_kind", F.lit(1))
    counted = ordered_scan(ends.unionByName(seen, allowMissingColumns=True), ["_t", "_kind"],
                           {"_so_far": Agg("sum", "_one")}, by=[key])
    counts = (counted.where(F.col("_sign").isNotNull()).groupBy(key, left_ts, *left_id)
              .agg(F.sum(F.col("_so_far") * F.col("_sign")).alias(out)))
    return (left.join(counts, [key, left_ts, *left_id], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint")))
