"""Jobs built on the caller-supplied operator forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.jobs.common import VALID_READINGS_CTE, readings, window_start_sql
from eventide.operators import custom
from eventide.sources.tables import read_table


class TaskLabel:
    """What one task keeps from its set-up to its tear-down: its name while open."""

    def __init__(self, task):
        self.text = f"partition {task.partitionId()} attempt {task.attemptNumber()}"

    def tag(self, rows: pd.DataFrame, _task) -> pd.DataFrame:
        return pd.DataFrame({"seq": rows["seq"], "task": self.text})

    def close(self, _task) -> None:
        self.text = None


def map_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every reading with the task that handled it; the label is made
    once per task in set-up and closed in tear-down."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("task", T.StringType())])
    return custom.map_with_lifecycle(read_table(spark, data_dir, "readings").select("seq"),
                                     lambda rows, label, task: label.tag(rows, task), schema,
                                     setup=TaskLabel, teardown=TaskLabel.close)


def _spread_result(key, start, end, acc):
    return {
        "n": acc["n"],
        "avg_temp": acc["total"] / acc["n"],
        "spread": acc["high"] - acc["low"],
        "label": F.concat_ws("@", key, start.cast("string"), end.cast("string")),
    }


# Count, sum, lowest and highest as the mergeable accumulator; the finisher
# derives the mean and range and names the window by key and bounds.
def window_spread() -> custom.WindowAggregate:
    return custom.WindowAggregate(
        accumulators={"n": F.count(F.lit(1)), "total": F.sum("temperature"),
                      "low": F.min("temperature"), "high": F.max("temperature")},
        result=_spread_result,
    )


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s arrival window: count, mean, range and a label,
    through a caller-supplied mergeable aggregate."""
    return custom.aggregate_windows(readings(spark, data_dir), "sensor_id", "arrival_ms", 5000,
                                    window_spread())


_START = window_start_sql("arrival_ms", 5000)
WINDOW_SPREADS_SQL = ("WITH" + VALID_READINGS_CTE + f"""
SELECT sensor_id, {_START} AS window_start_ms, {_START} + 5000 AS window_end_ms, count(*) AS n,
       sum(temperature) / count(*) AS avg_temp, max(temperature) - min(temperature) AS spread,
       concat_ws('@', sensor_id, CAST({_START} AS VARCHAR), CAST({_START} + 5000 AS VARCHAR)) AS label
FROM valid GROUP BY 1, 2, 3""")

OUTLIERS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("median_temp", T.DoubleType()),
])

# Distance from the window median beyond which a reading is an outlier.
OUTLIER_DEGREES = 5.0


def _median_outliers(rows: pd.DataFrame, degrees: float = OUTLIER_DEGREES) -> pd.DataFrame:
    """Readings more than ``degrees`` from their window's median, for
    a frame of whole windows."""
    median = rows.groupby(["sensor_id", "_window_start"], sort=False)["temperature"].transform("median")
    far = (rows["temperature"] - median).abs() > degrees
    out = rows[far]
    return pd.DataFrame({"sensor_id": out["sensor_id"], "window_start_ms": out["_window_start"],
                         "window_end_ms": out["_window_start"] + 5000,
                         "seq": out["seq"].astype("int64"), "temperature": out["temperature"],
                         "median_temp": median[far]})


def custom_window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s arrival window, a function over the window's rows
    returns the readings more than 5 degrees from the window median."""
    rows = readings(spark, data_dir).select("sensor_id", "arrival_ms", "seq", "temperature")
    return custom.process_windows(rows, "sensor_id", "arrival_ms", 5000, _median_outliers, OUTLIERS,
                                  batched=True)


def far_from_median(rows: pd.DataFrame) -> pd.DataFrame:
    """Readings more than 10 degrees from their window's median, for a frame of whole windows."""
    return _median_outliers(rows, 10.0)


MEDIAN_OUTLIERS_SQL = ("WITH" + VALID_READINGS_CTE + f""",
placed AS (SELECT *, {_START} AS ws FROM valid),
medians AS (SELECT sensor_id, ws, median(temperature) AS m FROM placed GROUP BY 1, 2)
SELECT p.sensor_id, p.ws AS window_start_ms, p.ws + 5000 AS window_end_ms, p.seq, p.temperature,
       m.m AS median_temp
FROM placed p JOIN medians m USING (sensor_id, ws)
WHERE abs(p.temperature - m.m) > 5.0""")
FAR_FROM_MEDIAN_SQL = MEDIAN_OUTLIERS_SQL.replace("> 5.0", "> 10.0")


class SilentSensor(custom.KeyedProcessFunction):
    """Report a sensor that has sent nothing for ``silence`` ms, with the spell
    of activity that came before."""

    def __init__(self, silence: int = 10_000):
        self.silence = silence

    def process_element(self, row: dict, ctx: custom.KeyContext) -> None:
        spell = ctx.state.setdefault("spell", {"start": int(row["arrival_ms"]), "readings": 0, "alarm": None})
        spell["readings"] += 1
        if spell["alarm"] is not None:
            ctx.delete_timer(spell["alarm"])
        spell["alarm"] = int(row["arrival_ms"]) + self.silence
        ctx.register_timer(spell["alarm"])

    def on_timer(self, at: int, ctx: custom.KeyContext) -> None:
        spell = ctx.state.pop("spell")
        ctx.emit(sensor_id=ctx.key, alert_ms=at, spell_start_ms=spell["start"], readings=spell["readings"])


SPELLS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("alert_ms", T.LongType()),
    T.StructField("spell_start_ms", T.LongType()),
    T.StructField("readings", T.LongType()),
])


def custom_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that fall silent for 10 s, through a caller's keyed function
    with named state and a timer; every sensor is silent after the last row."""
    rows = readings(spark, data_dir).select("sensor_id", "arrival_ms", "seq")
    return custom.keyed_process(rows, "sensor_id", ["arrival_ms", "seq"], "arrival_ms", SilentSensor(), SPELLS)


SILENT_SENSORS_SQL = ("WITH" + VALID_READINGS_CTE + """,
marked AS (
  SELECT *, CASE WHEN arrival_ms - lag(arrival_ms) OVER w < 10000 THEN 0 ELSE 1 END AS first_of_spell
  FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ms, seq)
),
spells AS (
  SELECT *, sum(first_of_spell) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq
                                      ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT sensor_id, max(arrival_ms) + 10000 AS alert_ms, min(arrival_ms) AS spell_start_ms, count(*) AS readings
FROM spells GROUP BY sensor_id, spell""")
