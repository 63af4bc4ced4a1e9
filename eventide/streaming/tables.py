"""The result tables of a stream job, which change together.

A batch writes its rows to folders of its own, and then one small commit file that
says what every table consists of from then on. Readers go by the newest commit, so they
see a batch in all tables or in none, and never a half-written one.

* An **appended** table is the rows of all committed batches.
* An **upserted** table has the newest row for each key. Every batch adds a run of
  changed rows; as soon as a level has ``FAN`` runs, they are merged into one
  run of the next level. So a table of n batches has less than FAN log n runs, and
  a run has a key once.

Results that hold only if the input has ended are kept apart: they are part of the
tables until more input is committed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming.files import drop, listed, read_text, write_text

FAN = 4
END = 1 << 40  # the batch number of results at the end of the input


@dataclass
class Upserted:
    """A table with one row for each of ``keys``: that of the newest batch, and there the greatest in ``order``."""

    schema: T.StructType
    keys: list[str]
    order: list[str]

    def newest(self, runs: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*runs.columns), F.struct("_batch", *self.order))
        return runs.groupBy(*self.keys).agg(row.alias("_row")).select("_row.*")

    @property
    def stored(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType())])


@dataclass
class Commit:
    """What all tables consist of: batches up to ``last``, and ``[level, folder]`` of each run of upserted tables."""

    number: int = -1
    last: int = -1
    ended: bool = False
    runs: dict[str, list] = field(default_factory=dict)
    end_runs: dict[str, list] = field(default_factory=dict)


class Tables:
    """The tables of the job that writes to ``folder``; ``kinds`` has a schema or an ``Upserted`` for each name."""

    def __init__(self, spark: SparkSession, folder: str, kinds: dict[str, T.StructType | Upserted]):
        self.spark, self.folder, self.kinds = spark, folder, kinds
        self._merged: list[tuple[int, str]] = []  # runs that this object wrote and merged, and the commit that did

    def newest_commit(self) -> Commit:
        names = [s.getPath().getName() for s in listed(self.spark, f"{self.folder}/_commits")]
        names = [n for n in names if n.isdigit()]
        return Commit(**json.loads(read_text(self.spark, f"{self.folder}/_commits/{names[-1]}"))) if names else Commit()

    def _run(self, name: str, rows: DataFrame, level: int) -> list:
        run = f"{name}/run-{level}-{uuid.uuid4().hex[:12]}"
        self.kinds[name].newest(rows).write.parquet(f"{self.folder}/{run}")
        return [level, run]

    def _runs(self, name: str, runs: list) -> DataFrame:
        return self.spark.read.schema(self.kinds[name].stored).parquet(*[f"{self.folder}/{run}" for _, run in runs])

    def write(self, batch_id: int, outputs: dict[str, DataFrame], ended: bool = False) -> None:
        """Write a batch to all its tables and commit it. One that is committed already changes nothing."""
        before = self.newest_commit()
        if batch_id <= before.last or (ended and before.ended):
            return
        commit = Commit(before.number + 1, before.last if ended else batch_id, ended, before.runs, {})
        for name, rows in outputs.items():
            if not isinstance(self.kinds.get(name), Upserted):
                rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")
                continue
            new = self._run(name, rows.withColumn("_batch", F.lit(batch_id).cast("long")), 0)
            if ended:
                commit.end_runs[name] = [new]
                continue
            runs = [*before.runs.get(name, []), new]
            while len(runs) >= FAN and runs[-FAN][0] == runs[-1][0]:
                full = runs[-FAN:]
                runs = [*runs[:-FAN], self._run(name, self._runs(name, full), full[0][0] + 1)]
                self._merged += [(commit.number, run) for _, run in full]
            commit.runs = commit.runs | {name: runs}
        write_text(self.spark, f"{self.folder}/_commits/{commit.number:012d}", json.dumps(asdict(commit)))
        # Whoever reads by the commit before this one still finds its runs.
        for number, run in [m for m in self._merged if m[0] < commit.number]:
            drop(self.spark, f"{self.folder}/{run}")
            self._merged.remove((number, run))

    def read(self, name: str) -> DataFrame:
        """The table as of the newest commit."""
        kind, commit = self.kinds[name], self.newest_commit()
        if isinstance(kind, Upserted):
            runs = commit.runs.get(name, []) + commit.end_runs.get(name, [])
            return (kind.newest(self._runs(name, runs)).drop("_batch") if runs
                    else self.spark.createDataFrame([], kind.schema))
        if not listed(self.spark, f"{self.folder}/{name}"):
            return self.spark.createDataFrame([], kind)
        batch = F.col("batch_id")
        seen = (batch <= commit.last) | (batch == END) if commit.ended else batch <= commit.last
        return self.spark.read.schema(kind).parquet(f"{self.folder}/{name}").where(seen).drop("batch_id")
