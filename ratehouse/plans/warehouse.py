"""Warehouse storage on plain Parquet: versioned tables and a run log as the commit point.

Parquet has no MERGE, and overwriting a table that the same plan reads
destroys it. So every load writes each table it changes into a new
directory, ``<root>/tables/<table>/run_id=<run>/`` (facts also by
``date_id``), and then adds one row to the run log ``<root>/runs``. A
version is visible only once its run's row says ``success``; a failed or
interrupted run leaves directories no reader looks at. Readers select the
folders of the versions they need, so older versions are not even listed.
No two runs write below the same folder, so loads cannot disturb each other's
files; of loads that overlap, the one that finishes later is refused.

A run can also replace appended rows: all earlier ones of a table, or the facts from a date on.
Readers then leave those out, and nothing already published is written again.

A new initial load, or a rebuilt star, starts the warehouse afresh: versions published before it
no longer count.

The run log is also the audit table of every load: pipeline, batch, clock,
status, subject and body (with the error text and row counts).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehouse.schemas import EXTRA_TABLES
from ratehouse.schemas import TABLES as STAR_TABLES

TABLES = {**STAR_TABLES, **EXTRA_TABLES}

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

# Tables whose versions add rows to earlier ones instead of replacing them: a
# daily load writes only its new facts and new dimension rows.
APPEND_TABLES = {"fact_movie", "quarantine_ratings", "quarantine_titles", "dim_user", "dim_movie", "dim_genre", "dim_date", "quarantine_lines"}


# Pipelines that build every table anew.
WHOLE_STAR = {"load_initial", "rebuild_star"}


def with_audit_column(df: DataFrame) -> DataFrame:
    """``df`` with a load stamp ``last_updated``, NULL in every row if it has none yet."""
    return df if "last_updated" in df.columns else df.withColumn("last_updated", F.lit(None).cast("timestamp_ntz"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


class LoadRuleError(RuntimeError):
    """Rows written by a load break one of its rules; the version stays unpublished."""


@dataclass
class Run:
    """One load: the table versions it wrote and their row counts."""

    run_id: str
    pipeline: str
    batch_id: int | None
    as_of: dt.datetime | None
    tables: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    published_before: int = 0


class Warehouse:
    """Tables and run log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_rows: list | None = None

    # --- layout -------------------------------------------------------------

    def table_root(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def version_path(self, table: str, run_id: str) -> str:
        """Folder of the rows that one run wrote to ``table``."""
        return f"{self.table_root(table)}/run_id={run_id}"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/runs"

    # --- run log ------------------------------------------------------------

    def run_log(self) -> DataFrame:
        """Every finished run, successful or not (empty before the first run)."""
        if not path_exists(self.spark, self.run_log_path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.run_log_path).select(*RUN_LOG_SCHEMA.names)

    def log_rows(self) -> list:
        """All run-log rows in commit order, read once per writer and refreshed after each run.

        The log holds one small row per load, so it is bounded by the schedule.
        """
        if self._log_rows is None:
            self._log_rows = self.run_log().orderBy("seq").collect()
        return self._log_rows

    def current_rows(self) -> list:
        """Run-log rows since the latest successful load of a whole star, which replaced everything before it."""
        rows = self.log_rows()
        starts = [i for i, r in enumerate(rows) if r["pipeline"] in WHOLE_STAR and r["status"] == "success"]
        return rows[starts[-1] :] if starts else rows

    def successful_runs(self) -> list:
        """Successful runs that still count, in commit order."""
        return [r for r in self.current_rows() if r["status"] == "success"]

    def stat(self, key: str):
        """Largest value of a statistic recorded by successful runs (for example ``fact_movie.max_fact_id``)."""
        values = [r["row_counts"][key] for r in self.successful_runs() if r["row_counts"] and key in r["row_counts"]]
        values = [v for v in values if v is not None]
        return max(values) if values else None

    def published_batches(self) -> set[int]:
        return {int(r["batch_id"]) for r in self.successful_runs() if r["batch_id"] is not None}

    def start(self, pipeline: str, batch_id: int | None, as_of) -> Run:
        published = sum(r["status"] == "success" for r in self.log_rows())
        return Run(f"{pipeline}-{batch_id}-{uuid.uuid4().hex[:12]}", pipeline, batch_id, as_of, published_before=published)

    def require_no_other_load(self, run: Run) -> None:
        """Refuse ``run`` if another one was published since it started, as it read older tables."""
        self._log_rows = None
        if sum(r["status"] == "success" for r in self.log_rows()) != run.published_before:
            raise LoadRuleError("another load was published since this one started")

    def _next_seq(self) -> int:
        rows = self.log_rows()
        return int(rows[-1]["seq"]) + 1 if rows else 0

    def finish(self, run: Run, status: str, subject: str, body: str) -> None:
        """Append the run's row; for a successful run this publishes every table it wrote."""
        self.finish_together([(run, status, subject, body)])

    def finish_together(self, runs: list[tuple[Run, str, str, str]]) -> None:
        """Append the rows (run, status, subject, body) of several runs in order, all or none."""
        now, first = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), self._next_seq()
        rows = [
            (
                run.run_id,
                first + i,
                run.pipeline,
                run.batch_id,
                run.as_of,
                status,
                subject,
                body,
                dict(run.tables) if status == "success" else {},
                dict(run.row_counts),
                now,
            )
            for i, (run, status, subject, body) in enumerate(runs)
        ]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.parquet(
            f"{self.run_log_path}/entry={runs[-1][0].run_id}"
        )
        self._log_rows = None

    # --- tables -------------------------------------------------------------

    def write(
        self,
        run: Run,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        max_of: list[str] | None = None,
        refuse_if: str | None = None,
        refusal: str = "the new rows break a load rule",
    ) -> int:
        """Write a new version of ``table`` for ``run``; returns its row count.

        The count, and the maximum of each ``max_of`` column, are observed
        while writing (no second pass) and recorded in the run log as
        ``<table>`` and ``<table>.max_<column>``.
        """
        schema = TABLES.get(table)
        if schema and "last_updated" in schema.names:
            df = with_audit_column(df)
        keep = [F.col(f.name).cast(f.dataType) for f in schema.fields] if schema else [F.col(c) for c in df.columns]
        out = df.select(*keep, *([F.col(refuse_if)] if refuse_if else []))
        obs = Observation(f"{table}_{run.run_id}")
        metrics = [F.count(F.lit(1)).alias("rows")] + [
            F.max(F.col(c)).cast("bigint").alias(f"max_{c}") for c in (max_of or [])
        ]
        if refuse_if:
            metrics.append(F.sum(F.col(refuse_if).cast("int")).alias("refused"))
        observed = out.observe(obs, *metrics)
        if refuse_if:
            observed = observed.drop(refuse_if)
        writer = observed.write.partitionBy(*partition_by) if partition_by else observed.write
        writer.parquet(self.version_path(table, run.run_id))
        got = obs.get
        if refuse_if and (got.get("refused") or 0) > 0:
            raise LoadRuleError(f"{table}: {refusal}")
        n = int(got["rows"])
        run.tables[table] = run.run_id
        run.row_counts[table] = n
        for c in max_of or []:
            if got.get(f"max_{c}") is not None:
                run.row_counts[f"{table}.max_{c}"] = int(got[f"max_{c}"])
        return n

    def read(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """Published rows of ``table``: the latest version, or all appended versions for fact-like tables.

        ``runs`` restricts the choice to those run ids (for example, the runs
        up to a given batch).
        """
        found = [r for r in self.successful_runs() if r["tables"] and table in r["tables"] and (runs is None or r["run_id"] in runs)]
        if not found:
            if table not in TABLES:
                raise KeyError(f"table {table} has never been published")
            return self.spark.createDataFrame([], TABLES[table])
        return self._rows_left(table, [(r["tables"][table], r["row_counts"]) for r in found])

    def replace(self, run: Run, table: str, from_date: int = 0) -> None:
        """Let the rows that ``run`` wrote to an append table replace earlier ones: all, or those from a ``date_id`` on."""
        run.row_counts[f"{table}.replaces_from"] = from_date

    def _rows_left(self, table: str, versions: list[tuple[str, dict]]) -> DataFrame:
        """Rows of ``versions`` (run id, statistics), oldest first, that no later one replaced."""
        if table not in APPEND_TABLES:
            return self._versions(table, [versions[-1][0]])
        until: dict[str, int | None] = {}
        for run_id, stats in versions:
            start = (stats or {}).get(f"{table}.replaces_from")
            if start is not None:
                until = {r: start if end is None else min(start, end) for r, end in until.items()} if start else {}
            until[run_id] = None
        whole = self._versions(table, [r for r, end in until.items() if end is None])
        for end in sorted({end for end in until.values() if end is not None}):
            whole = whole.unionByName(self._versions(table, [r for r, e in until.items() if e == end]).where(F.col("date_id") < end))
        return whole

    def version(self, table: str) -> str:
        """The run that wrote the latest published version of ``table``."""
        found = [r["tables"][table] for r in self.successful_runs() if r["tables"] and table in r["tables"]]
        if not found:
            raise KeyError(f"table {table} has never been published")
        return found[-1]

    def read_version(self, table: str, run_id: str) -> DataFrame:
        """Rows one run wrote to ``table``, published or not (a run reads back its own writes)."""
        return self._versions(table, [run_id])

    def _versions(self, table: str, run_ids: list[str]) -> DataFrame:
        schema = TABLES.get(table)
        reader = self.spark.read.option("basePath", self.table_root(table))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*(self.version_path(table, r) for r in run_ids))
        return df.select(*(schema.names if schema is not None else [c for c in df.columns if c != "run_id"]))

    def current(self, table: str, run: Run) -> DataFrame:
        """The table as ``run`` sees it: its own rows added to (or replacing) the published ones."""
        if table not in run.tables:
            return self.read(table)
        published = [(r["tables"][table], r["row_counts"]) for r in self.successful_runs() if r["tables"] and table in r["tables"]]
        return self._rows_left(table, [*published, (run.run_id, run.row_counts)])
