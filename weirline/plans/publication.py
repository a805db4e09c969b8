"""State of a single release attempt: staged outputs, run log and validation failures."""

import logging
import platform
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

import weirline
from weirline.errors import SourceIdentityConflictError, SourceValidationError
from weirline.scaling.execution import run_in_parallel
from weirline.sources.datasets import read_parquet
from weirline.sources.store import Transaction, VersionedStore

logger = logging.getLogger(__name__)

LOG_FILE = "log.txt"

# Table of published values plus the record identifiers that the dataset omits.
IDENTIFIED_RECORDS_TABLE = "final_records"

# Report builders keyed by table name. Deferred until write time because building a table may trigger Spark jobs.
ReportTables = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class ReportOptions:
    """Outputs to publish alongside the dataset. `identifiers` is required to compare releases later."""

    statistics: bool = True
    quality: bool = True
    log: bool = True
    identifiers: bool = False


DATASET_ONLY = ReportOptions(statistics=False, quality=False)


def get_release_store(spark: SparkSession, output: str, mode: str) -> VersionedStore:
    """Return the release store for `mode`. Each mode has its own path, so modes don't overwrite each other."""
    return VersionedStore(spark, f"{output}/{mode}")


def row_to_json_dict(row: Row) -> dict:
    """Convert a row of metrics to a JSON-serialisable dict."""
    return {
        name: value if isinstance(value, int | float | None) else str(value)
        for name, value in row.asDict().items()
    }


def counts_table(
    spark: SparkSession, counts: Mapping[str, int | str], times: Sequence[str] = ()
) -> DataFrame:
    """Build a single-row DataFrame of precomputed counts. Entries named in `times` are strings cast to timestamps."""
    columns = (
        F.lit(value).cast("timestamp_ntz" if name in times else "long").alias(name)
        for name, value in counts.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


class Release:
    """The outputs of one run. Its tables can be read through `run`, whether or not they have been published."""

    def __init__(self, run: Transaction, persist_log: bool):
        self.run = run
        self.published = False
        self._log = run.read_text(LOG_FILE) if persist_log else None
        self._lock = Lock()

    @classmethod
    def begin(
        cls,
        store: VersionedStore,
        settings: dict,
        reports: ReportOptions,
        work_id: str | None = None,
    ) -> "Release":
        """Start a release and log a warning for each earlier run that was never published.

        `work_id` is a fingerprint of the inputs and configuration. If an interrupted run with the same ID
        finished staging, that run is resumed and `is_staged` is already true.
        """
        unfinished_run_ids = store.unfinished_runs()
        staged_runs = (
            filter(None, map(store.reopen, reversed(unfinished_run_ids)))
            if work_id
            else ()
        )
        resumed_run = next(
            (run for run in staged_runs if run.info["work_id"] == work_id), None
        )
        release = cls(resumed_run or store.begin(from_scratch=True), reports.log)
        versions = {
            "weirline": weirline.__version__,
            "spark": store.spark.version,
            "python": platform.python_version(),
        }
        release.summary.update(
            settings=settings,
            work_id=work_id,
            versions=versions,
            unfinished_runs=unfinished_run_ids,
        )
        if not resumed_run:
            release.summary.update(reports=[], failures={})
        release.note(f"{'resumed' if resumed_run else 'started'} with {settings}")
        for run_id in unfinished_run_ids:
            release.note(
                f"run {run_id} was never published; its work is kept", logging.WARNING
            )
        return release

    @property
    def summary(self) -> dict:
        """The run's settings and metrics, published with the release."""
        return self.run.info

    @property
    def failures(self) -> dict[str, str]:
        """Failures that block publication, keyed by check name."""
        return self.summary["failures"]

    @property
    def is_staged(self) -> bool:
        """Whether the dataset has been written."""
        return "dataset" in self.summary

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Log a message and, if the run log is enabled, persist it immediately so that it survives a crash."""
        logger.log(level, message)
        with self._lock:
            if self._log is not None:
                self._log += f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ} {logging.getLevelName(level)} {message}\n"
                self.run.write_text(LOG_FILE, self._log)

    def check(self, name: str, passed: bool, message: str) -> None:
        """Block publication if the check failed. Does not raise, so that one run reports every failure."""
        if not passed:
            self.failures[name] = message
            self.note(f"{name}: {message}", logging.ERROR)

    def write_tables(self, tables: ReportTables) -> None:
        """Build and stage report tables in parallel. Errors are logged and re-raised."""

        def write_table(name: str) -> None:
            try:
                self.run.replace(name, tables[name]())
            except Exception as error:
                self.check(name, False, f"the table could not be written: {error}")
                raise

        run_in_parallel(
            self.run.spark, *(partial(write_table, name) for name in tables)
        )
        self.summary["reports"].extend(tables)

    def table_sizes(self) -> DataFrame:
        """Read back the dataset and each report table, and return their row counts."""
        tables = {"dataset": read_parquet(self.run)} | {
            name: self.run.read(name) for name in self.summary["reports"]
        }
        count_dfs = (df.agg(F.lit(name), F.count("*")) for name, df in tables.items())
        return reduce(DataFrame.union, count_dfs).toDF("table_name", "row_count")

    def publish(self) -> "Release":
        """Atomically commit all staged outputs, unless a check failed."""
        if self.failures:
            self.note("refused; any earlier release stays in place", logging.ERROR)
        else:
            self.run.commit()
            self.published = True
            self.note(f"published as version {self.run.version.number}")
        return self

    def raise_if_refused(self) -> "Release":
        """Raise if any check failed, for callers that cannot continue without the release."""
        if self.failures:
            error_cls = (
                SourceIdentityConflictError
                if "identity_conflicts" in self.failures
                else SourceValidationError
            )
            raise error_cls(
                "; ".join(
                    f"{name}: {message}" for name, message in self.failures.items()
                )
            )
        return self
