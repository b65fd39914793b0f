"""Entry points that write the deliverables: resumable daily runs, initial loads and backfills."""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.dates import day_literal
from loadbay.operators.tables import project
from loadbay.plans.batch import as_one_batch, filter_to_batch
from loadbay.plans.deliverables import (
    DELIVERABLES,
    SHIPMENT_DELIVERABLES,
    count_rows_and_keys,
    store_deliverable,
)
from loadbay.plans.shared import (
    BackfillSteps,
    DailySteps,
    SharedSteps,
    StepsOf,
    steps_by_date,
)
from loadbay.session import run_concurrently
from loadbay.sources.catalog import Sources
from loadbay.sources.files import Journal, Record, list_names
from loadbay.sources.schemas import SOURCE_SCHEMAS
from loadbay.sources.scratch import in_scratch
from loadbay.sources.stored import StoredSteps, StoredTable

# Validation callback, called with each table's name and written rows before it is committed.
Approval = Callable[[str, DataFrame], None]

# A lookback window long enough to include every shipment.
WHOLE_HISTORY_DAYS = 36_500

# Tables within a stage are built concurrently and depend only on tables from earlier stages.
_STAGES = (
    (
        "stage_accounts",
        "stage_addresses",
        "channel_accounts",
        "channel_addresses",
        "channel_contacts",
    ),
    ("stage_orders",),
    ("stage_assets", "stage_products"),
)
_SHIPMENT_SOURCES = [
    name for name in SOURCE_SCHEMAS if name not in ("channels", "channel_people")
]
_REPORT = "run_report"
_EXTRACTS = "extracts"


class StagedRun:
    """The output for one run date, stored in ``<target>/run_date=<date>``.

    Tables are published atomically by writing a single record of their versions. Until then,
    readers continue to see the previous publication for that date, if any.
    """

    def __init__(self, spark: SparkSession, target: str, run_date: date) -> None:
        self.spark = spark
        self.run_date = run_date
        self.folder = f"{target.rstrip('/')}/run_date={run_date.isoformat()}"
        self.attempts = Journal(spark, f"{self.folder}/_attempts")
        self.publications = Journal(spark, f"{self.folder}/_published")

    @property
    def status(self) -> str | None:
        """The latest attempt's status: 'started', 'failed' or 'ok'; ``None`` if never attempted."""
        return (self.attempts.last() or {}).get("status")

    def tables(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the deliverables from the latest publication."""
        versions = self._publication()["tables"]
        return {
            name: self.stored(name).read(version) for name, version in versions.items()
        }

    def report(self) -> DataFrame:
        """Read each published table's row count, distinct key count and attempt number."""
        return self.stored(_REPORT).read(self._publication()["report"])

    def stored(self, name: str) -> StoredTable:
        """Return a table for this run date, whether or not its latest version is published."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def extract(self, attempt_number: int) -> StoredSteps:
        """Return the store of filtered sources and shared steps started by the given attempt."""
        return StoredSteps(self.spark, f"{self.folder}/{_EXTRACTS}/{attempt_number}")

    def published_with(self, name: str, config: RunConfig) -> DataFrame | None:
        """Return a published deliverable if it was built with this exact config, else ``None``."""
        table = self.stored(name)
        version = (self.publications.last() or {}).get("tables", {}).get(name)
        config_matches = version and table.notes(version).get("settings") == repr(
            config
        )
        return table.read(version) if config_matches else None

    def unused_folders(self) -> list[str]:
        """List folders not needed by the last two publications or by a resumed attempt."""
        tables = map(self.stored, [*DELIVERABLES, _REPORT])
        unused = [folder for table in tables for folder in table.unused_folders()]
        extract_ids = filter(
            str.isdigit, list_names(self.spark, f"{self.folder}/{_EXTRACTS}")
        )
        last_attempt = self.attempts.last() or {}
        active_extract_id = (
            None if last_attempt.get("status") == "ok" else last_attempt.get("extract")
        )
        return unused + [
            self.extract(n).path
            for n in map(int, extract_ids)
            if n != active_extract_id
        ]

    def _publication(self) -> Record:
        publication = self.publications.last()
        if publication is None:
            raise FileNotFoundError(f"no run has been published in {self.folder}")
        return publication


def run_daily(
    sources: Sources,
    config: RunConfig,
    target: str,
    *,
    resume: bool = False,
    keep_extract: bool = False,
    approve: Approval | None = None,
) -> StagedRun:
    """Build the eight deliverables for one run date and publish them atomically.

    Every source is checked for its declared columns before anything is written. Each warehouse
    table is then read on first use, and all deliverables share that extract. Other run dates in
    ``target`` are unaffected.

    Args:
        resume: Reuse tables that the previous attempt completed with the same config.
        keep_extract: Persist the extract and shared steps with the run. A resumed attempt that
            also sets this flag reuses them, so it does not see later changes to those sources.
        approve: Validation callback for each table. If it raises, the run fails and that table
            is not committed.
    """
    sources.check()
    run = StagedRun(sources.spark, target, config.run_date)
    attempt = _next_attempt(run, config, resume, keep_extract)
    store = run.extract(attempt["extract"]).store if keep_extract else in_scratch
    steps = DailySteps(sources, config, store)
    return _execute_run(
        run, steps.sources_of, config, DELIVERABLES, attempt, approve, steps.steps_of
    )


def load_history(
    sources: Sources,
    config: RunConfig,
    target: str,
    lookback_days: int = WHOLE_HISTORY_DAYS,
    resume: bool = False,
) -> StagedRun:
    """Build the five shipment tables from the full history to seed an empty CRM."""
    sources.check(_SHIPMENT_SOURCES)
    history_config = replace(config, lookback_days=lookback_days)
    is_full_load = lookback_days >= WHOLE_HISTORY_DAYS
    extract = (
        as_one_batch(sources)
        if is_full_load
        else filter_to_batch(sources, history_config)
    )
    run = StagedRun(sources.spark, target, config.run_date)
    shared = SharedSteps(extract, history_config).steps_of
    attempt = _next_attempt(run, history_config, resume)
    return _execute_run(
        run,
        lambda _: extract,
        history_config,
        SHIPMENT_DELIVERABLES,
        attempt,
        shared=shared,
    )


def backfill(
    sources: Sources,
    config: RunConfig,
    target: str,
    start_date: date,
    end_date: date,
    max_concurrency: int = 4,
) -> list[StagedRun]:
    """Rebuild the shipment tables as of each run date in a range.

    Warehouse reads, order header reconciliation and asset dimension joins run once for the whole
    range. Each run date then selects its rows and resolves references against its own tables.
    """
    sources.check(_SHIPMENT_SOURCES)
    batch = BackfillSteps(sources, config, start_date, end_date)
    steps = steps_by_date(batch)

    def run_for_date(run_date: date) -> StagedRun:
        run = StagedRun(sources.spark, target, run_date)
        run_config = config.as_it_ran_on(run_date)
        attempt = _next_attempt(run, run_config)
        shared = steps[run_date]
        return _execute_run(
            run,
            batch.sources_of,
            run_config,
            SHIPMENT_DELIVERABLES,
            attempt,
            shared=shared,
        )

    return run_concurrently(
        sources.spark, run_for_date, batch.run_dates, max_concurrency
    )


def _execute_run(
    run: StagedRun,
    get_sources: Callable[[str], Sources],
    config: RunConfig,
    table_names: Collection[str],
    attempt: Record,
    approve: Approval | None = None,
    shared: StepsOf | None = None,
) -> StagedRun:
    def needs_build(name: str) -> bool:
        return (
            name in table_names
            and run.stored(name).notes().get("attempt", 0) < attempt["keeps_from"]
        )

    def build_table(name: str) -> None:
        sources = get_sources(name)
        parent_names = DELIVERABLES[name].parents
        plan_inputs = {
            argument: run.stored(parent).read()
            for argument, parent in parent_names.items()
        }
        plan_inputs |= shared(name) if shared else {}
        validate = partial(approve, name) if approve else None
        store_deliverable(
            name,
            sources,
            config,
            run.folder,
            plan_inputs,
            validate,
            attempt=attempt["number"],
        )

    run.attempts.add({**attempt, "status": "started"})
    try:
        for stage in _STAGES:
            run_concurrently(run.spark, build_table, filter(needs_build, stage))
        _publish(run, table_names, config)
    except Exception as error:
        run.attempts.add({**attempt, "status": "failed", "error": repr(error)})
        raise
    run.attempts.add({**attempt, "status": "ok"})
    return run


def _next_attempt(
    run: StagedRun, config: RunConfig, resume: bool = False, keep_extract: bool = False
) -> Record:
    """Build the next attempt record with its number, earliest reusable attempt and extract ID."""
    previous_attempt = run.attempts.last() or {}
    attempt_number = previous_attempt.get("number", 0) + 1
    is_resuming = resume and previous_attempt.get("settings") == repr(config)
    earliest_reusable_attempt = (
        previous_attempt["keeps_from"] if is_resuming else attempt_number
    )
    attempt = {
        "number": attempt_number,
        "keeps_from": earliest_reusable_attempt,
        "settings": repr(config),
    }
    if keep_extract:
        attempt["extract"] = (
            previous_attempt.get("extract", attempt_number)
            if is_resuming
            else attempt_number
        )
    return attempt


def _publish(run: StagedRun, table_names: Collection[str], config: RunConfig) -> None:
    """Publish the latest version of the given tables, leaving other published tables unchanged."""
    previous_publication = run.publications.last() or {}
    published_versions = previous_publication.get("tables", {})
    versions = published_versions | {
        name: run.stored(name).version for name in table_names
    }
    if versions == published_versions:
        return
    tables = {
        name: run.stored(name).read(version) for name, version in versions.items()
    }
    attempt_numbers = [
        run.stored(name).notes(version)["attempt"] for name, version in versions.items()
    ]
    report = run.stored(_REPORT)
    report.replace(
        project(
            count_rows_and_keys(tables, config.comparison),
            "table_name",
            run_date=day_literal(run.run_date),
            row_count="row_count",
            key_count="key_count",
            status=F.lit("ok"),
            attempt=F.map_from_arrays(F.lit(list(tables)), F.lit(attempt_numbers))[
                F.col("table_name")
            ],
        )
    )
    # Pin the old and new versions before publishing so both survive a failure at any point.
    previous_versions = {
        **published_versions,
        _REPORT: previous_publication.get("report"),
    }
    for name, version in {**versions, _REPORT: report.version}.items():
        run.stored(name).pin({version, previous_versions.get(name) or version})
    run.publications.add({"tables": versions, "report": report.version})
