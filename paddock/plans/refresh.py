"""Applying drops: the weekly refresh of the whole warehouse, resumable after a stop.

Drops are applied strictly in ascending ``file_date``; each drop runs the eight feed
loads, then race results, driver and constructor standings and the scored results.
Every finished (drop, step) pair is recorded as a marker file in the ledger folder, so a
run that stopped half way resumes at the first step not yet applied and reaches the same
tables (no step is applied twice, which matters for the scored results' ``updated_date``).
A step whose inputs the drop does not carry (no results rows, say) is recorded without
running any Spark job.

Within a drop, steps run in dependency waves: the eight feed loads, then race results and
scored results, then the two standings. Steps of one wave touch different tables, so they
are submitted as concurrent Spark jobs; a weekly drop is small, and running its jobs side
by side keeps the executors busy instead of idling between many short jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from paddock.feeds import ALL_FEEDS, RESULTS
from paddock.operators.tables import create_layer, list_dirs, list_files, path_exists, table_exists, touch
from paddock.plans.ingest import ingest_feed, processed_counts, quarantine_drop
from paddock.plans.marts import MART_TABLES, refresh_calculated, refresh_race_results, refresh_standings
from paddock.plans.warehouse import Warehouse, row_count

STEPS = tuple(f"ingest_{s.table}" for s in ALL_FEEDS) + MART_TABLES
DROP_APPLIED = "_APPLIED"  # ledger marker of a drop whose every step is applied


def applied_drops(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Drops fully applied, ascending."""
    return sorted(d for d, step in applied_steps(spark, wh) if step == DROP_APPLIED)


def applied_steps(spark: SparkSession, wh: Warehouse) -> set[tuple[str, str]]:
    """(drop, step) pairs already applied; a few marker files per weekly drop."""
    return {(d, step) for d in list_dirs(spark, wh.ledger) for step in list_files(spark, f"{wh.ledger}/{d}")}


def _record(spark: SparkSession, wh: Warehouse, file_date: str, step: str) -> None:
    touch(spark, f"{wh.ledger}/{file_date}/{step}")


def record_applied(spark: SparkSession, wh: Warehouse, file_date: str) -> None:
    """Mark every step of a drop as applied, so that no refresh loads it."""
    for step in (*STEPS, DROP_APPLIED):
        _record(spark, wh, file_date, step)


def run_step(
    spark: SparkSession, wh: Warehouse, source, file_date: str, step: str, load_time: datetime, again: bool = False
) -> None:
    if step.startswith("ingest_"):
        spec = next(s for s in ALL_FEEDS if f"ingest_{s.table}" == step)
        rows = source.read(spec, file_date)
        with ThreadPoolExecutor(1) as beside:  # a drop that the load rejects has its quarantine too
            checks = [beside.submit(quarantine_drop, spark, wh, source, file_date)] if spec is RESULTS and rows is not None else []
            ingest_feed(spark, wh, spec, rows, load_time, again, file_date, source.row_count(spec, file_date))
        for check in checks:
            check.result()
    elif not source.has(RESULTS, file_date):
        return  # the drop wrote no results rows, so no mart row changes
    elif step == "race_results":
        refresh_race_results(spark, wh, file_date, load_time)
    elif step in ("driver_standings", "constructor_standings"):
        if table_exists(spark, wh.path("presentation", "race_results")):
            refresh_standings(spark, wh, file_date, step)
    elif step == "calculated_race_results":
        refresh_calculated(spark, wh, file_date, load_time)
    else:
        raise ValueError(step)


# Steps of a wave only depend on earlier waves.
WAVES = (
    tuple(f"ingest_{s.table}" for s in ALL_FEEDS),
    ("race_results", "calculated_race_results"),
    ("driver_standings", "constructor_standings"),
)


@dataclass
class _DropRun:
    """One drop on its way through the waves; steps in ``done`` are skipped, new ones recorded there."""

    spark: SparkSession
    wh: Warehouse
    source: object
    file_date: str
    steps: tuple[str, ...]
    done: set
    on_step: Callable[[str, str], None] | None = None
    parallel: int = 8
    again: bool = False
    load_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def _step(self, step: str) -> str:
        # Job descriptions are thread-local: every Spark job of this step carries its name.
        self.spark.sparkContext.setJobDescription(f"paddock {self.file_date} {step}")
        run_step(self.spark, self.wh, self.source, self.file_date, step, self.load_time, self.again)
        _record(self.spark, self.wh, self.file_date, step)
        return step

    def wave(self, wave: tuple[str, ...]) -> None:
        todo = [s for s in wave if s in self.steps and (self.file_date, s) not in self.done]
        if not todo:
            return
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel, len(todo)))) as pool:
            futures = [pool.submit(self._step, s) for s in todo]
            errors = []
            for f in futures:
                try:
                    step = f.result()
                except Exception as e:  # collect, then raise the first after the wave
                    errors.append(e)
                    continue
                self.done.add((self.file_date, step))
                if self.on_step:
                    self.on_step(self.file_date, step)
        if errors:
            raise errors[0]

    def finish(self) -> None:
        """The last wave, and the mark of a drop whose every step is applied."""
        self.wave(WAVES[-1])
        if all((self.file_date, s) in self.done for s in STEPS):
            _record(self.spark, self.wh, self.file_date, DROP_APPLIED)


def apply_drop(
    spark: SparkSession,
    wh: Warehouse,
    source,
    file_date: str,
    steps: tuple[str, ...] = STEPS,
    done: set | None = None,
    on_step: Callable[[str, str], None] | None = None,
    parallel: int = 8,
    again: bool = False,
) -> None:
    """Apply one drop through ``steps`` wave by wave, skipping those already in the ledger.

    A failing step fails the drop (its exception is raised) after the other steps of its
    wave finished; steps recorded before stay recorded, so a rerun resumes after them.
    """
    done = applied_steps(spark, wh) if done is None else done
    run = _DropRun(spark, wh, source, file_date, steps, done, on_step, parallel, again)
    for wave in WAVES[:-1]:
        run.wave(wave)
    run.finish()


def reload_drop(spark: SparkSession, wh: Warehouse, source, file_date: str) -> None:
    """Apply a drop once more through every step, as after a corrected delivery under an old date.

    The last write wins: its fact rows replace newer values of their keys, and its snapshots
    replace the later ones. Fact rows with a NULL key part are inserted again.
    """
    if file_date not in source.drops():
        raise ValueError(f"no drop of {file_date!r}")
    withdrawn = wh.withdrawn_drops(spark)
    if file_date in withdrawn:
        wh.note_withdrawn(spark, withdrawn - {file_date})
    apply_drop(spark, wh, source, file_date, done=set(), again=True)


def refresh_warehouse(
    spark: SparkSession,
    wh: Warehouse,
    source,
    steps: tuple[str, ...] = STEPS,
    until: str | None = None,
    on_step: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Apply every drop (up to ``until``) in date order, resuming after a stop.

    A drop's standings only read the race results, so the next drop's feeds load beside them; its own
    race results wait until they are done.

    Returns one row per stored table with its final row count.
    """
    for layer in ("raw", "processed", "presentation"):
        create_layer(spark, f"{layer}_{_tag(wh)}", f"{wh.root.rstrip('/')}/{layer}")
    done = applied_steps(spark, wh)
    with ThreadPoolExecutor(1) as beside:
        standings = None
        for file_date in source.drops():
            if until is not None and file_date > until:
                break
            run = _DropRun(spark, wh, source, file_date, steps, done, on_step)
            run.wave(WAVES[0])
            if standings:
                standings.result()
            run.wave(WAVES[1])
            standings = beside.submit(run.finish)
        if standings:
            standings.result()
    return warehouse_counts(spark, wh)


def warehouse_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row counts of the eight processed and four presentation tables."""
    out = processed_counts(spark, wh)
    for table in MART_TABLES:
        exists = path_exists(spark, wh.path("presentation", table) + "/_SUCCESS")
        out = out.unionByName(row_count(spark, table, wh.presentation(spark, table) if exists else None))
    return out


def _tag(wh: Warehouse) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in wh.root.rstrip("/").split("/")[-1])


def latest_drop(source) -> str:
    return source.drops()[-1]


def changed_rows(before: DataFrame, after: DataFrame, audit: tuple[str, ...]) -> DataFrame:
    """Distinct rows of ``after`` whose non-audit values are not among ``before``'s; more copies are no change."""
    cols = [c for c in after.columns if c not in audit]
    return after.select(*cols).subtract(before.select(*cols))
