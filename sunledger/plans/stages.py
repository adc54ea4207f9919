"""Run a job's stages in order, report each outcome and resume interrupted runs."""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sunledger.sources.folders import read_marker, tidy, write_note

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job ends without completing all of its stages."""


@dataclass(frozen=True)
class StageOutcome:
    """A stage's result: ``done``, ``failed``, ``stopped`` or ``kept`` (reused from an earlier run)."""

    name: str
    status: str
    seconds: float = 0.0
    error: Exception | None = None

    @property
    def ok(self) -> bool:
        """Whether the stage completed, in this run or an earlier one."""
        return self.status in ("done", "kept")


@dataclass(frozen=True)
class RunReport:
    """The outcomes of the stages that a run reached."""

    stages: tuple[StageOutcome, ...]

    @property
    def ok(self) -> bool:
        """Whether every stage completed successfully."""
        return all(stage.ok for stage in self.stages)

    def raise_on_failure(self) -> None:
        """Raise :class:`JobFailed` for the first stage that did not complete."""
        for stage in self.stages:
            if not stage.ok:
                raise JobFailed(f"stage {stage.name} {stage.status}") from stage.error


def run_stages(
    spark: SparkSession,
    folder: str,
    stages: Mapping[str, Callable[[], object]],
    *,
    resume: bool = False,
    keep_going: bool = False,
    stop_before: str | None = None,
) -> RunReport:
    """Run the stages in order, tracking progress in ``folder``. Each stage must be idempotent.

    The run stops at the ``stop_before`` stage, or at the first failure unless ``keep_going`` is
    set. With ``resume``, stages completed by an interrupted run are skipped unless an upstream
    stage has to run.
    """
    progress_path = f"{folder}/_progress"
    completed_stages = (
        json.loads(read_marker(spark, progress_path) or "[]") if resume else []
    )
    write_note(spark, progress_path, json.dumps(completed_stages))
    outcomes = []
    for name, stage in stages.items():
        if name == stop_before:
            outcome = StageOutcome(name, "stopped")
        elif name in completed_stages:
            outcome = StageOutcome(name, "kept")
        else:
            completed_stages = [
                previous.name
                for previous in outcomes
                if previous.name in completed_stages
            ]
            write_note(spark, progress_path, json.dumps(completed_stages))
            outcome = _run_stage(name, stage)
        outcomes.append(outcome)
        log.info("stage %s: %s after %.1f s", name, outcome.status, outcome.seconds)
        if all(previous.ok for previous in outcomes):
            completed_stages = sorted({*completed_stages, name})
            write_note(spark, progress_path, json.dumps(completed_stages))
        elif outcome.status == "stopped" or not keep_going:
            break
    report = RunReport(tuple(outcomes))
    if report.ok:
        write_note(spark, progress_path, "")
    return report


def _run_stage(name: str, stage: Callable[[], object]) -> StageOutcome:
    start_time = time.monotonic()
    try:
        with tidy():
            stage()
    except Exception as error:
        log.exception("stage %s failed", name)
        return StageOutcome(name, "failed", time.monotonic() - start_time, error)
    return StageOutcome(name, "done", time.monotonic() - start_time)
