import pytest

from sunledger.plans.stages import JobFailed, run_stages


class FakeJob:
    """A job with three stages by default that records stage runs and can inject failures."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.runs = ""

    def run(self, failing: str = "", names: str = "abc", **options):
        def run_stage(name):
            self.runs += name
            if name in failing:
                raise OSError("disk full")

        stages = {name: lambda name=name: run_stage(name) for name in names}
        self.report = run_stages(self.spark, self.folder, stages, **options)
        return [outcome.status for outcome in self.report.stages]


@pytest.fixture
def job(spark, tmp_path):
    return FakeJob(spark, tmp_path)


def test_run_stops_at_first_failure(job):
    assert job.run(failing="b") == ["done", "failed"]
    with pytest.raises(JobFailed, match="stage b failed"):
        job.report.raise_on_failure()


def test_keep_going_runs_remaining_stages_and_reports_failure(job):
    assert job.run(failing="a", keep_going=True) == ["failed", "done", "done"]
    assert not job.report.ok


def test_resume_skips_completed_stages(job):
    assert job.run(stop_before="b") == ["done", "stopped"]
    assert not job.report.ok
    assert job.run(failing="c", resume=True) == ["kept", "done", "failed"]
    assert job.run(resume=True) == ["kept", "kept", "done"]
    assert job.report.ok and job.runs == "abcc"


def test_resume_reruns_stages_completed_after_failure(job):
    job.run(failing="b", keep_going=True)
    assert job.run(resume=True) == ["kept", "done", "done"]


def test_no_stages_are_skipped_after_completed_run_or_without_resume(job):
    job.run()
    assert job.run(resume=True, stop_before="c") == ["done", "done", "stopped"]
    assert job.run() == ["done", "done", "done"]


def test_running_stage_invalidates_downstream_stages(job):
    assert job.run(names="bc", stop_before="c") == ["done", "stopped"]
    assert job.run(resume=True) == ["done", "done", "done"]


def test_failed_stage_invalidates_downstream_stages(job):
    job.run(names="bc", stop_before="c")
    job.run(failing="a", resume=True)
    assert job.run(names="bc", resume=True) == ["done", "done"]
