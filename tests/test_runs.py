import pytest

from skyledger.plans.runs import run_stages
from skyledger.sources.locations import Location
from tests.support import SimulatedJobFailure


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(fail_at=None, **options) -> str:
        """Run stages a, b and c, and return the concatenated names of the stages that started."""
        started_stages = []

        def run_stage(name):
            started_stages.append(name)
            if name == fail_at:
                raise SimulatedJobFailure

        stages = {name: lambda name=name: run_stage(name) for name in "abc"}
        try:
            run_stages(Location(spark, tmp_path), stages, **options)
        except SimulatedJobFailure:
            pass
        return "".join(started_stages)

    return run_pipeline


def test_failed_run_resumes_and_completed_run_restarts(run):
    assert [run(fail_at="b"), run(fail_at="c"), run(), run()] == [
        "ab",
        "bc",
        "c",
        "abc",
    ]


def test_changed_settings_restart_from_first_stage(run):
    assert [run(fail_at="b", settings=1), run(settings=2)] == ["ab", "abc"]


def test_disabling_resume_discards_failed_run_progress(run):
    assert [run(fail_at="c"), run(fail_at="a", resume=False), run()] == [
        "abc",
        "a",
        "abc",
    ]
