"""Run a job's stages in order, with completion markers so that an interrupted run can resume."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from skyledger.sources.locations import Location

log = logging.getLogger(__name__)

_RUNS_DIR = "_runs"


def compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of an input.

    For a directory listing, the checksum covers the file names, sizes and modification times.
    """
    return tuple(
        df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(28,0)))").first()
    )


def run_stages(
    root: Location,
    stages: Mapping[str, Callable[[], object]],
    settings: object = None,
    resume: bool = True,
) -> None:
    """Run the stages in order, writing a completion marker under ``root`` after each one.

    If the latest run was interrupted and had the same ``settings``, it resumes from its first
    unfinished stage, unless ``resume`` is false. The settings should include a fingerprint of each
    input (see ``compute_fingerprint``). Every stage must be idempotent.
    """
    start_marker = f"started-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"
    run_dir = _get_latest_run_dir(root)
    if (
        not (resume and (run_dir / start_marker).exists())
        or (run_dir / "finished").exists()
    ):
        run_dir = root / _RUNS_DIR / str(int(run_dir.name) + 1)
        (run_dir / start_marker).write()
    for name, stage in stages.items():
        if (run_dir / name).exists():
            log.info("stage %s was finished before", name)
        else:
            log.info("stage %s starts", name)
            stage()
            (run_dir / name).write()
    (run_dir / "finished").write()


def require_finished(root: Location) -> None:
    """Raise if the latest run under ``root`` is unfinished, as its tables may be inconsistent."""
    run_dir = _get_latest_run_dir(root)
    if run_dir.exists() and not (run_dir / "finished").exists():
        raise RuntimeError(f"the rebuild of {root} is unfinished; run it again first")


def _get_latest_run_dir(root: Location) -> Location:
    return root / _RUNS_DIR / max((root / _RUNS_DIR).names(), key=int, default="0")
