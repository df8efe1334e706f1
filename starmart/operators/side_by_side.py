"""Run Spark jobs that don't need each other at the same time.

A job's last tasks, its planning and its commit leave most cores idle; another job can use them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

#: More jobs at a time would share the executors' memory in too small parts.
JOBS = 4


def side_by_side(jobs: Sequence[Callable[[], object]]) -> None:
    """Run all `jobs`, a few at a time. If any fail, the first one's error is raised once all have ended."""
    with ThreadPoolExecutor(JOBS) as pool:
        running = [pool.submit(job) for job in jobs]
    for job in running:
        job.result()
