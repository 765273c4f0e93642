from threading import Barrier

from fleetprint.session import run_concurrently


def test_runs_eight_jobs_concurrently(spark):
    start_barrier = Barrier(8, timeout=30)

    def job(item):
        start_barrier.wait()
        return -item

    assert run_concurrently(spark, job, range(8)) == [-item for item in range(8)]
