"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import TypeVar

from pyspark import InheritableThread

T = TypeVar("T")


def run_concurrently(*steps: Callable[[], T]) -> Sequence[T]:
    """Run the steps concurrently to improve cluster utilization, and return their results in input order.

    Each inherits the caller's job group and scheduler pool. If one fails, its error is raised after all have finished.
    """

    def run_step(step: Callable[[], T], future: Future) -> None:
        try:
            future.set_result(step())
        except BaseException as error:
            future.set_exception(error)

    futures = [Future() for _ in steps]
    threads = [InheritableThread(run_step, args=pair) for pair in zip(steps, futures)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]
