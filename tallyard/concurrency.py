"""Running independent Spark jobs at the same time, and sharing results between them."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent actions together, so that small jobs fill the gaps of large ones.

    Returns their results in order. A failure is raised once all of them have ended.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run `action` on all items concurrently, and map each item to its result."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )


def computed_once(compute: Callable[[Any], Any]) -> property:
    """Like `functools.cached_property`, but a second thread waits for the first one's result."""
    slot = f"_once_{compute.__name__}"

    @wraps(compute)
    def get(owner: Any) -> Any:
        claim: Future = Future()
        result = vars(owner).setdefault(slot, claim)
        if result is claim:
            try:
                claim.set_result(compute(owner))
            except BaseException as error:
                claim.set_exception(error)
        return result.result()

    return property(get)
