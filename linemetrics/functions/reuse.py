"""Memoization of column expressions for reuse across query plans."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reused(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize ``build``, keyed by its hashable arguments and the active SparkContext.

    Every column operation is a round trip to the JVM, and a streaming job rebuilds its plans
    for each micro-batch. Columns are immutable and not bound to a DataFrame, so they are safe
    to share.
    """

    @cache
    def cached_build(context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
