"""Serialization of Python helpers that run on executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Helper = TypeVar("Helper", bound=Callable)


def shipped(helper: Helper) -> Helper:
    """Pickle the helper's module by value, so executors do not need this package installed.

    The helper may use NumPy, pandas, Arrow and anything defined in its own module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    return helper
