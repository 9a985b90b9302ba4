"""Serialize NumPy code for use on the executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def register_for_pickling(*functions: Callable[..., object]) -> None:
    """Register the modules of `functions`, including their helpers, to be pickled by value.

    This lets executors run the functions without having this package installed.
    """
    for function in functions:
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
