"""Make the library's Python task code travel with the tasks.

Functions that run inside Python workers (Arrow UDFs, pandas state functions)
are pickled by value rather than by module reference, so executors need not
have this package installed.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    """Pickle functions of ``module`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(module)
