"""Make the functions of a module travel with the tasks that run them.

Python code that runs on executors (pandas UDFs, grouped-map and stateful
functions) is normally pickled by reference, which needs the package
installed on every executor. Registering the module with cloudpickle ships its
functions by value instead, so a job also works when the package is only on
the driver (a notebook, ``spark-submit`` without ``--py-files``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
