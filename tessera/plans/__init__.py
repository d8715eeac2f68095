"""The named jobs, grouped by the table they mainly read.

``catalog()`` lists every job: a public function of ``(spark, tables_dir)``
returning a DataFrame, defined in one of the plan modules.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = ("auction", "bidding", "housing", "screening", "flowers", "dates", "categories", "tables",
           "ingest", "prices")


def catalog() -> dict[str, Callable]:
    """Job name -> function, for every job of every plan module."""
    jobs: dict[str, Callable] = {}
    for name in MODULES:
        module = importlib.import_module(f"{__name__}.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if (list(sig.parameters)[:2] == ["spark", "tables_dir"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                jobs[attr] = fn
    return jobs
