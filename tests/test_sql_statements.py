"""Every job that has a SQL statement of its result matches DuckDB on the same tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tessera.plans
from duckdb_compare import assert_matches
from tessera.plans import housing


def _statements():
    found = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(module, job):
                    found.append((info.name, job, attr))
    return found


STATEMENTS = _statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,attr", STATEMENTS, ids=[j for _, j, _ in STATEMENTS])
def test_job_matches_statement(spark, module, job, attr, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(f"tessera.plans.{module}")
    result = getattr(mod, job)(spark, tables_dir)
    assert_matches(result, getattr(mod, attr), tables_dir, rel=1e-7)


def test_a_callers_view_survives_a_job_in_sql(spark, sf0001):
    spark.range(3).createOrReplaceTempView("housing_tracts")
    assert housing.tracts_zn_over_5(spark, sf0001).count() > 3
    assert spark.table("housing_tracts").count() == 3
    spark.catalog.dropTempView("housing_tracts")
