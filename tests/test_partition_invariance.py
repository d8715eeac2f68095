"""Jobs give the same result when a table is a folder of many shuffled files."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import auction, flowers, housing, screening, tables
from tessera.sources.tables import RAW_TABLES


@pytest.fixture(scope="module")
def split_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="tessera-split-tables-")
    for name in RAW_TABLES:
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        df.repartition(7, F.rand(11)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def _rows(df):
    return sorted((tuple(_value(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [
    housing.housing_quartiles, housing.housing_impute_median_mode, housing.housing_keyed_sample,
    housing.housing_glm_coefficients, tables.string_column_modes, tables.column_profiles,
    auction.bidder_max_price, auction.auction_closing_summary, auction.bidder_activity_summary,
    flowers.flower_partition_null_counts, screening.screening_ks_by_class,
], ids=lambda f: f.__name__)
def test_same_result_on_split_tables(spark, odd, split_tables, job):
    assert _rows(job(spark, split_tables)) == _rows(job(spark, odd))
