"""Jobs over instants give the same answers whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import auction, dates, ingest


def _comparable(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", [auction.late_bid_report, ingest.bid_stream_hourly_counts,
                                 ingest.bid_log_typed_load, dates.date_pair_days],
                         ids=lambda f: f.__name__)
def test_same_answer_in_another_time_zone(spark, odd, job):
    utc = _comparable(job(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = _comparable(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
