"""Hour and date labels are UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glowcart.functions.timefmt import hour_label, iso_local_time, utc_date, utc_hour_label


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin", "Asia/Kolkata"])
def test_labels_ignore_the_session_zone(spark, zone):
    # Instants around the 2026 daylight-saving changes of New York and Berlin.
    utc = dt.timezone.utc
    instants = [
        dt.datetime(2026, 3, 8, 7, 30, tzinfo=utc),
        dt.datetime(2026, 3, 8, 2, 4, tzinfo=utc),
        dt.datetime(2026, 3, 29, 1, 15, tzinfo=utc),
        dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=utc),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, ts) for i, ts in enumerate(instants)], "i int, ts timestamp")
        got = {
            r["i"]: (r["h"], r["d"], r["e"])
            for r in df.select(
                "i",
                utc_hour_label(F.col("ts")).alias("h"),
                utc_date(F.col("ts")).alias("d"),
                hour_label(iso_local_time(F.lit("2026-03-08T02:30:00.5"))).alias("e"),
            ).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for i, ts in enumerate(instants):
        assert got[i] == (ts.strftime("%Y%m%d%H"), ts.date(), "2026030802")
