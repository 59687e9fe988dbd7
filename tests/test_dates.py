"""Times without a zone give the same results in every session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import elapsed_days
from quayside.sources.sinks import csv_line


def test_midnight_that_a_zone_skips(spark):
    # São Paulo had no midnight on this day, because its clocks went forward.
    start, end = dt.datetime(2017, 10, 10, 12), dt.datetime(2017, 10, 15)
    rows = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        days, line = rows.select(elapsed_days(F.col("a"), F.col("b")), csv_line(rows)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (str(days), line) == ("4.50", "2017-10-10 12:00:00,2017-10-15 00:00:00")
