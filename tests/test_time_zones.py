"""Results do not depend on the session time zone: times are parsed and split in UTC."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.plans import devices, forecasting, links


def _rows(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields if f.name != "ingested_at_ts"]
    return sorted(tuple(map(str, r)) for r in df.select(*cols).collect())


def test_jobs_agree_across_session_time_zones(spark, small):
    jobs = [links.clean_link_events, devices.normalized_reading_times, devices.regional_network_energy,
            lambda s, d: forecasting.build_features(links.gold_frame(s, d), None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(job(spark, small)) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [_rows(job(spark, small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
