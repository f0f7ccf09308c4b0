"""Jobs that render dates or take UTC days give the same rows whatever the
session time zone."""

import pytest

from resinbook import jobs

DATED_JOBS = ["invoice_register", "quotation_register", "quotation_search", "payment_history", "notification_feed",
              "gallery_published", "quotation_intake", "invoice_duplicate", "payment_posting"]


@pytest.mark.parametrize("name", DATED_JOBS)
def test_same_rows_in_another_zone(spark, sf001, name):
    utc = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
