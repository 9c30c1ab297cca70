"""Changes of the booking fact: applied to the earlier state they give the later one."""

from __future__ import annotations

import datetime as dt
import re

from marquee.plans.changes import apply_changes, booking_changes
from marquee.plans.conformed import Conformed

from feedkit import base, booking, payment, show, write_feeds
from oracle import spark_rows

LATER = {"source_file": "later.json", "landed_at": dt.datetime(2026, 6, 2)}


def test_changes_lead_from_one_state_to_the_other(spark):
    folder = write_feeds(spark, base(
        shows=[show("SH1"), show("SH2"), show("SH2", show_status="CANCELLED", updated_at="2026-06-01T00:00:00", **LATER)],
        bookings=[booking("BK1"), booking("BK2", show_id="SH2"), booking("BK3"), booking("BK4", **LATER)],
        payments=[payment("PY1", booking_id="BK3"), payment("PY2", booking_id="BK1", **LATER)],
    ))
    before, after = Conformed(spark, folder, landed_before="2026-06-01").bookings, Conformed(spark, folder).bookings
    changes = booking_changes(before, after)
    found = {(r["booking_id"], r["payment_id"]): (r["change_type"], r["changed_columns"]) for r in changes.collect()}
    assert found == {
        ("BK1", None): ("delete", []),
        ("BK1", "PY2"): ("insert", []),
        ("BK2", None): ("update", ["show_status"]),
        ("BK4", None): ("insert", []),
    }
    assert spark_rows(apply_changes(before, changes)) == spark_rows(after)
    assert booking_changes(after, after).isEmpty()
    assert booking_changes(after.limit(0), after.limit(0)).isEmpty()


def test_states_are_compared_without_dealing_their_rows_out_anew(spark):
    folder = write_feeds(spark, base(bookings=[booking("BK1")], payments=[payment("PY1", booking_id="BK1")]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = booking_changes(Conformed(spark, folder, landed_before="2026-06-01").bookings, Conformed(spark, folder).bookings)
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    # Each row is sent by the one id that a version choice or lookup needs, never by booking and payment together.
    assert keys and not [k for k in keys if "," in k]
