"""Building small feed tables by hand for tests.

Rows are dicts; missing fields are NULL.  Every row gets a ``source_file``
and ``landed_at`` unless it sets its own.  The values are made up for the
tests and describe no real theater, customer or payment.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marquee.schemas import BY_ENTITY

LANDED = dt.datetime(2025, 7, 1, 6, 0)


def theater(tid="TH1", **kw):
    row = dict(theater_id=tid, theater_name=f"Screen {tid}", city="Mumbai", state="Maharashtra",
               screens_count=4, seat_capacity=400, opened_on="2019-01-01", is_active=True,
               updated_at="2025-06-01T00:00:00")
    row.update(kw)
    return row


def movie(mid="MV1", **kw):
    row = dict(movie_id=mid, title=f"Film {mid}", genre="Drama", language="Hindi", duration_mins=120,
               certification="U", release_date="2025-05-01", imdb_rating=7.0, movie_format="2D",
               distributor="Acme", updated_at="2025-06-01T00:00:00")
    row.update(kw)
    return row


def customer(cid="CU1", **kw):
    row = dict(customer_id=cid, full_name="Test Person", email=f"{cid.lower()}@example.com",
               phone="9000000001", city="Mumbai", state="Maharashtra", loyalty_tier="Gold",
               marketing_opt_in=True, signup_ts="2024-01-01T00:00:00", birth_year=1990,
               updated_at="2025-06-01T00:00:00")
    row.update(kw)
    return row


def show(sid="SH1", **kw):
    row = dict(show_id=sid, theater_id="TH1", screen_id="SCR01", movie_id="MV1", show_date="2025-07-05",
               show_start_ts="2025-07-05T19:00:00", show_end_ts="2025-07-05T21:30:00", show_format="2D",
               show_language="Hindi", base_price=200.0, available_seats=100, show_status="SCHEDULED",
               updated_at="2025-06-20T00:00:00")
    row.update(kw)
    return row


def booking(bid="BK1", **kw):
    row = dict(booking_id=bid, customer_id="CU1", show_id="SH1", theater_id="TH1", movie_id="MV1",
               booked_at="2025-07-01T10:00:00", tickets_count=2, gross_amount=400.0, discount_amount=0.0,
               convenience_fee=50.0, net_amount=450.0, booking_status="CONFIRMED", booking_channel="app",
               coupon_code=None, customer_city="Mumbai", movie_genre="Drama", updated_at="2025-07-01T10:05:00",
               referral_code=None)
    row.update(kw)
    return row


def payment(pid="PY1", bid="BK1", **kw):
    row = dict(payment_id=pid, booking_id=bid, payment_ts="2025-07-01T10:03:00", payment_method="UPI",
               gateway_name="GW1", payment_status="SUCCESS", transaction_amount=450.0, refund_amount=0.0,
               gateway_latency_ms=300, retry_count=0, payment_reference=f"REF{pid}",
               updated_at="2025-07-01T10:04:00", chargeback_reason=None)
    row.update(kw)
    return row


def write_feeds(spark, feeds: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write one Parquet feed table per entity (empty when not given) and return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="feeds-")
    for entity, spec in BY_ENTITY.items():
        rows = []
        for r in feeds.get(entity, []):
            full = {c: r.get(c) for c in spec.columns}
            full["source_file"] = r.get("source_file", f"landing/{entity}/f1.json")
            full["landed_at"] = r.get("landed_at", LANDED)
            rows.append(tuple(full[c] for c in spec.columns + ["source_file", "landed_at"]))
        spark.createDataFrame(rows, spec.feed_schema()).write.mode("overwrite").parquet(
            os.path.join(folder, f"{spec.feed}.parquet")
        )
    return folder


def base(**overrides) -> dict[str, list[dict]]:
    """One valid theater, movie, customer, show, booking and payment."""
    feeds = {
        "theaters": [theater()],
        "movies": [movie()],
        "customers": [customer()],
        "shows": [show()],
        "bookings": [booking()],
        "payments": [payment()],
    }
    feeds.update(overrides)
    return feeds
