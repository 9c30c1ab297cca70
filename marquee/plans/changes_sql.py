"""DuckDB SQL stating which rows of the booking fact changed, used to test the job."""

from __future__ import annotations

from marquee.plans.layers_sql import SILVER_CHAIN
from marquee.plans.silver import BOOKING_COLUMNS

EARLIER_CHAIN = SILVER_CHAIN.replace("_feed WHERE ", "_feed WHERE landed_at < TIMESTAMP '2026-06-01' AND ")
DIFFERING = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in BOOKING_COLUMNS)

BOOKING_CHANGES_SQL = f"""WITH before AS (WITH {EARLIER_CHAIN} SELECT *, true AS here FROM silver_bookings),
after AS (WITH {SILVER_CHAIN} SELECT *, true AS here FROM silver_bookings),
both_sides AS (
  SELECT coalesce(a.booking_id, b.booking_id) AS booking_id, coalesce(a.payment_id, b.payment_id) AS payment_id,
         b.here AS was, a.here AS is_now, list_filter([{DIFFERING}], lambda x: x IS NOT NULL) AS differing,
         b.realized_revenue AS revenue_before, a.realized_revenue AS revenue_after
  FROM before b FULL JOIN after a ON a.booking_id = b.booking_id AND a.payment_id IS NOT DISTINCT FROM b.payment_id)
SELECT booking_id, payment_id, CASE WHEN was IS NULL THEN 'insert' WHEN is_now IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN was AND is_now THEN differing ELSE [] END AS changed_columns, revenue_before, revenue_after
FROM both_sides WHERE was IS NULL OR is_now IS NULL OR len(differing) > 0
"""
