"""DuckDB SQL stating what the leakage and dashboard jobs return, used to test them."""

from __future__ import annotations

from marquee.plans.layers_sql import (
    BRONZE_CTES,
    GOLD_OCCUPANCY_DAILY_SQL,
    GOLD_PAYMENT_PERFORMANCE_DAILY_SQL,
    GOLD_REVENUE_DAILY_SQL,
    SILVER_MOVIES_CTE,
    SILVER_THEATERS_CTE,
    current,
    dt,
    money,
    ts,
)

REVENUE_LEAKAGE_SQL = f"""
WITH {BRONZE_CTES}, {SILVER_THEATERS_CTE}, {SILVER_MOVIES_CTE},
paid AS (
  SELECT *, greatest(coalesce({money('transaction_amount')}, 0) - coalesce({money('refund_amount')}, 0), 0) AS collected
  FROM {current('b_payments', 'payments')} WHERE upper(trim(payment_status)) IN ('SUCCESS', 'REFUNDED')),
placed AS (
  SELECT p.collected, CASE
    WHEN {ts('p.payment_ts')} IS NULL OR NOT coalesce(p.transaction_amount >= 0, false) THEN 1
    WHEN b.booking_id IS NULL THEN 2
    WHEN s.show_id IS NULL THEN 3
    WHEN s.theater_id IS NULL OR s.theater_id NOT IN (SELECT theater_id FROM silver_theaters) THEN 4
    WHEN s.movie_id IS NULL OR s.movie_id NOT IN (SELECT movie_id FROM silver_movies) THEN 5
    WHEN {dt('s.show_date')} IS NULL OR NOT coalesce(s.available_seats > 0, false)
      OR NOT coalesce({ts('s.show_end_ts')} > {ts('s.show_start_ts')}, false) THEN 6
    WHEN b.customer_id IS NULL OR NOT coalesce(b.tickets_count BETWEEN 1 AND 10, false)
      OR NOT coalesce(b.net_amount >= 0, false) THEN 7
    WHEN p.payment_status NOT IN ('SUCCESS', 'REFUNDED') THEN 8
    ELSE 9 END AS step
  FROM paid p
  LEFT JOIN {current('b_bookings', 'bookings')} b ON b.booking_id = p.booking_id
  LEFT JOIN {current('b_shows', 'shows')} s ON s.show_id = b.show_id)
SELECT o.step, o.outcome, count(p.step) AS payments, coalesce(sum(p.collected), 0)::DOUBLE AS collected_amount
FROM (VALUES (1, 'payment_rejected'), (2, 'booking_unknown'), (3, 'show_unknown'), (4, 'theater_missing'),
      (5, 'movie_missing'), (6, 'show_rejected'), (7, 'booking_rejected'), (8, 'status_not_exact'), (9, 'published')) o(step, outcome)
LEFT JOIN placed p ON p.step = o.step GROUP BY o.step, o.outcome
"""

EXECUTIVE_DASHBOARD_SQL = f"""
WITH revenue AS (
  SELECT date_trunc('month', booking_date)::DATE AS month, sum(bookings_count)::BIGINT AS bookings, sum(tickets_sold)::BIGINT AS tickets_sold,
         sum({money('realized_revenue')}) AS realized_revenue, sum({money('refund_amount')}) AS refund_amount
  FROM ({GOLD_REVENUE_DAILY_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1),
payments AS (
  SELECT date_trunc('month', payment_date)::DATE AS month, sum(failed_payments) * 100 / sum(payment_attempts) AS payment_failure_pct
  FROM ({GOLD_PAYMENT_PERFORMANCE_DAILY_SQL}) WHERE payment_date IS NOT NULL GROUP BY 1),
seats AS (
  SELECT date_trunc('month', show_date)::DATE AS month, sum(booked_seats) * 100 / sum(total_capacity) AS occupancy_pct
  FROM ({GOLD_OCCUPANCY_DAILY_SQL}) WHERE show_date IS NOT NULL GROUP BY 1)
SELECT month, r.bookings, r.tickets_sold, r.realized_revenue::DOUBLE AS realized_revenue, r.refund_amount::DOUBLE AS refund_amount,
       (r.realized_revenue - b.realized_revenue)::DOUBLE * 100 / nullif(b.realized_revenue, 0)::DOUBLE AS revenue_change_pct,
       payment_failure_pct, occupancy_pct
FROM (SELECT month FROM revenue UNION SELECT month FROM payments UNION SELECT month FROM seats)
LEFT JOIN revenue r USING (month) LEFT JOIN payments USING (month) LEFT JOIN seats USING (month)
LEFT JOIN revenue b ON b.month = (month - INTERVAL 1 MONTH)::DATE
"""
