"""DuckDB SQL stating what the watchlist jobs return, used to test them."""

from __future__ import annotations

from marquee.plans.layers_sql import SILVER_CHAIN, money
from marquee.plans.reports_sql import IDENTITY_CLUSTERS_SQL

GATEWAY_DAILY_SLA_SQL = f"""WITH {SILVER_CHAIN}
SELECT payment_date, gateway_name, count(*) AS payments, count(gateway_latency_ms) AS measured_payments,
       100.0 * count(*) FILTER (WHERE gateway_latency_ms < 2000) / nullif(count(gateway_latency_ms), 0) AS within_target_pct,
       100.0 * count(*) FILTER (WHERE payment_status = 'SUCCESS' AND retry_count = 0) / count(*) AS retry_free_success_pct
FROM silver_payments GROUP BY ALL
"""

MOVIE_RELEASE_CURVE_SQL = f"""WITH {SILVER_CHAIN},
curve AS (SELECT m.movie_id, any_value(m.title) AS title, CAST(datediff('day', m.release_date, s.show_date) AS INTEGER) AS days_since_release,
                 CAST(sum(b.tickets_count) AS BIGINT) AS tickets
          FROM silver_bookings b JOIN silver_shows s USING (show_id) JOIN silver_movies m ON m.movie_id = s.movie_id
          WHERE b.is_successful_booking = 1 GROUP BY m.movie_id, days_since_release)
SELECT *, CAST(sum(tickets) OVER (PARTITION BY movie_id ORDER BY days_since_release) AS BIGINT) AS cumulative_tickets,
       sum(tickets) OVER (PARTITION BY movie_id ORDER BY days_since_release) / sum(tickets) OVER (PARTITION BY movie_id) AS cumulative_share
FROM curve
"""

CUSTOMER_CHURN_RISK_SQL = f"""WITH {SILVER_CHAIN},
days AS (SELECT DISTINCT customer_id, booking_date FROM silver_bookings
         WHERE is_successful_booking = 1 AND booking_date IS NOT NULL AND customer_id IS NOT NULL),
gaps AS (SELECT *, datediff('day', lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date), booking_date) AS gap FROM days),
habits AS (SELECT customer_id, max(booking_date) AS last_paid_date, CAST(median(gap) AS DOUBLE) AS typical_gap_days,
                  CAST(datediff('day', max(booking_date), (SELECT max(booking_date) FROM silver_bookings)) AS INTEGER) AS days_since_last
           FROM gaps GROUP BY customer_id),
revenue AS (SELECT customer_id, CAST(sum({money('realized_revenue')}) AS DOUBLE) AS realized_revenue FROM silver_bookings GROUP BY customer_id)
SELECT h.*, days_since_last / typical_gap_days AS overdue_ratio, realized_revenue, marketing_opt_in
FROM habits h JOIN revenue USING (customer_id) LEFT JOIN silver_customers c USING (customer_id)
WHERE days_since_last > typical_gap_days
"""

REFUNDS_OWED_SQL = f"""WITH {SILVER_CHAIN}
SELECT payment_id, booking_id, customer_id, show_id, payment_ts,
       CASE WHEN show_status = 'CANCELLED' THEN 'show_cancelled' ELSE 'booking_cancelled' END AS reason,
       CAST(realized_revenue AS DOUBLE) AS owed_amount,
       CAST(datediff('day', CAST(payment_ts AS DATE), (SELECT max(CAST(payment_ts AS DATE)) FROM silver_bookings)) AS INTEGER) AS days_held
FROM silver_bookings WHERE realized_revenue > 0 AND (show_status = 'CANCELLED' OR booking_status = 'CANCELLED')
"""

CAMPAIGN_AUDIENCE_SQL = f"""WITH {SILVER_CHAIN},
clusters AS ({IDENTITY_CLUSTERS_SQL}),
records AS (SELECT cluster_id, customer_id, marketing_opt_in FROM clusters JOIN silver_customers USING (customer_id)),
willing AS (SELECT cluster_id, min(customer_id) FILTER (WHERE marketing_opt_in) AS invited FROM records
            GROUP BY cluster_id HAVING bool_or(marketing_opt_in) AND NOT bool_or(marketing_opt_in IS FALSE))
SELECT m.movie_id, w.invited AS customer_id, count(DISTINCT b.booking_id) AS paid_bookings, max(b.booking_date) AS last_booking_date
FROM silver_movies m JOIN silver_bookings b ON b.genre = m.genre AND b.language = m.language
JOIN records r ON r.customer_id = b.customer_id JOIN willing w ON w.cluster_id = r.cluster_id
WHERE m.release_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND b.is_successful_booking = 1 AND b.booking_date < DATE '2026-06-01'
GROUP BY m.movie_id, w.cluster_id, w.invited
"""
