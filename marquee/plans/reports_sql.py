"""DuckDB SQL stating what the report and analytics jobs return, used to test them.

Queries over the feed tables (registered as views under their names); those
over the conformed tables reuse the silver CTE chain of ``layers_sql``.
"""

from __future__ import annotations

from marquee.plans.layers_sql import (
    DATE_RE,
    SHOW_TOTALS_CTE,
    SILVER_CHAIN,
    TS_RE,
    current,
    money,
    over_silver,
    pct,
    r2,
    ratio,
)
from marquee.schemas import FEEDS


def _bad_ts(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT coalesce(regexp_matches({c}, {TS_RE}) AND try_cast({c} AS TIMESTAMP) IS NOT NULL, false))"


def _bad_date(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT coalesce(regexp_matches({c}, {DATE_RE}) AND try_cast({c} AS DATE) IS NOT NULL, false))"


def _unparseable_part(spec) -> str:
    parts = []
    for col in spec.date_columns + spec.time_columns:
        bad = _bad_date(col) if col in spec.date_columns else _bad_ts(col)
        parts.append(
            f"SELECT '{spec.feed}' AS feed, '{col}' AS column_name, count({col}) AS non_null, "
            f"count(*) FILTER (WHERE {bad}) AS unparseable, count(*) FILTER (WHERE {col} IS NULL) AS null_values "
            f"FROM {spec.feed}"
        )
    return "\nUNION ALL\n".join(parts)


UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(_unparseable_part(s) for s in FEEDS)

_REFS = [
    ("show_feed", "shows", "theater_id", "theater_feed", "theater_id"),
    ("show_feed", "shows", "movie_id", "movie_feed", "movie_id"),
    ("booking_feed", "bookings", "show_id", "show_feed", "show_id"),
    ("booking_feed", "bookings", "customer_id", "customer_feed", "customer_id"),
    ("booking_feed", "bookings", "theater_id", "theater_feed", "theater_id"),
    ("booking_feed", "bookings", "movie_id", "movie_feed", "movie_id"),
    ("payment_feed", "payments", "booking_id", "booking_feed", "booking_id"),
]


def _orphan_part(child, entity, ref, parent, pkey) -> str:
    key = {"shows": "show_id", "bookings": "booking_id", "payments": "payment_id"}[entity]
    cur = current(f"(SELECT * FROM {child} WHERE {key} IS NOT NULL)", entity)
    return (
        f"SELECT '{child}' AS child_feed, '{ref}' AS ref_column, '{parent}' AS parent_feed, count(*) AS child_rows, "
        f"count(*) FILTER (WHERE c.{ref} IS NULL) AS null_refs, "
        f"count(*) FILTER (WHERE c.{ref} IS NOT NULL AND c.{ref} NOT IN "
        f"(SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS unresolved FROM {cur} c"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_part(*r) for r in _REFS)


def _dup_part(spec) -> str:
    payload = ", ".join(spec.columns)
    return f"""
SELECT '{spec.feed}' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE {spec.key} IS NULL) AS null_keys,
       count(DISTINCT {spec.key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {spec.key} FROM (SELECT DISTINCT {payload} FROM {spec.feed})
          WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) >= 2)) AS keys_with_versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.feed})) AS exact_duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.feed}))
         - (SELECT count(*) FROM (SELECT DISTINCT {payload} FROM {spec.feed})) AS redelivered_rows
FROM {spec.feed}"""


DUPLICATE_VERSIONS_SQL = "\nUNION ALL\n".join(_dup_part(s) for s in FEEDS)


def _late_part(spec) -> str:
    t = f"(CASE WHEN regexp_matches(updated_at, {TS_RE}) THEN try_cast(updated_at AS TIMESTAMP) END)"
    return f"""
SELECT '{spec.feed}' AS feed, count(*) AS rows, count(ts) AS timed_rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 24 * 3600000000) AS late_rows,
       max((epoch_us(landed_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours,
       (SELECT count(DISTINCT a.k) FROM (SELECT {spec.key} AS k, {t} AS ts, landed_at FROM {spec.feed}) a
          JOIN (SELECT {spec.key} AS k, {t} AS ts, landed_at FROM {spec.feed}) b
          ON a.k = b.k AND a.ts < b.ts AND a.landed_at > b.landed_at) AS out_of_order_keys
FROM (SELECT {t} AS ts, landed_at FROM {spec.feed})"""


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(_late_part(s) for s in FEEDS)

_CODES = [
    ("booking_feed", "booking_status", ["CONFIRMED", "PENDING", "CANCELLED"]),
    ("booking_feed", "booking_channel", ["app", "mobile_web", "desktop_web", "partner_wallet"]),
    ("payment_feed", "payment_status", ["SUCCESS", "FAILED", "REFUNDED", "PENDING"]),
    ("show_feed", "show_status", ["SCHEDULED", "COMPLETED", "CANCELLED"]),
    ("customer_feed", "loyalty_tier", ["Bronze", "Silver", "Gold", "Platinum"]),
]


def _codes_part(feed, col, codes) -> str:
    lst = ", ".join(f"'{c}'" for c in codes)
    canon = " ".join(f"WHEN lower(trim({col}, ' \t\n\r')) = '{c.lower()}' THEN '{c}'" for c in codes)
    return (
        f"SELECT '{feed}' AS feed, '{col}' AS column_name, {col} AS value, count(*) AS rows, "
        f"CASE {canon} END AS canonical_value FROM {feed} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN ({lst}) GROUP BY {col}"
    )


NONSTANDARD_CODES_SQL = "\nUNION ALL\n".join(_codes_part(*c) for c in _CODES)

MULTI_PAYMENT_BOOKINGS_SQL = over_silver(f"""
SELECT booking_id, count(*) AS payment_count, list_sort(list(payment_id)) AS payment_ids,
       count(*) FILTER (WHERE payment_status = 'SUCCESS') AS successful_payments,
       CAST(max({money('gross_amount')}) * (count(*) - 1) AS DOUBLE) AS overcounted_gross
FROM silver_bookings GROUP BY booking_id HAVING count(*) >= 2
""")

AMOUNT_CONSISTENCY_SQL = over_silver(f"""
SELECT booking_id, payment_id, net_amount, CAST(expected AS DOUBLE) AS expected_net, transaction_amount,
       CASE WHEN net_bad AND pay_bad THEN 'both' WHEN net_bad THEN 'net' ELSE 'payment' END AS issue
FROM (
  SELECT *, coalesce(abs({money('net_amount')} - expected) >= 0.005, false) AS net_bad,
         payment_id IS NOT NULL AND coalesce(abs({money('transaction_amount')} - {money('net_amount')}) >= 0.005, true) AS pay_bad
  FROM (SELECT *, {money('gross_amount')} - {money('discount_amount')} + {money('convenience_fee')} AS expected
        FROM silver_bookings))
WHERE net_bad OR pay_bad
""")

BOOKING_AFTER_SHOW_START_SQL = over_silver("""
SELECT DISTINCT booking_id, show_id, booked_at, show_start_ts,
       CAST(trunc((epoch_us(booked_at) - epoch_us(show_start_ts)) / 60000000) AS BIGINT) AS minutes_after_start
FROM silver_bookings WHERE booked_at > show_start_ts
""")

SHOW_SCHEDULE_CONFLICTS_SQL = over_silver("""
SELECT a.theater_id, a.screen_id, a.show_id AS show_id_a, b.show_id AS show_id_b,
       CAST(trunc((epoch_us(least(a.show_end_ts, b.show_end_ts)) - epoch_us(greatest(a.show_start_ts, b.show_start_ts))) / 60000000) AS BIGINT)
         AS overlap_minutes
FROM silver_shows a JOIN silver_shows b
  ON a.theater_id = b.theater_id AND a.screen_id = b.screen_id AND a.show_id < b.show_id
 AND a.show_start_ts < b.show_end_ts AND b.show_start_ts < a.show_end_ts
WHERE coalesce(a.show_status, '') <> 'CANCELLED' AND coalesce(b.show_status, '') <> 'CANCELLED'
""")

PAID = "is_successful_booking = 1"

CUSTOMER_LIFETIME_VALUE_SQL = over_silver(f"""
SELECT b.customer_id, count(DISTINCT booking_id) AS bookings,
       count(DISTINCT CASE WHEN {PAID} THEN booking_id END) AS paid_bookings,
       CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
       b.customer_id IN (SELECT customer_id FROM silver_customers) AS known_customer
FROM silver_bookings b GROUP BY b.customer_id
""")

DAILY_REVENUE_BY_THEATER_SQL = over_silver(f"""
SELECT booking_date, theater_id, count(DISTINCT booking_id) AS bookings,
       count(DISTINCT CASE WHEN {PAID} THEN booking_id END) AS paid_bookings,
       CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
       round(sum({money('effective_refund_amount')}), 2)::DOUBLE AS refund_amount
FROM silver_bookings GROUP BY ALL
""")

RUNNING_REVENUE_MTD_SQL = over_silver(f"""
SELECT city, booking_date, round(rev, 2)::DOUBLE AS daily_revenue,
       round(sum(rev) OVER (PARTITION BY city, date_trunc('month', booking_date) ORDER BY booking_date), 2)::DOUBLE AS mtd_revenue
FROM (SELECT city, booking_date, sum({money('realized_revenue')}) AS rev FROM silver_bookings
      WHERE booking_date IS NOT NULL GROUP BY ALL)
""")

ROLLING_7DAY_SQL = over_silver(f"""
SELECT city, booking_date,
       round(sum(rev) OVER w, 2)::DOUBLE AS revenue_7d,
       CAST(coalesce(sum(tix) OVER w, 0) AS BIGINT) AS tickets_7d
FROM (SELECT city, booking_date, sum({money('realized_revenue')}) AS rev,
             sum(CASE WHEN {PAID} THEN tickets_count END) AS tix
      FROM silver_bookings WHERE booking_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY city ORDER BY booking_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")

REVENUE_ROLLUP_SQL = over_silver(f"""
SELECT city, genre, booking_channel,
       CAST(CASE grouping(city, genre, booking_channel) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS rollup_level,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
       CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold
FROM silver_bookings GROUP BY ROLLUP (city, genre, booking_channel)
""")

CHANNEL_MIX_SQL = over_silver(f"""
SELECT booking_date,
       count(*) FILTER (WHERE booking_channel = 'app') AS app,
       count(*) FILTER (WHERE booking_channel = 'mobile_web') AS mobile_web,
       count(*) FILTER (WHERE booking_channel = 'desktop_web') AS desktop_web,
       count(*) FILTER (WHERE booking_channel = 'partner_wallet') AS partner_wallet,
       count(*) FILTER (WHERE booking_channel IS NULL OR booking_channel NOT IN ('app','mobile_web','desktop_web','partner_wallet')) AS other_channel,
       count(*) AS total_bookings,
       {pct("count(*) FILTER (WHERE booking_channel = 'partner_wallet')", 'count(*)')} AS partner_share_pct
FROM (SELECT DISTINCT booking_id, booking_date, booking_channel FROM silver_bookings) GROUP BY booking_date
""")

COUPON_EFFECTIVENESS_SQL = over_silver(f"""
SELECT coupon_code, count(*) AS bookings, count(*) FILTER (WHERE paid = 1) AS paid_bookings,
       round(sum(disc), 2)::DOUBLE AS discount_given, round(sum(rev), 2)::DOUBLE AS realized_revenue,
       {pct('count(*) FILTER (WHERE paid = 1)', 'count(*)')} AS paid_rate_pct
FROM (SELECT booking_id, any_value(coupon_code) AS coupon_code, any_value({money('discount_amount')}) AS disc,
             max(is_successful_booking) AS paid, sum({money('realized_revenue')}) AS rev
      FROM silver_bookings GROUP BY booking_id)
GROUP BY coupon_code
""")

LOYALTY_TIER_SQL = over_silver(f"""
SELECT loyalty_tier, count(DISTINCT CASE WHEN {PAID} THEN booking_id END) AS paid_bookings,
       CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
       count(DISTINCT CASE WHEN {PAID} THEN customer_id END) AS active_customers,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
       {ratio(f"sum({money('realized_revenue')})", f"count(DISTINCT CASE WHEN {PAID} THEN customer_id END)")} AS revenue_per_active_customer
FROM silver_bookings GROUP BY loyalty_tier
""")

PAYMENT_RETRY_SQL = over_silver(f"""
SELECT retry_count, count(*) AS payments,
       {r2("count(*) FILTER (WHERE payment_status = 'SUCCESS') * 100.0 / count(*)")} AS success_pct,
       {r2("count(*) FILTER (WHERE payment_status = 'FAILED') * 100.0 / count(*)")} AS failure_pct,
       {r2('avg(gateway_latency_ms)')} AS avg_latency_ms
FROM silver_payments GROUP BY retry_count
""")

GATEWAY_LATENCY_SQL = over_silver("""
SELECT gateway_name, count(*) AS payments,
       CAST(quantile_disc(gateway_latency_ms, 0.5) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(gateway_latency_ms, 0.9) AS BIGINT) AS p90_ms,
       CAST(quantile_disc(gateway_latency_ms, 0.99) AS BIGINT) AS p99_ms,
       max(gateway_latency_ms) AS max_ms,
       round(avg(CAST(gateway_latency_ms AS DECIMAL(30,0))), 2)::DOUBLE AS mean_ms
FROM silver_payments WHERE gateway_latency_ms IS NOT NULL GROUP BY gateway_name
""")

MOVIE_PERFORMANCE_SQL = f"""WITH {SILVER_CHAIN},
{SHOW_TOTALS_CTE.strip()}
SELECT movie_id, max(title) AS title, count(*) AS shows,
       CAST(sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_shows,
       CAST(sum(available_seats) AS BIGINT) AS total_capacity, CAST(sum(booked_seats) AS BIGINT) AS booked_seats,
       {pct('sum(booked_seats)', 'sum(available_seats)')} AS occupancy_pct,
       round(sum(realized_revenue), 2)::DOUBLE AS realized_revenue,
       min(show_date) AS first_show_date, max(show_date) AS last_show_date
FROM shows_t GROUP BY movie_id
"""

WEEKDAY_DAYPART_SQL = f"""WITH {SILVER_CHAIN},
{SHOW_TOTALS_CTE.strip()}
SELECT CAST(isodow(show_date) AS INTEGER) AS weekday, day_part, count(*) AS shows,
       CAST(sum(available_seats) AS BIGINT) AS total_capacity, CAST(sum(booked_seats) AS BIGINT) AS booked_seats,
       {pct('sum(booked_seats)', 'sum(available_seats)')} AS occupancy_pct
FROM shows_t GROUP BY ALL
"""

TOP_MOVIES_WEEKLY_SQL = f"""WITH {SILVER_CHAIN},
{SHOW_TOTALS_CTE.strip()}
SELECT week_start, CAST(movie_rank AS INTEGER) AS movie_rank, movie_id, title, round(rev, 2)::DOUBLE AS realized_revenue
FROM (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY rev DESC) AS movie_rank
      FROM (SELECT CAST(date_trunc('week', show_date) AS DATE) AS week_start, movie_id, max(title) AS title,
                   sum(realized_revenue) AS rev FROM shows_t GROUP BY ALL))
WHERE movie_rank <= 5
"""

CANCELLATION_RATES_SQL = f"""WITH {SILVER_CHAIN},
per_show AS (SELECT show_id, count(DISTINCT booking_id) AS b,
                    count(DISTINCT CASE WHEN booking_status = 'CANCELLED' THEN booking_id END) AS cb
             FROM silver_bookings GROUP BY show_id)
SELECT theater_id, CAST(date_trunc('month', show_date) AS DATE) AS month, count(*) AS total_shows,
       CAST(sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_shows,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS bookings, CAST(coalesce(sum(cb), 0) AS BIGINT) AS cancelled_bookings,
       {pct("sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END)", 'count(*)')} AS show_cancellation_pct,
       {pct('coalesce(sum(cb), 0)', 'coalesce(sum(b), 0)')} AS booking_cancellation_pct
FROM silver_shows LEFT JOIN per_show USING (show_id) GROUP BY ALL
"""

DAILY_KPI_TREND_SQL = over_silver(f"""
SELECT booking_date, total_bookings, tickets_sold, round(rev, 2)::DOUBLE AS realized_revenue,
       round(refund, 2)::DOUBLE AS refund_amount, active_customers, payment_failure_rate_pct,
       round(sum(coalesce(rev, 0)) OVER (ORDER BY booking_date), 2)::DOUBLE AS cumulative_realized_revenue
FROM (SELECT booking_date, count(DISTINCT booking_id) AS total_bookings,
             CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
             sum({money('realized_revenue')}) AS rev, sum({money('effective_refund_amount')}) AS refund,
             count(DISTINCT CASE WHEN {PAID} THEN customer_id END) AS active_customers,
             {pct("count(*) FILTER (WHERE payment_id IS NOT NULL AND payment_status = 'FAILED')", 'count(payment_id)')} AS payment_failure_rate_pct
      FROM silver_bookings WHERE booking_date IS NOT NULL GROUP BY booking_date)
""")

REFUND_ANALYSIS_SQL = over_silver(f"""
SELECT payment_date, count(*) AS refunded_payments, round(sum({money('refund_amount')}), 2)::DOUBLE AS refund_total,
       count(*) FILTER (WHERE r IS NOT NULL AND r <> 0 AND r = a) AS full_refunds,
       count(*) FILTER (WHERE r IS NOT NULL AND r <> 0 AND NOT coalesce(r = a, false) AND NOT coalesce(r > a, false)) AS partial_refunds,
       count(*) FILTER (WHERE r IS NOT NULL AND r <> 0 AND NOT coalesce(r = a, false) AND coalesce(r > a, false)) AS over_refunds,
       count(*) FILTER (WHERE r = 0) AS zero_refunds,
       count(*) FILTER (WHERE r IS NULL) AS missing_refund_amount
FROM (SELECT *, {money('refund_amount')} AS r, {money('transaction_amount')} AS a FROM silver_payments
      WHERE payment_status = 'REFUNDED')
GROUP BY payment_date
""")

CUSTOMER_RFM_SQL = over_silver(f"""
, per AS (SELECT customer_id, max(booking_date) AS last_paid, count(DISTINCT booking_id) AS frequency,
                 sum({money('realized_revenue')}) AS m
          FROM silver_bookings WHERE {PAID} GROUP BY customer_id HAVING max(booking_date) IS NOT NULL),
scored AS (SELECT customer_id, CAST(datediff('day', last_paid, (SELECT max(booking_date) FROM silver_bookings)) AS INTEGER) AS recency_days,
                  frequency, round(m, 2)::DOUBLE AS monetary, m FROM per),
s2 AS (SELECT *, CAST(CASE WHEN recency_days <= 30 THEN 3 WHEN recency_days <= 90 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
              CAST(CASE WHEN frequency >= 10 THEN 3 WHEN frequency >= 3 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
              CAST(CASE WHEN m >= 5000 THEN 3 WHEN m >= 1000 THEN 2 ELSE 1 END AS INTEGER) AS m_score FROM scored)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN r_score = 3 AND f_score = 3 AND m_score = 3 THEN 'champion'
            WHEN r_score = 1 AND f_score >= 2 THEN 'at_risk'
            WHEN f_score = 1 AND r_score = 3 THEN 'new' ELSE 'regular' END AS segment
FROM s2
""")

COHORT_RETENTION_SQL = over_silver(f"""
, act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', booking_date) AS DATE) AS month
          FROM silver_bookings WHERE {PAID} AND booking_date IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       round(CAST(count(*) AS DECIMAL(30,10)) * 100 / any_value(s.cohort_size), 2)::DOUBLE AS retention_pct
FROM act a JOIN coh c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since
""")

BOOKING_GAPS_SQL = over_silver("""
, b AS (SELECT DISTINCT booking_id, customer_id, booked_at FROM silver_bookings WHERE booked_at IS NOT NULL)
SELECT customer_id, booking_id, booked_at,
       CAST(row_number() OVER w AS INTEGER) AS booking_seq,
       lag(booking_id) OVER w AS previous_booking_id,
       CAST(trunc((epoch_us(booked_at) - epoch_us(lag(booked_at) OVER w)) / 60000000) AS BIGINT) AS minutes_since_previous
FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY booked_at, booking_id)
""")

PII_EXPORT_SQL = over_silver("""
SELECT customer_id,
       CASE WHEN instr(trim(email, ' \t\n\r'), '@') > 0 THEN substr(trim(email, ' \t\n\r'), 1, 1) || '***'
            || substr(trim(email, ' \t\n\r'), instr(trim(email, ' \t\n\r'), '@')) END AS email_masked,
       CASE WHEN length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 4
            THEN right(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), 4) END AS phone_last4,
       city, state, loyalty_tier, age_band, marketing_opt_in
FROM silver_customers
""")

LEAD_TIME_SQL = over_silver("""
, per AS (SELECT booking_id, any_value(booked_at) AS booked_at, any_value(show_start_ts) AS st,
                 any_value(city_segment) AS city_segment, max(is_successful_booking) AS paid
          FROM silver_bookings GROUP BY booking_id),
b AS (SELECT *, (epoch_us(st) - epoch_us(booked_at)) / 3600000000.0 AS lead FROM per
      WHERE booked_at IS NOT NULL AND st IS NOT NULL),
g AS (SELECT city_segment, CASE WHEN lead < 0 THEN 'after_start' WHEN lead < 3 THEN '0_3h' WHEN lead < 24 THEN '3_24h'
                                WHEN lead < 72 THEN '1_3d' WHEN lead < 168 THEN '3_7d' ELSE '7d_plus' END AS bucket,
             count(*) AS bookings, count(*) FILTER (WHERE paid = 1) AS paid_bookings FROM b GROUP BY ALL)
SELECT city_segment, bucket, bookings, paid_bookings,
       round(CAST(bookings AS DECIMAL(30,10)) * 100 / sum(bookings) OVER (PARTITION BY city_segment), 2)::DOUBLE AS share_pct
FROM g
""")

SHOW_FILL_SQL = over_silver(f"""
, g AS (SELECT show_id, CAST(datediff('day', booking_date, show_date) AS INTEGER) AS days_before,
               CAST(sum(tickets_count) AS BIGINT) AS tickets, any_value(show_capacity) AS cap
        FROM silver_bookings WHERE {PAID} AND booking_date IS NOT NULL AND show_date IS NOT NULL GROUP BY ALL)
SELECT show_id, days_before, tickets,
       CAST(sum(tickets) OVER (PARTITION BY show_id ORDER BY days_before DESC) AS BIGINT) AS cumulative_tickets,
       {pct('sum(tickets) OVER (PARTITION BY show_id ORDER BY days_before DESC)', 'cap')} AS fill_pct
FROM g
""")

TOP_THEATERS_SQL = f"""WITH {SILVER_CHAIN},
{SHOW_TOTALS_CTE.strip()},
g AS (SELECT city, theater_id, max(theater_name) AS theater_name, CAST(sum(available_seats) AS BIGINT) AS total_capacity,
             CAST(sum(booked_seats) AS BIGINT) AS booked_seats FROM shows_t GROUP BY city, theater_id)
SELECT city, CAST(city_rank AS INTEGER) AS city_rank, theater_id, theater_name, total_capacity, booked_seats,
       {pct('booked_seats', 'total_capacity')} AS occupancy_pct
FROM (SELECT *, rank() OVER (PARTITION BY city ORDER BY CAST(booked_seats AS DOUBLE) / greatest(total_capacity, 1) * 100 DESC) AS city_rank FROM g)
WHERE city_rank <= 3
"""

STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM booking_feed WHERE booking_id IS NOT NULL AND show_id IS NOT NULL),
t AS (SELECT *, CASE WHEN regexp_matches(updated_at, {TS_RE}) THEN try_cast(updated_at AS TIMESTAMP) END AS ts FROM v),
o AS (SELECT booking_id, booking_status, ts,
             lag(booking_status) OVER w AS from_status, lag(ts) OVER w AS prev_ts, row_number() OVER w AS rn
      FROM t WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY booking_id ORDER BY ts, landed_at, source_file, {", ".join(c + " NULLS FIRST" for c in FEEDS[4].columns)}))
SELECT from_status, booking_status AS to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings,
       avg((epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0) AS avg_hours_between
FROM o WHERE rn > 1 AND from_status IS DISTINCT FROM booking_status
GROUP BY ALL
"""

SCD2_HISTORY_SQL = f"""
WITH v AS (SELECT *, CASE WHEN regexp_matches(updated_at, {TS_RE}) THEN try_cast(updated_at AS TIMESTAMP) END AS ts
           FROM customer_feed WHERE customer_id IS NOT NULL AND email IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, ts ORDER BY landed_at DESC, source_file DESC,
        {", ".join(c + " DESC NULLS LAST" for c in FEEDS[2].columns)}) AS rn FROM v WHERE ts IS NOT NULL) WHERE rn = 1),
c AS (SELECT customer_id, ts, lower(email) AS email, phone, city, loyalty_tier,
             (lag(ts) OVER w IS NULL) OR (lower(email) IS DISTINCT FROM lag(lower(email)) OVER w)
             OR (phone IS DISTINCT FROM lag(phone) OVER w) OR (city IS DISTINCT FROM lag(city) OVER w)
             OR (loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w) AS opens
      FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY ts))
SELECT customer_id, ts AS valid_from, lead(ts) OVER w AS valid_to, email, phone, city, loyalty_tier,
       lead(ts) OVER w IS NULL AS is_current
FROM c WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
"""

ASOF_THEATER_SQL = over_silver(f"""
, v AS (SELECT * FROM (SELECT *, CASE WHEN regexp_matches(updated_at, {TS_RE}) THEN try_cast(updated_at AS TIMESTAMP) END AS ts
                       FROM b_theaters) WHERE ts IS NOT NULL),
b AS (SELECT DISTINCT booking_id, theater_id, booked_at FROM silver_bookings),
m AS (SELECT b.booking_id, v.theater_name, v.screens_count, v.city, v.ts,
             row_number() OVER (PARTITION BY b.booking_id ORDER BY v.ts DESC, v.landed_at DESC, v.source_file DESC,
               {", ".join("v." + c + " DESC NULLS LAST" for c in FEEDS[0].columns)}) AS rn
      FROM b JOIN v ON b.theater_id = v.theater_id AND v.ts <= b.booked_at)
SELECT b.booking_id, b.theater_id, b.booked_at, m.theater_name, m.screens_count, m.city, m.ts AS theater_updated_at
FROM b LEFT JOIN m ON b.booking_id = m.booking_id AND m.rn = 1
""")

IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {SILVER_CHAIN},
tok AS (SELECT customer_id, 'e:' || lower(trim(email, ' \t\n\r')) AS t FROM silver_customers
        WHERE instr(lower(trim(email, ' \t\n\r')), '@') > 0
        UNION ALL
        SELECT customer_id, 'p:' || right(d, 10) FROM
          (SELECT customer_id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS d FROM silver_customers)
        WHERE length(d) >= 10),
edges AS (SELECT DISTINCT a.customer_id AS s, b.customer_id AS d FROM tok a JOIN tok b ON a.t = b.t),
reach(s, d) AS (SELECT customer_id, customer_id FROM silver_customers
                UNION SELECT r.s, e.d FROM reach r JOIN edges e ON r.d = e.s)
SELECT s AS customer_id, min(d) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY s
"""
