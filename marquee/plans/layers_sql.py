"""DuckDB SQL stating what the silver and gold jobs return, used to test them.

Each constant is a complete query over the six feed tables registered as
views under their own names (``theater_feed`` ... ``payment_feed``).  The
CTE chain states the definition of each layer: strict parsing, bronze rules,
current version per key, joins, derivations and drop rules.  Halves round away
from zero on exact decimals; a double that must be rounded goes through its
shortest text form first so it rounds like an exact decimal.
"""

from __future__ import annotations

from marquee.schemas import BY_ENTITY

TS_RE = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"
DATE_RE = r"'^\d{4}-\d{2}-\d{2}$'"


def ts(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {TS_RE}) THEN try_cast({c} AS TIMESTAMP) END)"


def dt(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {DATE_RE}) THEN try_cast({c} AS DATE) END)"


def r2(x: str) -> str:
    """Round a double half away from zero at its shortest decimal text."""
    return f"round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,12)), 2)::DOUBLE"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def ratio(n: str, d: str) -> str:
    return r2(f"CAST({n} AS DOUBLE) / greatest({d}, 1)")


def pct(n: str, d: str) -> str:
    return r2(f"CAST({n} AS DOUBLE) / greatest({d}, 1) * 100")


def order(entity: str) -> str:
    """The version order of a feed: parsed time, landing, file, then the payload columns."""
    tail = ", ".join(f"{c} DESC NULLS LAST" for c in BY_ENTITY[entity].columns)
    return f"{ts('updated_at')} DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST, {tail}"


def current(source: str, entity: str) -> str:
    """The current version per key of a bronze CTE, columns as delivered."""
    key = BY_ENTITY[entity].key
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order(entity)}) AS rn FROM {source}) WHERE rn = 1)"
    )

BRONZE_CTES = f"""
b_theaters AS (SELECT * FROM theater_feed WHERE theater_id IS NOT NULL AND theater_name IS NOT NULL),
b_movies AS (SELECT * FROM movie_feed WHERE movie_id IS NOT NULL AND title IS NOT NULL),
b_customers AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL AND email IS NOT NULL),
b_shows AS (SELECT * FROM show_feed WHERE show_id IS NOT NULL AND show_start_ts IS NOT NULL),
b_bookings AS (SELECT * FROM booking_feed WHERE booking_id IS NOT NULL AND show_id IS NOT NULL),
b_payments AS (SELECT * FROM payment_feed WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL)
"""

SILVER_THEATERS_CTE = f"""
t_cur AS (
  SELECT theater_id, theater_name, city, state, screens_count, seat_capacity,
           {dt('opened_on')} AS opened_on, is_active, {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_theaters', 'theaters')}),
silver_theaters AS (
  SELECT theater_id, theater_name, city, state, screens_count, seat_capacity,
         round(CAST(seat_capacity AS DECIMAL(30,10)) / nullif(screens_count, 0), 2)::DOUBLE AS avg_seats_per_screen,
         opened_on, is_active AS theater_is_active,
         CASE WHEN city IN ('Mumbai','Delhi','Bengaluru','Hyderabad','Chennai','Kolkata') THEN 'metro'
              ELSE 'growth_market' END AS city_segment,
         updated_at
  FROM t_cur
  WHERE theater_id IS NOT NULL AND coalesce(screens_count > 0, false)
    AND coalesce(seat_capacity > 0, false) AND opened_on IS NOT NULL)
"""

SILVER_MOVIES_CTE = f"""
m_cur AS (
  SELECT movie_id, title, genre, language, duration_mins, certification,
           {dt('release_date')} AS release_date, imdb_rating, movie_format, distributor,
           {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_movies', 'movies')}),
silver_movies AS (
  SELECT movie_id, title, genre, language, duration_mins, certification, release_date,
         imdb_rating, movie_format, distributor,
         CASE WHEN imdb_rating >= 8.0 THEN 'high_acclaim' WHEN imdb_rating >= 6.5 THEN 'mass_market'
              ELSE 'niche' END AS content_segment,
         CASE WHEN datediff('day', release_date, CAST(updated_at AS DATE)) <= 30 THEN 'new_release'
              WHEN datediff('day', release_date, CAST(updated_at AS DATE)) <= 120 THEN 'recent_release'
              ELSE 'catalog_title' END AS release_window,
         updated_at
  FROM m_cur
  WHERE movie_id IS NOT NULL AND coalesce(duration_mins BETWEEN 60 AND 300, false)
    AND coalesce(imdb_rating BETWEEN 0 AND 10, false) AND release_date IS NOT NULL)
"""

SILVER_CUSTOMERS_CTE = f"""
c_cur AS (
  SELECT customer_id, full_name, lower(email) AS email, phone, city, state, loyalty_tier,
           marketing_opt_in, {ts('signup_ts')} AS signup_ts, birth_year,
           {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_customers', 'customers')}),
silver_customers AS (
  SELECT customer_id, full_name, email, phone, city, state, loyalty_tier, marketing_opt_in,
         signup_ts, birth_year,
         CAST(year(updated_at) - birth_year AS BIGINT) AS customer_age,
         CASE WHEN year(updated_at) - birth_year < 25 THEN '18_to_24'
              WHEN year(updated_at) - birth_year < 35 THEN '25_to_34'
              WHEN year(updated_at) - birth_year < 45 THEN '35_to_44'
              ELSE '45_plus' END AS age_band,
         CAST(datediff('day', CAST(signup_ts AS DATE), CAST(updated_at AS DATE)) AS INTEGER) AS tenure_days,
         updated_at
  FROM c_cur
  WHERE customer_id IS NOT NULL AND coalesce(email LIKE '%@%', false)
    AND coalesce(length(phone) >= 10, false) AND signup_ts IS NOT NULL)
"""

SILVER_PAYMENTS_CTE = f"""
p_cur AS (
  SELECT payment_id, booking_id, {ts('payment_ts')} AS payment_ts, payment_method, gateway_name,
           payment_status, payment_reference, transaction_amount, refund_amount,
           gateway_latency_ms, retry_count, {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_payments', 'payments')}),
silver_payments AS (
  SELECT payment_id, booking_id, payment_ts, CAST(payment_ts AS DATE) AS payment_date,
         payment_method, gateway_name, payment_status, payment_reference, transaction_amount,
         refund_amount, gateway_latency_ms, retry_count,
         CASE WHEN payment_status = 'SUCCESS' THEN 1 ELSE 0 END AS is_successful_payment,
         CASE WHEN payment_status = 'FAILED' THEN 1 ELSE 0 END AS is_failed_payment,
         CASE WHEN payment_status = 'REFUNDED' THEN 1 ELSE 0 END AS is_refunded_payment,
         CASE WHEN payment_status = 'SUCCESS' THEN transaction_amount
              WHEN payment_status = 'REFUNDED'
                THEN CAST({money('transaction_amount')} - {money('refund_amount')} AS DOUBLE)
              ELSE 0.0 END AS net_collected_amount,
         updated_at
  FROM p_cur
  WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL AND payment_ts IS NOT NULL
    AND coalesce(transaction_amount >= 0, false))
"""

SILVER_SHOWS_CTE = f"""
s_cur AS (
  SELECT show_id, theater_id, screen_id, movie_id, {dt('show_date')} AS show_date,
           {ts('show_start_ts')} AS show_start_ts, {ts('show_end_ts')} AS show_end_ts,
           show_format, show_language, base_price, available_seats, show_status,
           {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_shows', 'shows')}),
silver_shows AS (
  SELECT s.show_id, s.show_date, s.show_start_ts, s.show_end_ts, s.show_status, s.show_format,
         s.show_language, s.base_price, s.available_seats, s.theater_id, t.theater_name, t.city,
         t.state, t.city_segment, t.screens_count, s.screen_id, t.seat_capacity,
         t.avg_seats_per_screen, s.movie_id, m.title, m.genre, m.language, m.duration_mins,
         m.certification, m.content_segment,
         dayofweek(s.show_date) IN (0, 6) AS is_weekend_show,
         CASE WHEN hour(s.show_start_ts) < 12 THEN 'morning'
              WHEN hour(s.show_start_ts) < 17 THEN 'afternoon'
              WHEN hour(s.show_start_ts) < 21 THEN 'prime_time'
              ELSE 'late_night' END AS day_part,
         CAST(trunc((epoch_us(s.show_end_ts) // 1000000 - epoch_us(s.show_start_ts) // 1000000) / 60) AS INTEGER)
           AS scheduled_duration_mins,
         s.updated_at
  FROM s_cur s
  JOIN silver_theaters t ON s.theater_id = t.theater_id
  JOIN silver_movies m ON s.movie_id = m.movie_id
  WHERE s.show_id IS NOT NULL AND s.show_date IS NOT NULL
    AND coalesce(s.show_end_ts > s.show_start_ts, false) AND coalesce(s.available_seats > 0, false))
"""

SILVER_BOOKINGS_CTE = f"""
bk_cur AS (
  SELECT booking_id, customer_id, show_id, theater_id, movie_id, {ts('booked_at')} AS booked_at,
           booking_status, booking_channel, coupon_code, tickets_count, gross_amount,
           discount_amount, convenience_fee, net_amount, {ts('updated_at')} AS updated_at, source_file
  FROM {current('b_bookings', 'bookings')}),
silver_bookings AS (
  SELECT b.booking_id, b.customer_id, b.show_id, b.theater_id, b.movie_id, b.booked_at,
         CAST(b.booked_at AS DATE) AS booking_date, b.booking_status, b.booking_channel,
         b.coupon_code, b.tickets_count, b.gross_amount, b.discount_amount, b.convenience_fee,
         b.net_amount, p.payment_id, p.payment_ts, p.payment_method, p.gateway_name,
         p.payment_status, p.transaction_amount, p.refund_amount, p.gateway_latency_ms,
         p.retry_count, p.net_collected_amount, s.show_date, s.show_start_ts, s.show_end_ts,
         s.show_status, s.show_format, s.day_part, s.base_price, s.available_seats AS show_capacity,
         s.theater_name, s.city, s.state, s.city_segment, s.title AS movie_title, s.genre,
         s.language, s.content_segment, c.loyalty_tier, c.age_band,
         CASE WHEN b.booking_status = 'CONFIRMED' AND p.payment_status = 'SUCCESS' THEN 1 ELSE 0 END
           AS is_successful_booking,
         CASE WHEN p.payment_status = 'REFUNDED' THEN p.refund_amount ELSE 0.0 END AS effective_refund_amount,
         CASE WHEN p.payment_status IN ('SUCCESS', 'REFUNDED')
              THEN coalesce(CAST(greatest({money('p.transaction_amount')} - coalesce({money('p.refund_amount')}, 0), 0) AS DOUBLE), 0.0)
              ELSE 0.0 END AS realized_revenue,
         round(CAST(b.tickets_count AS DECIMAL(30,10)) * 100 / nullif(s.available_seats, 0), 2)::DOUBLE
           AS occupancy_pct_per_booking,
         b.updated_at
  FROM bk_cur b
  LEFT JOIN silver_payments p ON b.booking_id = p.booking_id
  JOIN silver_shows s ON b.show_id = s.show_id
  LEFT JOIN silver_customers c ON b.customer_id = c.customer_id
  WHERE b.booking_id IS NOT NULL AND b.customer_id IS NOT NULL AND b.show_id IS NOT NULL
    AND coalesce(b.tickets_count BETWEEN 1 AND 10, false) AND coalesce(b.net_amount >= 0, false))
"""

SILVER_CHAIN = ",\n".join(
    [
        BRONZE_CTES.strip(),
        SILVER_THEATERS_CTE.strip(),
        SILVER_MOVIES_CTE.strip(),
        SILVER_CUSTOMERS_CTE.strip(),
        SILVER_PAYMENTS_CTE.strip(),
        SILVER_SHOWS_CTE.strip(),
        SILVER_BOOKINGS_CTE.strip(),
    ]
)


def over_silver(select: str) -> str:
    """A query over the silver tables: the whole CTE chain, then ``select``."""
    return f"WITH {SILVER_CHAIN}\n{select}"


LATEST_BOOKING_VERSION_SQL = f"""
SELECT booking_id, customer_id, show_id, booked_at, tickets_count, net_amount, booking_status,
       booking_channel, updated_at, source_file, landed_at
FROM {current('(SELECT * FROM booking_feed WHERE booking_id IS NOT NULL AND show_id IS NOT NULL)', 'bookings')}
"""

SILVER_THEATERS_SQL = over_silver("SELECT * FROM silver_theaters")
SILVER_MOVIES_SQL = over_silver("SELECT * FROM silver_movies")
SILVER_CUSTOMERS_SQL = over_silver("SELECT * FROM silver_customers")
SILVER_PAYMENTS_SQL = over_silver("SELECT * FROM silver_payments")
SILVER_SHOWS_SQL = over_silver("SELECT * FROM silver_shows")
SILVER_BOOKINGS_SQL = over_silver("SELECT * FROM silver_bookings")

PAID = "is_successful_booking = 1"

GOLD_REVENUE_DAILY_SQL = over_silver(f"""
SELECT booking_date, city, state, city_segment, genre, language, booking_channel,
       count(DISTINCT booking_id) AS bookings_count,
       CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
       round(sum(CASE WHEN booking_status = 'CONFIRMED' THEN {money('gross_amount')} ELSE 0 END), 2)::DOUBLE AS gross_booking_value,
       round(sum(CASE WHEN {PAID} THEN {money('convenience_fee')} ELSE 0 END), 2)::DOUBLE AS convenience_fee_revenue,
       round(sum({money('discount_amount')}), 2)::DOUBLE AS discount_burn,
       round(sum({money('effective_refund_amount')}), 2)::DOUBLE AS refund_amount,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
       CAST(sum(is_successful_booking) AS BIGINT) AS successful_bookings,
       CAST(sum(CASE WHEN booking_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_bookings,
       {ratio(f"sum({money('realized_revenue')})", 'sum(is_successful_booking)')} AS avg_order_value
FROM silver_bookings
GROUP BY ALL
""")

GOLD_PAYMENT_PERFORMANCE_DAILY_SQL = over_silver(f"""
SELECT CAST(payment_ts AS DATE) AS payment_date, gateway_name, payment_method, booking_channel, city_segment,
       count(DISTINCT payment_id) AS payment_attempts,
       CAST(sum(is_successful_booking) AS BIGINT) AS successful_payments,
       CAST(sum(CASE WHEN payment_status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failed_payments,
       CAST(sum(CASE WHEN payment_status = 'PENDING' THEN 1 ELSE 0 END) AS BIGINT) AS pending_payments,
       CAST(sum(CASE WHEN payment_status = 'REFUNDED' THEN 1 ELSE 0 END) AS BIGINT) AS refunded_payments,
       {pct('sum(is_successful_booking)', 'count(DISTINCT payment_id)')} AS payment_success_rate_pct,
       {r2('avg(gateway_latency_ms)')} AS avg_gateway_latency_ms,
       {r2('avg(retry_count)')} AS avg_retry_count,
       round(sum({money('transaction_amount')}), 2)::DOUBLE AS transaction_amount,
       round(sum({money('effective_refund_amount')}), 2)::DOUBLE AS refund_amount,
       round(sum({money('realized_revenue')}), 2)::DOUBLE AS net_collected_revenue
FROM silver_bookings
WHERE payment_id IS NOT NULL
GROUP BY ALL
""")

SHOW_TOTALS_CTE = f"""
show_totals AS (
  SELECT show_id,
         CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS booked_seats,
         count(DISTINCT CASE WHEN {PAID} THEN booking_id END) AS paid_bookings,
         sum({money('realized_revenue')}) AS realized_revenue,
         sum({money('effective_refund_amount')}) AS refund_amount
  FROM silver_bookings GROUP BY show_id),
shows_t AS (
  SELECT s.*, coalesce(t.booked_seats, 0) AS booked_seats, coalesce(t.paid_bookings, 0) AS paid_bookings,
         coalesce(t.realized_revenue, 0) AS realized_revenue, coalesce(t.refund_amount, 0) AS refund_amount
  FROM silver_shows s LEFT JOIN show_totals t USING (show_id))
"""


def over_show_totals(select: str) -> str:
    return f"WITH {SILVER_CHAIN},\n{SHOW_TOTALS_CTE.strip()}\n{select}"


GOLD_OCCUPANCY_DAILY_SQL = over_show_totals(f"""
SELECT show_date, theater_id, theater_name, city, state, movie_id, title AS movie_title, genre, language, day_part,
       count(DISTINCT show_id) AS shows_scheduled,
       CAST(sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS shows_cancelled,
       CAST(sum(available_seats) AS BIGINT) AS total_capacity,
       CAST(sum(booked_seats) AS BIGINT) AS booked_seats,
       CAST(sum(paid_bookings) AS BIGINT) AS paid_bookings,
       {pct('sum(booked_seats)', 'sum(available_seats)')} AS occupancy_pct,
       {ratio('sum(realized_revenue)', 'sum(booked_seats)')} AS revenue_per_attendee,
       round(sum(realized_revenue), 2)::DOUBLE AS realized_revenue
FROM shows_t
GROUP BY ALL
""")

GOLD_OPERATIONAL_HEALTH_DAILY_SQL = over_show_totals(f"""
SELECT show_date, theater_id, theater_name, city, state, city_segment,
       count(DISTINCT show_id) AS total_shows,
       CAST(sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_shows,
       CAST(sum(CASE WHEN paid_bookings = 0 THEN 1 ELSE 0 END) AS BIGINT) AS shows_without_bookings,
       CAST(sum(available_seats) AS BIGINT) AS total_capacity,
       CAST(sum(booked_seats) AS BIGINT) AS booked_seats,
       {pct('sum(booked_seats)', 'sum(available_seats)')} AS occupancy_pct,
       {pct("sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END)", 'count(DISTINCT show_id)')} AS show_cancellation_rate_pct,
       {r2(f"avg(CAST({pct('booked_seats', 'available_seats')} AS DECIMAL(18,2)))")} AS avg_show_occupancy_pct,
       round(sum(realized_revenue), 2)::DOUBLE AS realized_revenue,
       round(sum(refund_amount), 2)::DOUBLE AS refund_amount
FROM shows_t
GROUP BY ALL
""")

GOLD_EXECUTIVE_KPIS_SQL = over_silver(f"""
, bk AS (
  SELECT max(booking_date) AS latest_booking_date,
         count(DISTINCT booking_id) AS total_bookings,
         CAST(sum(CASE WHEN {PAID} THEN tickets_count ELSE 0 END) AS BIGINT) AS tickets_sold,
         round(sum({money('realized_revenue')}), 2)::DOUBLE AS realized_revenue,
         round(sum({money('effective_refund_amount')}), 2)::DOUBLE AS refund_amount,
         count(DISTINCT CASE WHEN {PAID} THEN customer_id END) AS active_customers,
         count(*) FILTER (WHERE payment_status = 'FAILED' AND payment_id IS NOT NULL) AS failed,
         count(payment_id) AS attempts,
         {r2('avg(CASE WHEN payment_id IS NOT NULL THEN gateway_latency_ms END)')} AS avg_gateway_latency_ms,
         {r2('avg(CASE WHEN payment_id IS NOT NULL THEN retry_count END)')} AS avg_retry_count
  FROM silver_bookings),
sh AS (
  SELECT count(DISTINCT theater_id) AS active_theaters, count(DISTINCT show_id) AS total_shows,
         CAST(sum(CASE WHEN show_status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_shows,
         sum(available_seats) AS seats
  FROM silver_shows)
SELECT latest_booking_date, total_bookings, tickets_sold, realized_revenue, refund_amount,
       active_customers, active_theaters, total_shows, cancelled_shows,
       {pct('tickets_sold', 'seats')} AS network_occupancy_pct,
       {pct('cancelled_shows', 'total_shows')} AS show_cancellation_rate_pct,
       {ratio('total_bookings', 'active_customers')} AS bookings_per_active_customer,
       {pct('failed', 'attempts')} AS payment_failure_rate_pct,
       avg_gateway_latency_ms, avg_retry_count
FROM bk, sh
""".replace("\n, bk AS", ", bk AS", 1))
