"""DuckDB SQL stating the final tables of the stream jobs, used to test them.

Lateness is stated directly: a row is late when its event time is more than
the allowance before the greatest event time among rows of files that landed
strictly earlier.
"""

from __future__ import annotations

from marquee.plans.layers_sql import TS_RE

HOUR_US = 3_600_000_000


def on_time(feed: str, rules: str, time_col: str, allowance_us: int, extra: str = "TRUE") -> str:
    """CTEs ``ev``, ``files``, ``th`` and ``acc`` (the on-time rows) over one feed."""
    return f"""
ev AS (SELECT *, CASE WHEN regexp_matches({time_col}, {TS_RE}) THEN try_cast({time_col} AS TIMESTAMP) END AS _ev
       FROM {feed} WHERE {rules} AND {extra}),
files AS (SELECT source_file, landed_at, max(epoch_us(_ev)) AS mx FROM ev WHERE _ev IS NOT NULL GROUP BY ALL),
th AS (SELECT source_file, max(mx) OVER (ORDER BY epoch_us(landed_at)
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {allowance_us} AS min_us FROM files),
acc AS (SELECT ev.* FROM ev JOIN th USING (source_file)
        WHERE _ev IS NOT NULL AND (min_us IS NULL OR epoch_us(_ev) >= min_us))"""


PAYMENT_RULES = "payment_id IS NOT NULL AND booking_id IS NOT NULL"
BOOKING_RULES = "booking_id IS NOT NULL AND show_id IS NOT NULL"

STREAM_REVENUE_HOURLY_SQL = f"""WITH {on_time('payment_feed', PAYMENT_RULES, 'payment_ts', 48 * HOUR_US)}
SELECT time_bucket(INTERVAL 1 HOUR, _ev) AS window_start, gateway_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_status = 'SUCCESS') AS success_rows,
       round(sum(CASE WHEN payment_status = 'SUCCESS' THEN CAST(transaction_amount AS DECIMAL(18,2)) END), 2)::DOUBLE
         AS success_amount
FROM acc GROUP BY ALL
"""

STREAM_GATEWAY_ALERTS_SQL = f"""WITH {on_time('payment_feed', PAYMENT_RULES, 'payment_ts', 2 * HOUR_US)},
w AS (SELECT time_bucket(INTERVAL 5 MINUTES, _ev) - k * INTERVAL 5 MINUTES AS window_start, gateway_name, payment_status
      FROM acc, range(0, 3) t(k) WHERE payment_status IN ('SUCCESS', 'FAILED'))
SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, gateway_name, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failures,
       round(CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS DECIMAL(30,10)) * 100 / count(*), 2)::DOUBLE AS failure_pct
FROM w GROUP BY ALL
HAVING count(*) >= 5 AND failure_pct >= 20
"""

STREAM_DEDUP_BOOKINGS_SQL = f"""WITH {on_time('booking_feed', BOOKING_RULES, 'updated_at', 7 * 24 * HOUR_US)}
SELECT booking_id, updated_at, booking_status, tickets_count, net_amount, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id, updated_at ORDER BY landed_at, source_file,
  booking_status NULLS LAST, tickets_count NULLS LAST, net_amount NULLS LAST) AS rn FROM acc)
WHERE rn = 1
"""

STREAM_CUSTOMER_SESSIONS_SQL = f"""WITH {on_time('booking_feed', BOOKING_RULES, 'booked_at', 24 * HOUR_US, 'customer_id IS NOT NULL')},
marked AS (SELECT customer_id, _ev, CASE WHEN lag(_ev) OVER w IS NULL OR _ev >= lag(_ev) OVER w + INTERVAL 30 MINUTES
                                          THEN 1 ELSE 0 END AS starts
           FROM acc WINDOW w AS (PARTITION BY customer_id ORDER BY _ev)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY _ev ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT customer_id, min(_ev) AS session_start, max(_ev) + INTERVAL 30 MINUTES AS session_end, count(*) AS booking_rows
FROM numbered GROUP BY customer_id, sid
"""


def _acc(name: str, body: str) -> str:
    return body.replace("ev AS", f"{name}_ev AS").replace("FROM ev", f"FROM {name}_ev").replace(
        "files AS", f"{name}_files AS").replace("FROM files", f"FROM {name}_files").replace(
        "th AS", f"{name}_th AS").replace("JOIN th", f"JOIN {name}_th").replace("acc AS", f"{name}_acc AS").replace(
        "SELECT ev.*", f"SELECT {name}_ev.*")


STREAM_BOOKING_PAYMENT_JOIN_SQL = f"""WITH {_acc('b', on_time('booking_feed', BOOKING_RULES, 'booked_at', 24 * HOUR_US))},
{_acc('p', on_time('payment_feed', PAYMENT_RULES, 'payment_ts', 24 * HOUR_US))},
pairs AS (SELECT b.booking_id, p.payment_id, b._ev AS booked_at, p._ev AS payment_ts
          FROM b_acc b JOIN p_acc p ON b.booking_id = p.booking_id
          AND p._ev >= b._ev AND p._ev <= b._ev + INTERVAL 60 MINUTES),
best AS (SELECT *, row_number() OVER (PARTITION BY booking_id, payment_id ORDER BY payment_ts, booked_at) AS rn FROM pairs)
SELECT booking_id, payment_id, booked_at, payment_ts,
       CAST(trunc((epoch_us(payment_ts) - epoch_us(booked_at)) / 60000000) AS BIGINT) AS minutes_to_pay
FROM best WHERE rn = 1
"""
