"""DuckDB SQL stating how much of its opening time each screen sells, used to test the job."""

from __future__ import annotations

from marquee.plans.layers_sql import SILVER_CHAIN, ts

CLOCK_RE = r"'^([01][0-9]|2[0-3]):[0-5][0-9]$'"

SCREEN_UTILIZATION_SQL = f"""WITH {SILVER_CHAIN},
entries AS (
  SELECT theater_id, weekday, CAST(opens_at AS TIME) AS opens, CAST(closes_at AS TIME) AS closes
  FROM (SELECT *, row_number() OVER (PARTITION BY hours_id ORDER BY {ts('updated_at')} DESC NULLS LAST, landed_at DESC NULLS LAST,
          source_file DESC NULLS LAST, theater_id DESC NULLS LAST, weekday DESC NULLS LAST, opens_at DESC NULLS LAST,
          closes_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM hours_feed)
  WHERE rn = 1 AND regexp_matches(opens_at, {CLOCK_RE}) AND regexp_matches(closes_at, {CLOCK_RE})),
opened AS (
  SELECT day, t.theater_id, 'SCR' || CASE WHEN n < 10 THEN '0' ELSE '' END || n AS screen_id, day + opens AS a,
         day + closes + CASE WHEN closes > opens THEN INTERVAL 0 DAY ELSE INTERVAL 1 DAY END AS z
  FROM (SELECT DISTINCT show_date AS day FROM silver_shows) JOIN entries e ON e.weekday = isodow(day)
  JOIN silver_theaters t ON t.theater_id = e.theater_id, unnest(generate_series(1, t.screens_count)) AS u(n)),
sold AS (
  SELECT show_date AS day, theater_id, screen_id, show_start_ts AS a, show_end_ts AS z FROM silver_shows
  WHERE show_status IS DISTINCT FROM 'CANCELLED' AND show_id IN (SELECT show_id FROM silver_bookings WHERE is_successful_booking = 1)),
points AS (SELECT day, theater_id, screen_id, a FROM opened UNION SELECT day, theater_id, screen_id, z FROM opened
           UNION SELECT day, theater_id, screen_id, a FROM sold UNION SELECT day, theater_id, screen_id, z FROM sold),
pieces AS (SELECT *, lead(a) OVER (PARTITION BY day, theater_id, screen_id ORDER BY a) AS z FROM points),
open_pieces AS (SELECT DISTINCT p.* FROM pieces p JOIN opened o USING (day, theater_id, screen_id) WHERE o.a <= p.a AND p.z <= o.z),
sold_pieces AS (SELECT DISTINCT p.* FROM pieces p JOIN sold s USING (day, theater_id, screen_id) WHERE s.a <= p.a AND p.z <= s.z),
marked AS (SELECT o.*, epoch_us(o.z) - epoch_us(o.a) AS us, s.a IS NOT NULL AS is_sold
           FROM open_pieces o LEFT JOIN sold_pieces s USING (day, theater_id, screen_id, a)),
breaks AS (SELECT *, CASE WHEN lag(z) OVER w = a THEN 0 ELSE 1 END AS fresh FROM marked WHERE NOT is_sold
           WINDOW w AS (PARTITION BY day, theater_id, screen_id ORDER BY a)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY day, theater_id, screen_id ORDER BY a) AS run FROM breaks),
idle AS (SELECT day, theater_id, screen_id, min(a) AS a, sum(us) AS us FROM runs GROUP BY day, theater_id, screen_id, run
         QUALIFY row_number() OVER (PARTITION BY day, theater_id, screen_id ORDER BY sum(us) DESC, min(a)) = 1),
totals AS (SELECT day, theater_id, screen_id, sum(us) AS open_us, coalesce(sum(us) FILTER (WHERE is_sold), 0) AS sold_us FROM marked GROUP BY ALL)
SELECT t.day, t.theater_id, t.screen_id, open_us / 3.6e9 AS open_hours, sold_us / 3.6e9 AS sold_hours, sold_us / open_us AS utilization,
       i.a AS longest_idle_start, coalesce(i.us / 3.6e9, 0) AS longest_idle_hours
FROM totals t LEFT JOIN idle i USING (day, theater_id, screen_id)
"""
