"""Reference SQL (DuckDB dialect) for the tick-table jobs in :mod:`tickwork.plans.ticks`.

Each statement reads the view ``ticks`` and states what its job returns with
plain window functions and correlated subqueries, which is slow at scale but
easy to check by eye. The tests compare each job with its statement.
Timestamps are handled as whole microseconds; ``pmod`` is written out because
DuckDB's ``%`` keeps the sign of the dividend.
"""

# Ticks with the 1 s window of each: start and end in microseconds.
_TICKS_US = """
t AS (
  SELECT symbol, price, batch_id, epoch_us("timestamp") AS us,
         epoch_us("timestamp") - ((epoch_us("timestamp") % 1000000) + 1000000) % 1000000 AS start_us
  FROM ticks
)"""

# One row per commit plus the extra commit after the last, with the clock:
# the largest tick time of all earlier commits.
_CLOCKS = """
per AS (
  SELECT batch_id, max(us) AS cmax, count(*) AS n_rows FROM t GROUP BY batch_id
  UNION ALL SELECT max(batch_id) + 1, NULL, 0 FROM t
),
clocks AS (
  SELECT batch_id, n_rows,
         max(cmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM per
)"""

# Running totals of accepted ticks per window and commit.
_UPDATES = """
acc AS (
  SELECT t.* FROM t JOIN clocks USING (batch_id)
  WHERE t.us IS NOT NULL AND (clock IS NULL OR start_us + 1000000 > clock - 10000000)
),
updates AS (
  SELECT symbol, start_us, batch_id,
         sum(sum(price)) OVER w AS total,
         CAST(sum(count(*)) OVER w AS BIGINT) AS n
  FROM acc GROUP BY symbol, start_us, batch_id
  WINDOW w AS (PARTITION BY symbol, start_us ORDER BY batch_id)
),
purge AS (
  SELECT symbol, start_us,
         (SELECT min(c.batch_id) FROM clocks c WHERE c.clock - 10000000 >= w.start_us + 1000000) AS purge_batch
  FROM (SELECT DISTINCT symbol, start_us FROM updates) w
)"""

_CHANGELOG = """
changes AS (
  SELECT symbol, start_us, batch_id, total, n, 1 AS diff FROM updates
  UNION ALL
  SELECT symbol, start_us, retracted_in, total, n, -1 FROM (
    SELECT u.*, coalesce(lead(u.batch_id) OVER (PARTITION BY u.symbol, u.start_us ORDER BY u.batch_id),
                         p.purge_batch) AS retracted_in
    FROM updates u JOIN purge p ON u.symbol IS NOT DISTINCT FROM p.symbol AND u.start_us = p.start_us
  ) WHERE retracted_in IS NOT NULL
)"""

_LAST = """
last_totals AS (
  SELECT u.symbol, u.start_us, u.total, u.n, p.purge_batch, u.first_batch
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, start_us ORDER BY batch_id DESC) AS rk,
               min(batch_id) OVER (PARTITION BY symbol, start_us) AS first_batch
        FROM updates) u
  JOIN purge p ON u.symbol IS NOT DISTINCT FROM p.symbol AND u.start_us = p.start_us
  WHERE rk = 1
)"""

TICK_WINDOWS_SQL = f"""
WITH {_TICKS_US.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       sum(price) AS "sum", count(*) AS "count"
FROM t WHERE us IS NOT NULL GROUP BY symbol, start_us
"""

TICK_WINDOWS_MULTI_DURATION_SQL = """
WITH t AS (SELECT symbol, price, epoch_us("timestamp") AS us FROM ticks WHERE "timestamp" IS NOT NULL),
d AS (SELECT CAST(duration_s AS BIGINT) AS duration_s FROM (VALUES (1), (60), (3600)) v(duration_s)),
b AS (SELECT d.duration_s, t.symbol, t.price,
             t.us - ((t.us % (d.duration_s * 1000000)) + d.duration_s * 1000000) % (d.duration_s * 1000000) AS start_us
      FROM t CROSS JOIN d)
SELECT CAST(duration_s AS BIGINT) AS duration_s, symbol, make_timestamp(start_us) AS "start",
       make_timestamp(start_us + duration_s * 1000000) AS "end", sum(price) AS "sum", count(*) AS "count"
FROM b GROUP BY duration_s, symbol, start_us
"""

COMMIT_CLOCKS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}
SELECT batch_id, make_timestamp(clock) AS clock, make_timestamp(clock - 10000000) AS cutoff,
       CAST(n_rows AS BIGINT) AS "rows"
FROM clocks
"""

WINDOW_UPDATES_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       total AS "sum", n AS "count", batch_id
FROM updates
"""

WINDOW_UPDATES_LAGGED_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()},
lagged AS (SELECT batch_id, lag(clock) OVER (ORDER BY batch_id) AS clock FROM clocks),
acc AS (
  SELECT t.* FROM t JOIN lagged USING (batch_id)
  WHERE t.us IS NOT NULL AND (clock IS NULL OR start_us + 1000000 > clock - 10000000)
)
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       sum(sum(price)) OVER w AS "sum", CAST(sum(count(*)) OVER w AS BIGINT) AS "count", batch_id
FROM acc GROUP BY symbol, start_us, batch_id
WINDOW w AS (PARTITION BY symbol, start_us ORDER BY batch_id)
"""

DROPPED_TICKS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}
SELECT t.symbol, make_timestamp(t.us) AS "timestamp", t.price, t.batch_id,
       make_timestamp(t.start_us + 1000000) AS "end", make_timestamp(clock) AS clock
FROM t JOIN clocks USING (batch_id)
WHERE t.us IS NOT NULL AND clock IS NOT NULL AND t.start_us + 1000000 <= clock - 10000000
"""

LATE_TICK_REPAIR_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()},
judged AS (
  SELECT t.*, clock IS NULL OR start_us + 1000000 > clock - 10000000 AS ok
  FROM t JOIN clocks USING (batch_id) WHERE t.us IS NOT NULL
)
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       sum(price) FILTER (ok) AS streamed_sum, count(*) FILTER (ok) AS streamed_count,
       sum(price) AS "sum", count(*) AS "count"
FROM judged GROUP BY symbol, start_us HAVING NOT bool_and(ok)
"""

WINDOW_CHANGELOG_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_CHANGELOG.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       total AS "sum", n AS "count", batch_id, diff
FROM changes
"""

PURGED_WINDOWS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_LAST.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       total AS "sum", n AS "count", purge_batch AS batch_id
FROM last_totals WHERE purge_batch IS NOT NULL
"""

LIVE_WINDOWS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_LAST.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       total AS "sum", n AS "count"
FROM last_totals WHERE purge_batch IS NULL
"""

FINAL_WINDOWS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_LAST.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", make_timestamp(start_us + 1000000) AS "end",
       total AS "sum", n AS "count", purge_batch IS NOT NULL AS purged
FROM last_totals
"""

LIVE_WINDOW_COUNTS_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_LAST.strip()},
opened AS (SELECT first_batch AS batch_id, count(*) AS k FROM last_totals GROUP BY 1),
purged AS (SELECT purge_batch AS batch_id, count(*) AS k FROM last_totals WHERE purge_batch IS NOT NULL GROUP BY 1),
per_commit AS (
  SELECT c.batch_id, coalesce(o.k, 0) AS opened, coalesce(p.k, 0) AS purged
  FROM clocks c LEFT JOIN opened o USING (batch_id) LEFT JOIN purged p USING (batch_id)
)
SELECT batch_id,
       CAST(sum(opened - purged) OVER (ORDER BY batch_id) AS BIGINT) AS live,
       CAST(opened AS BIGINT) AS opened, CAST(purged AS BIGINT) AS purged
FROM per_commit
"""

CHANGELOG_LATENCY_SQL = f"""
WITH {_TICKS_US.strip()}, {_CLOCKS.strip()}, {_UPDATES.strip()}, {_CHANGELOG.strip()}
SELECT symbol, make_timestamp(start_us) AS "start", batch_id, diff,
       (1709560800000000 + (batch_id + 1) * 100000 - (start_us + 1000000)) / 1000.0 AS delay
FROM changes
"""
