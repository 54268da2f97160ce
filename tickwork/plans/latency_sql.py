"""Reference SQL (DuckDB dialect) for the latency-log jobs in :mod:`tickwork.plans.latency`.

Every statement starts from the same parse of ``latency_lines``: a line is a
record when it is valid JSON, an object, its number fields hold numbers (or
null) and its text fields hold strings (or null). Quartiles are picked by
``row_number`` at 0-based index ``floor((n - 1) q + 0.5)``.
"""

_PARSE = r"""
lines AS (
  SELECT line_id, broker, line,
         line IS NULL OR regexp_matches(line, '^\s*$') AS blank,
         coalesce(json_valid(line), false) AS valid,
         CASE WHEN coalesce(json_valid(line), false) THEN line ELSE '{}' END AS j
  FROM latency_lines
),
parsed AS (
  SELECT line_id, broker, line, j,
    CASE
      WHEN blank THEN 'blank'
      WHEN NOT valid THEN 'reject'
      WHEN json_type(j) <> 'OBJECT' THEN 'reject'
      WHEN coalesce(json_type(j, '$.delay'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'reject'
      WHEN coalesce(json_type(j, '$.sum'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'reject'
      WHEN coalesce(json_type(j, '$.count'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'reject'
      WHEN coalesce(json_type(j, '$.symbol'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'reject'
      WHEN coalesce(json_type(j, '$.window_end'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'reject'
      ELSE 'record'
    END AS kind
  FROM lines
),
recs AS (
  SELECT line_id, broker,
         json_extract_string(j, '$.symbol') AS symbol,
         CAST(json_extract_string(j, '$.delay') AS DOUBLE) AS delay,
         json_extract_string(j, '$.window_end') AS window_end,
         CAST(json_extract_string(j, '$.sum') AS DOUBLE) AS "sum",
         CAST(json_extract_string(j, '$.count') AS DOUBLE) AS "count"
  FROM parsed WHERE kind = 'record'
),
kept AS (SELECT * FROM recs WHERE delay < 10000)"""

READ_LATENCY_LOG_SQL = f"WITH {_PARSE.strip()} SELECT * FROM recs"

LATENCY_LINE_REJECTS_SQL = f"WITH {_PARSE.strip()} SELECT line_id, broker, line FROM parsed WHERE kind = 'reject'"

LATENCY_CUTOFF_FILTER_SQL = f"WITH {_PARSE.strip()} SELECT * FROM kept"

LATENCY_OUTLIERS_SQL = f"WITH {_PARSE.strip()} SELECT * FROM kept WHERE delay > 100"

LATENCY_REPORT_SQL = f"""
WITH {_PARSE.strip()}
SELECT broker,
       count(*) FILTER (WHERE delay >= 10000) AS removed,
       count(*) FILTER (WHERE delay < 10000) AS kept,
       count(*) FILTER (WHERE delay < 10000 AND delay < 0) AS early,
       count(*) FILTER (WHERE delay < 10000 AND delay >= 0 AND delay < 50) AS within_50,
       count(*) FILTER (WHERE delay < 10000 AND delay > 200) AS over_200,
       count(DISTINCT window_end) FILTER (WHERE delay < 10000 AND delay > 200) AS outlier_windows
FROM recs GROUP BY broker
"""

OUTLIER_WINDOWS_SQL = f"""
WITH {_PARSE.strip()}
SELECT broker, window_end, count(*) AS outliers, count(DISTINCT symbol) AS symbols, max(delay) AS max_delay
FROM kept WHERE delay > 200 GROUP BY broker, window_end
"""

LATENCY_BY_BROKER_SQL = f"""
WITH {_PARSE.strip()},
d AS (SELECT broker, delay FROM kept WHERE NOT isnan(delay)),
r AS (SELECT broker, delay, row_number() OVER (PARTITION BY broker ORDER BY delay) - 1 AS i,
             count(*) OVER (PARTITION BY broker) AS n FROM d)
SELECT broker, count(*) AS n, avg(delay) AS mean, stddev_samp(delay) AS std, min(delay) AS "min",
       max(delay) FILTER (WHERE i = floor((n - 1) * 0.25 + 0.5)) AS q25,
       max(delay) FILTER (WHERE i = floor((n - 1) * 0.5 + 0.5)) AS q50,
       max(delay) FILTER (WHERE i = floor((n - 1) * 0.75 + 0.5)) AS q75,
       max(delay) AS "max"
FROM r GROUP BY broker
"""

LATENCY_BY_SYMBOL_SQL = f"""
WITH {_PARSE.strip()}
SELECT broker, symbol, count(*) AS updates, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 200) AS over_200
FROM kept GROUP BY broker, symbol
"""

LATENCY_HISTOGRAM_FIXED_WIDTH_SQL = f"""
WITH {_PARSE.strip()},
v AS (SELECT delay FROM kept WHERE NOT isnan(delay) AND NOT isinf(delay)),
c AS (SELECT CAST(floor(delay / 100) AS BIGINT) AS i, count(*) AS n FROM v GROUP BY 1),
b AS (SELECT unnest(generate_series((SELECT min(i) FROM c), (SELECT max(i) FROM c))) AS i)
SELECT CAST(b.i * 100 AS DOUBLE) AS bin_start, CAST((b.i + 1) * 100 AS DOUBLE) AS bin_end,
       coalesce(c.n, 0) AS "count"
FROM b LEFT JOIN c USING (i)
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {_PARSE.strip()},
v AS (SELECT delay FROM kept WHERE NOT isnan(delay) AND NOT isinf(delay)),
s AS (SELECT count(*) AS n, min(delay) AS lo, max(delay) AS hi,
             quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.75) AS q3 FROM v),
k AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / least(
                  greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / sqrt(n) / 2),
                  (hi - lo) / (log2(n) + 1))) AS BIGINT) END AS k
      FROM s WHERE n > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin,
             CASE WHEN k.hi = k.lo THEN k.lo ELSE i * ((k.hi - k.lo) / k.k) + k.lo END AS b_lo,
             CASE WHEN i + 1 >= k.k THEN k.hi ELSE (i + 1) * ((k.hi - k.lo) / k.k) + k.lo END AS b_hi,
             i + 1 >= k.k AS last_bin
      FROM k, range(k.k) r(i))
SELECT bin, b_lo AS lo, b_hi AS hi,
       (SELECT count(*) FROM v WHERE v.delay >= b_lo AND (v.delay < b_hi OR (last_bin AND v.delay <= b_hi))) AS "count"
FROM b
"""

_DESCRIBE_NUM = """
SELECT '{c}' AS "column", count({c}) AS "count", count(*) - count({c}) AS null_count,
       avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS "min",
       max({c}) FILTER (WHERE i = floor((n - 1) * 0.25 + 0.5)) AS q25,
       max({c}) FILTER (WHERE i = floor((n - 1) * 0.5 + 0.5)) AS q50,
       max({c}) FILTER (WHERE i = floor((n - 1) * 0.75 + 0.5)) AS q75,
       max({c}) AS "max", CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM (SELECT {c}, CASE WHEN {c} IS NOT NULL THEN row_number() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 END AS i,
             count({c}) OVER () AS n FROM kept)"""

_DESCRIBE_TEXT = """
SELECT '{c}' AS "column", count({c}) AS "count", count(*) - count({c}) AS null_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS "min",
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS "max", min({c}) AS min_text, max({c}) AS max_text
FROM kept"""

LATENCY_ANALYSIS_SQL = f"""
WITH {_PARSE.strip()}
{_DESCRIBE_TEXT.format(c='symbol')}
UNION ALL {_DESCRIBE_NUM.format(c='delay')}
UNION ALL {_DESCRIBE_TEXT.format(c='window_end')}
UNION ALL {_DESCRIBE_NUM.format(c='"sum"')}
UNION ALL {_DESCRIBE_NUM.format(c='"count"')}
""".replace("'\"sum\"'", "'sum'").replace("'\"count\"'", "'count'")
