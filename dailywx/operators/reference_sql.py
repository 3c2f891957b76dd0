"""Reference SQL (DuckDB dialect) stating what the operators return.

Each constant is a complete query over the tables registered as views under
their own names.  The test suite runs them with DuckDB and compares the
results with the Spark jobs.  In-order ingestion is recursive and has no
entry here; the tests check it against a plain Python replay instead.
"""

# The characters a line's strip() removes, as a DuckDB character list.
_WHITE_SPACE = (
    "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
    "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
    "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))"
)

# Discovered files and their parsed lines.
PARSED_LINES_CTE = f"""
WITH files AS (
  SELECT batch_id, path, left(path, length(path) - 4) AS station_id, size_bytes, landed_at
  FROM landing_files
  WHERE position('/' IN path) = 0 AND suffix(path, '.txt')
), lines AS (
  SELECT l.batch_id, l.path, f.station_id, l.line_no, l.line, trim(l.line, {_WHITE_SPACE}) AS stripped
  FROM landing_lines l JOIN files f ON l.batch_id = f.batch_id AND l.path = f.path
), split AS (
  SELECT *, string_split(stripped, chr(9)) AS parts FROM lines
), fields AS (
  SELECT *, len(parts) = 4 AS four,
         CASE WHEN len(parts) = 4 THEN parts[1] END AS f1,
         CASE WHEN len(parts) = 4 THEN parts[2] END AS f2,
         CASE WHEN len(parts) = 4 THEN parts[3] END AS f3,
         CASE WHEN len(parts) = 4 THEN parts[4] END AS f4
  FROM split
), values_ AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[0-9]{{8}}') AND f1[1:4] <> '0000'
         THEN CAST(try_strptime(f1, '%Y%m%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(f2, {_WHITE_SPACE}), '[+-]?[0-9]+') THEN TRY_CAST(trim(f2, {_WHITE_SPACE}) AS INTEGER) END AS v2,
    CASE WHEN regexp_full_match(trim(f3, {_WHITE_SPACE}), '[+-]?[0-9]+') THEN TRY_CAST(trim(f3, {_WHITE_SPACE}) AS INTEGER) END AS v3,
    CASE WHEN regexp_full_match(trim(f4, {_WHITE_SPACE}), '[+-]?[0-9]+') THEN TRY_CAST(trim(f4, {_WHITE_SPACE}) AS INTEGER) END AS v4
  FROM fields
), parsed AS (
  SELECT *, CASE WHEN four THEN d IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL END AS ok
  FROM values_
), bad AS (
  SELECT batch_id, path, station_id, min(line_no) AS first_bad_line
  FROM parsed WHERE four AND NOT ok GROUP BY ALL
), recs AS (
  SELECT p.batch_id, p.path, p.station_id, p.line_no, p.d AS date,
         NULLIF(p.v2, -9999) AS max_temp, NULLIF(p.v3, -9999) AS min_temp, NULLIF(p.v4, -9999) AS precipitation
  FROM parsed p ANTI JOIN bad b ON p.batch_id = b.batch_id AND p.path = b.path
  WHERE p.four
), file_dates AS (
  SELECT batch_id, path, station_id, date, count(*) AS n FROM recs GROUP BY ALL
), verdicts AS (
  SELECT f.batch_id, f.path, f.station_id,
    CASE WHEN b.first_bad_line IS NOT NULL THEN 'parse_error'
         WHEN EXISTS (SELECT 1 FROM file_dates x WHERE x.batch_id = f.batch_id AND x.path = f.path AND x.n > 1)
           OR EXISTS (SELECT 1 FROM file_dates x JOIN stored_records s ON s.station_id = x.station_id AND s.date = x.date
                      WHERE x.batch_id = f.batch_id AND x.path = f.path)
         THEN 'duplicate_key' ELSE 'loaded' END AS status,
    (SELECT count(*) FROM recs r WHERE r.batch_id = f.batch_id AND r.path = f.path) AS n_parsed
  FROM files f LEFT JOIN bad b ON f.batch_id = b.batch_id AND f.path = b.path
)
"""

DISCOVERED_FILES_SQL = PARSED_LINES_CTE + """
SELECT f.batch_id, f.path, f.station_id,
       (SELECT count(*) FROM landing_lines l WHERE l.batch_id = f.batch_id AND l.path = f.path) AS n_lines,
       f.size_bytes
FROM files f
"""

SCAN_STATION_LINES_SQL = PARSED_LINES_CTE + "SELECT batch_id, path, station_id, line_no, line FROM lines"

WELL_FORMED_LINES_SQL = PARSED_LINES_CTE + "SELECT batch_id, path, line_no, f1, f2, f3, f4 FROM parsed WHERE four"

PARSE_STATION_LINES_SQL = PARSED_LINES_CTE + """
SELECT batch_id, path, line_no, station_id, ok,
       CASE WHEN ok THEN d END AS date,
       CASE WHEN ok THEN NULLIF(v2, -9999) END AS max_temp,
       CASE WHEN ok THEN NULLIF(v3, -9999) END AS min_temp,
       CASE WHEN ok THEN NULLIF(v4, -9999) END AS precipitation
FROM parsed WHERE four
"""

UNPARSABLE_FILES_SQL = PARSED_LINES_CTE + "SELECT batch_id, path, station_id, first_bad_line FROM bad"

MALFORMED_LINES_SQL = PARSED_LINES_CTE + """
SELECT p.batch_id, p.path, p.line_no, p.stripped AS line
FROM parsed p LEFT JOIN bad b ON p.batch_id = b.batch_id AND p.path = b.path
WHERE NOT p.four AND (b.first_bad_line IS NULL OR p.line_no < b.first_bad_line)
"""

MALFORMED_LINE_COUNTS_SQL = PARSED_LINES_CTE + """
SELECT p.batch_id, p.path, count(*) AS n_malformed, count(*) FILTER (WHERE p.stripped = '') AS blank_lines,
       min(p.line_no) AS first_line_no
FROM parsed p LEFT JOIN bad b ON p.batch_id = b.batch_id AND p.path = b.path
WHERE NOT p.four AND (b.first_bad_line IS NULL OR p.line_no < b.first_bad_line)
GROUP BY ALL
"""

DUPLICATE_DATE_FILES_SQL = PARSED_LINES_CTE + """
SELECT batch_id, path, station_id, count(*) AS n_repeated_dates FROM file_dates WHERE n > 1 GROUP BY ALL
"""

ALREADY_LOADED_FILES_SQL = PARSED_LINES_CTE + """
SELECT x.batch_id, x.path, x.station_id,
       count(s.station_id) AS n_stored_days, count(*) - count(s.station_id) AS n_new_days
FROM file_dates x LEFT JOIN (SELECT DISTINCT station_id, date FROM stored_records) s
  ON s.station_id = x.station_id AND s.date = x.date
GROUP BY ALL HAVING count(s.station_id) > 0
"""

FILE_OUTCOMES_SQL = PARSED_LINES_CTE + """
SELECT batch_id, path, station_id, status, CASE WHEN status = 'loaded' THEN n_parsed ELSE 0 END AS n_records
FROM verdicts
"""

ADMITTED_RECORDS_SQL = PARSED_LINES_CTE + """
SELECT r.batch_id, r.station_id, r.date, r.max_temp, r.min_temp, r.precipitation
FROM recs r JOIN verdicts v ON r.batch_id = v.batch_id AND r.path = v.path
WHERE v.status = 'loaded'
"""

INGEST_SUMMARY_SQL = PARSED_LINES_CTE + """
SELECT b.batch_id,
       count(v.path) AS files_found,
       count(v.path) FILTER (WHERE v.status = 'loaded') AS files_processed,
       coalesce(sum(CASE WHEN v.status = 'loaded' THEN v.n_parsed END), 0) AS records_ingested
FROM landing_batches b LEFT JOIN verdicts v ON v.batch_id = b.batch_id
GROUP BY b.batch_id
"""

REDELIVERED_STATIONS_SQL = PARSED_LINES_CTE + """
, content AS (
  SELECT f.batch_id, f.path, f.station_id, b.opened_at,
         (SELECT string_agg(CAST(l.line_no AS VARCHAR) || ':' || l.line, chr(0) ORDER BY l.line_no)
          FROM landing_lines l WHERE l.batch_id = f.batch_id AND l.path = f.path) AS body,
         (SELECT count(*) FROM landing_lines l WHERE l.batch_id = f.batch_id AND l.path = f.path) AS n
  FROM files f JOIN landing_batches b ON b.batch_id = f.batch_id
), per_station AS (
  SELECT station_id, count(*) AS n_deliveries,
         arg_min(batch_id, (opened_at, batch_id)) AS first_batch_id,
         arg_max(batch_id, (opened_at, batch_id)) AS last_batch_id
  FROM content GROUP BY station_id HAVING count(*) > 1
), pairs AS (
  SELECT station_id, sum(k * (k - 1) / 2) AS identical_pairs
  FROM (SELECT station_id, n, coalesce(body, '') AS body, count(*) AS k FROM content GROUP BY ALL)
  GROUP BY station_id
)
SELECT s.station_id, s.n_deliveries, s.first_batch_id, s.last_batch_id, CAST(p.identical_pairs AS BIGINT) AS identical_pairs
FROM per_station s JOIN pairs p USING (station_id)
"""

LATE_LANDED_FILES_SQL = """
WITH ordered AS (
  SELECT batch_id, lead(opened_at) OVER (ORDER BY opened_at, batch_id) AS next_opened_at FROM landing_batches
)
SELECT f.batch_id, f.path, f.landed_at, o.next_opened_at,
       CAST(floor(epoch_us(f.landed_at - o.next_opened_at) / 1000000) AS BIGINT) AS delay_seconds
FROM landing_files f JOIN ordered o USING (batch_id)
WHERE o.next_opened_at IS NOT NULL AND f.landed_at >= o.next_opened_at
"""

RECORDS_KEY_VIOLATIONS_SQL = """
SELECT station_id, date, count(*) AS n,
       CASE WHEN station_id IS NULL OR date IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM stored_records GROUP BY station_id, date
HAVING station_id IS NULL OR date IS NULL OR count(*) > 1
"""

STATISTICS_KEY_VIOLATIONS_SQL = """
SELECT station_id, year, count(*) AS n,
       CASE WHEN station_id IS NULL OR year IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM stored_statistics GROUP BY station_id, year
HAVING station_id IS NULL OR year IS NULL OR count(*) > 1
"""

COMPLETE_DAYS_SQL = """
SELECT * FROM stored_records
WHERE max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999
"""

YEARLY_STATISTICS_SQL = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(max_temp) AS DOUBLE) / (10 * count(*)) AS avg_max_temp,
       CAST(sum(min_temp) AS DOUBLE) / (10 * count(*)) AS avg_min_temp,
       CAST(sum(precipitation) AS DOUBLE) / 100.0 AS total_precipitation
FROM stored_records
WHERE max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999
GROUP BY ALL
"""

REFRESHED_COUNT_SQL = f"SELECT count(*) AS n_refreshed FROM ({YEARLY_STATISTICS_SQL})"

MISSING_MEASURE_COUNTS_SQL = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999) AS n_complete,
       count(*) FILTER (WHERE max_temp IS NULL OR max_temp = -9999) AS missing_max,
       count(*) FILTER (WHERE min_temp IS NULL OR min_temp = -9999) AS missing_min,
       count(*) FILTER (WHERE precipitation IS NULL OR precipitation = -9999) AS missing_precip
FROM stored_records GROUP BY ALL
"""

DROPPED_STATION_YEARS_SQL = f"""
SELECT station_id, year, n_days, missing_max, missing_min, missing_precip
FROM ({MISSING_MEASURE_COUNTS_SQL}) WHERE n_complete = 0
"""

LEGACY_SENTINEL_RECORDS_SQL = """
SELECT *, CAST((coalesce(max_temp = -9999, false))::INT + (coalesce(min_temp = -9999, false))::INT
               + (coalesce(precipitation = -9999, false))::INT AS INTEGER) AS n_sentinels
FROM stored_records
WHERE max_temp = -9999 OR min_temp = -9999 OR precipitation = -9999
"""

STALE_STATISTICS_SQL = f"""
SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM stored_records r WHERE r.station_id = s.station_id
                              AND year(r.date) = s.year) THEN 'no_complete_day' ELSE 'no_records' END AS reason
FROM stored_statistics s
WHERE NOT EXISTS (SELECT 1 FROM ({YEARLY_STATISTICS_SQL}) f WHERE f.station_id = s.station_id AND f.year = s.year)
"""

STATISTICS_RECONCILIATION_SQL = f"""
WITH fresh AS ({YEARLY_STATISTICS_SQL}),
j AS (
  SELECT coalesce(s.station_id, f.station_id) AS station_id, coalesce(s.year, f.year) AS year,
         s.station_id IS NOT NULL AS in_s, f.station_id IS NOT NULL AS in_f,
         s.avg_max_temp AS s1, f.avg_max_temp AS f1, s.avg_min_temp AS s2, f.avg_min_temp AS f2,
         s.total_precipitation AS s3, f.total_precipitation AS f3
  FROM stored_statistics s FULL JOIN fresh f ON s.station_id = f.station_id AND s.year = f.year
)
SELECT station_id, year,
  CASE WHEN NOT in_s THEN 'insert' WHEN NOT in_f THEN 'stale'
       WHEN ((s1 IS NULL AND f1 IS NULL) OR coalesce(abs(s1 - f1) <= 1e-9 * greatest(abs(s1), abs(f1)), false))
        AND ((s2 IS NULL AND f2 IS NULL) OR coalesce(abs(s2 - f2) <= 1e-9 * greatest(abs(s2), abs(f2)), false))
        AND ((s3 IS NULL AND f3 IS NULL) OR coalesce(abs(s3 - f3) <= 1e-9 * greatest(abs(s3), abs(f3)), false))
       THEN 'same' ELSE 'update' END AS state
FROM j
"""

REFRESH_STATISTICS_SQL = f"""
WITH fresh AS ({YEARLY_STATISTICS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored_statistics s ANTI JOIN fresh f ON s.station_id = f.station_id AND s.year = f.year
"""

_INT = "'[+-]?[0-9]+'"

VALIDATE_API_REQUESTS_SQL = f"""
SELECT request_id,
  CASE WHEN endpoint = '/' THEN 200
       WHEN endpoint IN ('/api/weather/', '/api/weather/stats/') THEN 307
       WHEN endpoint NOT IN ('/api/weather', '/api/weather/stats') THEN 404
       WHEN page IS NOT NULL AND NOT (regexp_full_match(page, {_INT}) AND NOT starts_with(page, '-')
                                      AND regexp_matches(page, '[1-9]')) THEN 422
       WHEN page_size IS NOT NULL AND NOT coalesce(regexp_full_match(page_size, {_INT})
                                      AND TRY_CAST(page_size AS HUGEINT) BETWEEN 1 AND 100, false) THEN 422
       WHEN endpoint = '/api/weather/stats' AND year IS NOT NULL AND NOT regexp_full_match(year, {_INT}) THEN 422
       ELSE 200 END AS status
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests)
"""

_ACCEPTED = f"""
accepted AS (
  SELECT r.*,
         CASE WHEN r.page IS NULL THEN 1 ELSE TRY_CAST(r.page AS HUGEINT) END AS page_no,
         CASE WHEN r.page_size IS NULL THEN 10 ELSE TRY_CAST(r.page_size AS HUGEINT) END AS size
  FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) r
  JOIN ({VALIDATE_API_REQUESTS_SQL}) v USING (request_id)
  WHERE v.status = 200 AND r.endpoint IN ('/api/weather', '/api/weather/stats')
)"""

_RECORD_MATCHES = f"""
WITH {_ACCEPTED},
rec_req AS (
  SELECT *, CASE WHEN date IS NULL OR date = '' THEN NULL
                 WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day,
            date IS NOT NULL AND date <> '' AS has_date
  FROM accepted WHERE endpoint = '/api/weather'
), rec_matches AS (
  SELECT q.request_id, q.page_no, q.size, r.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY r.station_id, r.date) AS rk
  FROM rec_req q JOIN stored_records r
    ON (q.station_id IS NULL OR q.station_id = '' OR r.station_id = q.station_id)
   AND (NOT q.has_date OR r.date = q.day)
)"""

ANSWER_RECORD_REQUESTS_SQL = _RECORD_MATCHES + """
SELECT request_id, CAST(rk - (page_no - 1) * size AS INTEGER) AS position,
       station_id, date, max_temp, min_temp, precipitation
FROM rec_matches WHERE rk > (page_no - 1) * size AND rk <= page_no * size
"""

_STAT_MATCHES = f"""
WITH {_ACCEPTED},
st_req AS (
  SELECT *, CASE WHEN year IS NULL THEN NULL ELSE TRY_CAST(year AS HUGEINT) END AS y
  FROM accepted WHERE endpoint = '/api/weather/stats'
), st_matches AS (
  SELECT q.request_id, q.page_no, q.size, s.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY s.station_id, s.year) AS rk
  FROM st_req q JOIN stored_statistics s
    ON (q.station_id IS NULL OR q.station_id = '' OR s.station_id = q.station_id)
   AND (q.y IS NULL OR q.y = 0 OR s.year = q.y)
)"""

ANSWER_STATISTICS_REQUESTS_SQL = _STAT_MATCHES + """
SELECT request_id, CAST(rk - (page_no - 1) * size AS INTEGER) AS position,
       station_id, year, avg_max_temp, avg_min_temp, total_precipitation
FROM st_matches WHERE rk > (page_no - 1) * size AND rk <= page_no * size
"""

REQUEST_ROW_COUNTS_SQL = f"""
WITH {_ACCEPTED},
rec_req AS (
  SELECT *, CASE WHEN date IS NULL OR date = '' THEN NULL
                 WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day,
            date IS NOT NULL AND date <> '' AS has_date
  FROM accepted WHERE endpoint = '/api/weather'
), st_req AS (
  SELECT *, CASE WHEN year IS NULL THEN NULL ELSE TRY_CAST(year AS HUGEINT) END AS y
  FROM accepted WHERE endpoint = '/api/weather/stats'
), counts AS (
  SELECT q.request_id, q.endpoint, q.page_no, q.size,
         (SELECT count(*) FROM stored_records r
          WHERE (q.station_id IS NULL OR q.station_id = '' OR r.station_id = q.station_id)
            AND (NOT q.has_date OR r.date = q.day)) AS n_matches
  FROM rec_req q
  UNION ALL
  SELECT q.request_id, q.endpoint, q.page_no, q.size,
         (SELECT count(*) FROM stored_statistics s
          WHERE (q.station_id IS NULL OR q.station_id = '' OR s.station_id = q.station_id)
            AND (q.y IS NULL OR q.y = 0 OR s.year = q.y)) AS n_matches
  FROM st_req q
)
SELECT request_id, endpoint, n_matches,
       CAST(least(size, greatest(0, n_matches - (page_no - 1) * size)) AS BIGINT) AS n_returned
FROM counts
"""

QUERY_RECORDS_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY station_id, date) AS INTEGER) AS position, *
FROM (SELECT * FROM stored_records WHERE station_id = 'QMW00000007' ORDER BY station_id, date LIMIT 100 OFFSET 100)
"""

QUERY_STATISTICS_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY station_id, year) AS INTEGER) AS position, *
FROM (SELECT * FROM stored_statistics WHERE year = 2010 ORDER BY station_id, year LIMIT 100 OFFSET 0)
"""

INVERTED_TEMPERATURE_DAYS_SQL = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       count(*) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999) AS n_judged,
       count(*) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999 AND min_temp > max_temp) AS n_inverted,
       max(min_temp - max_temp) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999 AND min_temp > max_temp)
         AS max_excess
FROM stored_records GROUP BY ALL
HAVING count(*) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999 AND min_temp > max_temp) > 0
"""

STORED_RECORDS_SQL = "SELECT station_id, date, max_temp, min_temp, precipitation FROM stored_records"

STORED_STATISTICS_SQL = (
    "SELECT station_id, year, avg_max_temp, avg_min_temp, total_precipitation FROM stored_statistics"
)

STATION_DAY_GAPS_SQL = """
WITH days AS (
  SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
  FROM stored_records GROUP BY station_id
), missing AS (
  SELECT d.station_id, d.day,
         d.day - CAST(row_number() OVER (PARTITION BY d.station_id ORDER BY d.day) AS INTEGER) AS run
  FROM days d ANTI JOIN stored_records r ON r.station_id = d.station_id AND r.date = d.day
)
SELECT station_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days FROM missing GROUP BY station_id, run
"""

# Present values, one row per measure, with those of the calendar days around.
_NEIGHBOURS_CTE = """
WITH vals AS (
  SELECT station_id, date, 'max_temp' AS measure, NULLIF(max_temp, -9999)::BIGINT AS value FROM stored_records
  UNION ALL SELECT station_id, date, 'min_temp', NULLIF(min_temp, -9999) FROM stored_records
  UNION ALL SELECT station_id, date, 'precipitation', NULLIF(precipitation, -9999) FROM stored_records
), spikes AS (
  SELECT v.station_id, v.date, v.measure, v.value, p.value AS previous_value, n.value AS next_value
  FROM vals v
  JOIN vals p ON p.station_id = v.station_id AND p.measure = v.measure AND p.date = v.date - 1
  JOIN vals n ON n.station_id = v.station_id AND n.measure = v.measure AND n.date = v.date + 1
  WHERE least(abs(v.value - p.value), abs(v.value - n.value)) >= CASE v.measure WHEN 'precipitation' THEN 1000 ELSE 250 END
    AND sign(v.value - p.value) = sign(v.value - n.value)
)
"""

SPIKE_DAYS_SQL = _NEIGHBOURS_CTE + "SELECT * FROM spikes"

SCREENED_RECORDS_SQL = _NEIGHBOURS_CTE + """
, inverted AS (
  SELECT station_id, date FROM stored_records WHERE max_temp <> -9999 AND min_temp <> -9999 AND min_temp > max_temp
), judged AS (
  SELECT v.*, v.value IS NOT NULL AND (
      EXISTS (SELECT 1 FROM spikes s WHERE s.station_id = v.station_id AND s.date = v.date AND s.measure = v.measure)
      OR (measure = 'precipitation' AND value < 0)
      OR (measure <> 'precipitation' AND (value < -900 OR value > 600))
      OR (measure <> 'precipitation' AND (station_id, date) IN (SELECT (station_id, date) FROM inverted))
    ) AS bad
  FROM vals v
)
SELECT station_id, date,
  max(value) FILTER (WHERE measure = 'max_temp' AND NOT bad) AS max_temp,
  max(value) FILTER (WHERE measure = 'min_temp' AND NOT bad) AS min_temp,
  max(value) FILTER (WHERE measure = 'precipitation' AND NOT bad) AS precipitation,
  count(*) FILTER (WHERE bad) AS n_withdrawn
FROM judged GROUP BY station_id, date
"""

_ANOMALIES_CTE = """
WITH days AS (
  SELECT station_id, year(date) AS year, month(date) AS month, max_temp, min_temp
  FROM stored_records WHERE max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999
), normals AS (
  SELECT station_id, month, avg(max_temp) / 10 AS max_normal, avg(min_temp) / 10 AS min_normal FROM days GROUP BY ALL
), months AS (
  SELECT station_id, year, month, count(*) AS n_days, avg(max_temp) / 10 AS avg_max_temp, avg(min_temp) / 10 AS avg_min_temp
  FROM days GROUP BY ALL
), anomalies AS (
  SELECT m.*, avg_max_temp - max_normal AS max_temp_anomaly, avg_min_temp - min_normal AS min_temp_anomaly
  FROM months m JOIN normals USING (station_id, month)
)
"""

MONTHLY_ANOMALIES_SQL = _ANOMALIES_CTE + "SELECT * FROM anomalies"

TEMPERATURE_TRENDS_SQL = _ANOMALIES_CTE + """
SELECT station_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_months,
  10 * regr_slope(max_temp_anomaly, year + (month - 1) / 12) AS trend_max_temp,
  10 * regr_slope(min_temp_anomaly, year + (month - 1) / 12) AS trend_min_temp
FROM anomalies GROUP BY station_id HAVING min(year) < max(year)
"""

GROWING_SEASONS_SQL = """
WITH days AS (
  SELECT station_id, year(date) AS year, date, nullif(max_temp, -9999) AS high, nullif(min_temp, -9999) AS low FROM stored_records
), frosts AS (
  SELECT station_id, year, max(date) FILTER (low <= 0 AND month(date) < 7) AS last_spring_frost,
    min(date) FILTER (low <= 0 AND month(date) >= 7) AS first_autumn_frost
  FROM days GROUP BY ALL HAVING count(low) > 0
)
SELECT f.*, count(d.date) AS n_days,
  coalesce(sum((least(greatest(high / 10, 10), 30) + least(greatest(low / 10, 10), 30)) / 2 - 10), 0) AS growing_degree_days
FROM frosts f LEFT JOIN days d ON d.station_id = f.station_id AND d.year = f.year AND high IS NOT NULL AND low IS NOT NULL
  AND (last_spring_frost IS NULL OR date > last_spring_frost) AND (first_autumn_frost IS NULL OR date < first_autumn_frost)
GROUP BY ALL
"""

HEAT_AND_COLD_SPELLS_SQL = """
WITH days AS (
  SELECT station_id, date, dayofyear(make_date(2001, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) AS no,
    nullif(max_temp, -9999) AS high, nullif(min_temp, -9999) AS low FROM stored_records
), extreme AS (
  SELECT a.station_id, a.date, any_value(a.high) AS high, any_value(a.low) AS low,
    10 * count(*) FILTER (b.high < a.high) >= 9 * count(b.high) AND any_value(a.high) IS NOT NULL AS hot,
    10 * count(*) FILTER (b.low > a.low) >= 9 * count(b.low) AND any_value(a.low) IS NOT NULL AS cold
  FROM days a JOIN days b ON a.station_id = b.station_id AND (abs(a.no - b.no) <= 7 OR abs(a.no - b.no) >= 358) GROUP BY a.station_id, a.date
), found AS (
  SELECT station_id, 'hot' AS kind, date, high AS value FROM extreme WHERE hot
  UNION ALL SELECT station_id, 'cold', date, low FROM extreme WHERE cold
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id, kind ORDER BY date) AS INTEGER) AS run FROM found
)
SELECT station_id, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
  CASE WHEN kind = 'hot' THEN max(value) ELSE min(value) END AS peak
FROM runs GROUP BY station_id, kind, run HAVING count(*) >= 3
"""

_DELIVERED_CTE = PARSED_LINES_CTE + """
, delivered AS (
  SELECT r.station_id, r.date, r.max_temp, r.min_temp, r.precipitation, r.batch_id, b.opened_at
  FROM recs r JOIN landing_batches b USING (batch_id)
  WHERE NOT EXISTS (SELECT 1 FROM file_dates x WHERE x.batch_id = r.batch_id AND x.path = r.path AND x.n > 1)
  UNION ALL SELECT station_id, date, max_temp, min_temp, precipitation, NULL, NULL FROM stored_records
)
"""

MERGE_CORRECTED_FILES_SQL = _DELIVERED_CTE + """
SELECT station_id, date, max_temp, min_temp, precipitation, batch_id AS source_batch_id FROM delivered
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY opened_at DESC NULLS LAST, batch_id DESC NULLS LAST) = 1
"""

RECORD_HISTORY_SQL = _DELIVERED_CTE + """
, changes AS (
  SELECT *, row_number() OVER w = 1 OR max_temp IS DISTINCT FROM lag(max_temp) OVER w
      OR min_temp IS DISTINCT FROM lag(min_temp) OVER w OR precipitation IS DISTINCT FROM lag(precipitation) OVER w AS opens
  FROM delivered WINDOW w AS (PARTITION BY station_id, date ORDER BY opened_at NULLS FIRST, batch_id NULLS FIRST)
)
SELECT station_id, date, row_number() OVER w AS version, max_temp, min_temp, precipitation,
       batch_id AS from_batch_id, lead(batch_id) OVER w AS to_batch_id
FROM changes WHERE opens WINDOW w AS (PARTITION BY station_id, date ORDER BY opened_at NULLS FIRST, batch_id NULLS FIRST)
"""

REQUEST_TRAFFIC_SQL = f"""
SELECT CAST(r.requested_at AS DATE) AS day, r.endpoint, v.status, count(*) AS n_requests
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) r JOIN ({VALIDATE_API_REQUESTS_SQL}) v USING (request_id)
GROUP BY ALL
"""

# Query name -> reference SQL.
BY_QUERY = {
    "discovered_files": DISCOVERED_FILES_SQL,
    "scan_station_lines": SCAN_STATION_LINES_SQL,
    "well_formed_lines": WELL_FORMED_LINES_SQL,
    "parse_station_lines": PARSE_STATION_LINES_SQL,
    "unparsable_files": UNPARSABLE_FILES_SQL,
    "malformed_lines": MALFORMED_LINES_SQL,
    "malformed_line_counts": MALFORMED_LINE_COUNTS_SQL,
    "duplicate_date_files": DUPLICATE_DATE_FILES_SQL,
    "already_loaded_files": ALREADY_LOADED_FILES_SQL,
    "file_outcomes": FILE_OUTCOMES_SQL,
    "admitted_records": ADMITTED_RECORDS_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "redelivered_stations": REDELIVERED_STATIONS_SQL,
    "late_landed_files": LATE_LANDED_FILES_SQL,
    "records_key_violations": RECORDS_KEY_VIOLATIONS_SQL,
    "statistics_key_violations": STATISTICS_KEY_VIOLATIONS_SQL,
    "complete_days": COMPLETE_DAYS_SQL,
    "yearly_statistics": YEARLY_STATISTICS_SQL,
    "refreshed_count": REFRESHED_COUNT_SQL,
    "missing_measure_counts": MISSING_MEASURE_COUNTS_SQL,
    "dropped_station_years": DROPPED_STATION_YEARS_SQL,
    "legacy_sentinel_records": LEGACY_SENTINEL_RECORDS_SQL,
    "inverted_temperature_days": INVERTED_TEMPERATURE_DAYS_SQL,
    "stale_statistics": STALE_STATISTICS_SQL,
    "statistics_reconciliation": STATISTICS_RECONCILIATION_SQL,
    "refresh_statistics": REFRESH_STATISTICS_SQL,
    "refresh_resume_after_stop": REFRESH_STATISTICS_SQL,
    "station_day_gaps": STATION_DAY_GAPS_SQL,
    "spike_days": SPIKE_DAYS_SQL,
    "screen_records": SCREENED_RECORDS_SQL,
    "monthly_anomalies": MONTHLY_ANOMALIES_SQL,
    "temperature_trends": TEMPERATURE_TRENDS_SQL,
    "growing_seasons": GROWING_SEASONS_SQL,
    "heat_and_cold_spells": HEAT_AND_COLD_SPELLS_SQL,
    "merge_corrected_files": MERGE_CORRECTED_FILES_SQL,
    "record_history": RECORD_HISTORY_SQL,
    "stream_request_traffic": REQUEST_TRAFFIC_SQL,
    "validate_api_requests": VALIDATE_API_REQUESTS_SQL,
    "answer_record_requests": ANSWER_RECORD_REQUESTS_SQL,
    "answer_statistics_requests": ANSWER_STATISTICS_REQUESTS_SQL,
    "request_row_counts": REQUEST_ROW_COUNTS_SQL,
    "query_records": QUERY_RECORDS_SAMPLE_SQL,
    "query_statistics": QUERY_STATISTICS_SAMPLE_SQL,
    "export_records_json": STORED_RECORDS_SQL,
    "import_records_jdbc": STORED_RECORDS_SQL,
    "export_statistics_json": STORED_STATISTICS_SQL,
    "export_statistics_jdbc": STORED_STATISTICS_SQL,
}
