"""DuckDB SQL stating what the weather jobs return, used to test them.

Queries run over the raw ``weather_lines`` table registered as a view, with
the DuckDB time zone set to UTC.
"""

READINGS_CTE = r"""
WITH lines AS (
  SELECT DISTINCT path, line_no, CAST(received_at AS TIMESTAMP) AS received_at, line
  FROM weather_lines WHERE length(line) > 0
),
readings AS (
  SELECT path, line_no,
    CASE WHEN length(line) >= 15 THEN substr(line, 5, 11) END AS station,
    CASE WHEN length(line) >= 27 AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
      THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS observed_at,
    received_at,
    CASE WHEN length(line) >= 19 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
      THEN CAST(substr(line, 16, 4) AS INT) END AS year,
    CASE WHEN length(line) >= 92 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}')
      AND substr(line, 88, 5) <> '+9999'
      THEN CAST(substr(line, 89, 4) AS INT) * CASE WHEN substr(line, 88, 1) = '-' THEN -1 ELSE 1 END END AS temperature,
    CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality,
    length(line) >= 92 AND substr(line, 88, 5) = '+9999' AS missing_text,
    line
  FROM lines
),
accepted AS (
  SELECT * FROM readings
  WHERE year IS NOT NULL AND temperature IS NOT NULL AND quality IN ('0', '1', '4', '5', '9')
)
"""

TYPED_READINGS_SQL = READINGS_CTE + """
SELECT path, line_no, station, observed_at, received_at, year, temperature, quality FROM readings"""

WEATHER_QUARANTINE_SQL = READINGS_CTE + r"""
SELECT path, line_no, line, reason FROM (
  SELECT path, line_no, line, CASE
    WHEN length(line) < 93 THEN 'short'
    WHEN NOT regexp_full_match(substr(line, 16, 4), '[0-9]{4}') THEN 'bad_year'
    WHEN NOT regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}') THEN 'bad_temperature'
  END AS reason FROM readings
) WHERE reason IS NOT NULL"""

YEARLY_ACCEPTED_MINIMUM_SQL = READINGS_CTE + """
SELECT year, min(temperature) AS min_temperature FROM accepted GROUP BY year"""

YEARLY_FLAGGED_MEAN_SQL = READINGS_CTE + """
SELECT year, CAST(sum(temperature) // count(*) AS INT) AS avg_temperature FROM readings
WHERE year IS NOT NULL AND temperature IS NOT NULL AND quality IS NOT NULL
  AND quality NOT IN ('0', '1', '4', '5', '9')
GROUP BY year"""

YEARLY_ACCEPTED_MEAN_SQL = READINGS_CTE + """
SELECT year, CAST(sum(temperature) // count(*) AS INT) AS avg_temperature FROM accepted GROUP BY year"""

YEARLY_SUMMARY_SQL = READINGS_CTE + """
SELECT year, count(*) AS lines, count(*) FILTER (WHERE missing_text) AS missing,
  count(*) FILTER (WHERE temperature IS NOT NULL AND quality IN ('0', '1', '4', '5', '9')) AS accepted,
  count(*) FILTER (WHERE temperature IS NOT NULL AND quality IS NOT NULL AND quality NOT IN ('0', '1', '4', '5', '9')) AS flagged,
  min(temperature) FILTER (WHERE quality IN ('0', '1', '4', '5', '9')) AS min_accepted,
  max(temperature) FILTER (WHERE quality IN ('0', '1', '4', '5', '9')) AS max_accepted,
  CAST(sum(temperature) FILTER (WHERE quality IN ('0', '1', '4', '5', '9'))
    // count(temperature) FILTER (WHERE quality IN ('0', '1', '4', '5', '9')) AS INT) AS mean_accepted,
  CAST(sum(temperature) FILTER (WHERE quality IS NOT NULL AND quality NOT IN ('0', '1', '4', '5', '9'))
    // count(temperature) FILTER (WHERE quality IS NOT NULL AND quality NOT IN ('0', '1', '4', '5', '9')) AS INT) AS mean_flagged
FROM readings WHERE year IS NOT NULL GROUP BY year"""

STATION_YEAR_STATISTICS_SQL = READINGS_CTE + """
SELECT station, year, count(*) AS readings, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM accepted GROUP BY station, year"""

QUALITY_CODES_BY_YEAR_SQL = READINGS_CTE + """
SELECT year, quality, count(*) AS lines, count(*) FILTER (WHERE temperature IS NULL) AS no_temperature
FROM readings WHERE year IS NOT NULL GROUP BY year, quality"""

STATION_INVENTORY_SQL = READINGS_CTE + """
SELECT station, count(DISTINCT path) AS files, count(*) AS lines, count(DISTINCT year) AS years,
  min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM readings WHERE station IS NOT NULL GROUP BY station"""

STATION_TRENDS_SQL = READINGS_CTE + """
SELECT station, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
  regr_slope(mean_temperature, year) AS slope
FROM (SELECT station, year, avg(temperature) AS mean_temperature FROM accepted GROUP BY station, year)
GROUP BY station HAVING count(*) >= 10"""

LATE_READINGS_SQL = READINGS_CTE + """
SELECT path, line_no, station, observed_at, received_at,
  (epoch_us(received_at) - epoch_us(observed_at)) / 3600000000.0 AS delay_hours
FROM readings
WHERE observed_at IS NOT NULL AND received_at IS NOT NULL
  AND epoch_us(received_at) - epoch_us(observed_at) > 172800000000"""

STATION_DAILY_MINIMUM_SQL = READINGS_CTE + """
SELECT station, CAST(observed_at AS DATE) AS day, min(temperature) AS min_temperature, count(*) AS readings
FROM accepted
WHERE observed_at IS NOT NULL
  AND NOT coalesce(epoch_us(received_at) - epoch_us(observed_at) > 172800000000, false)
GROUP BY ALL"""

PUBLISHED_READINGS_SQL = READINGS_CTE + """
SELECT path, line_no, station, observed_at, year, temperature, quality FROM readings
WHERE year IS NOT NULL AND quality IS NOT NULL"""

STATION_GAPS_SQL = READINGS_CTE + """
, times AS (
  SELECT DISTINCT station, observed_at FROM readings WHERE station IS NOT NULL AND observed_at IS NOT NULL
),
gaps AS (
  SELECT station, CAST(year(observed_at) AS INT) AS year, observed_at AS gap_start,
    lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS gap_end
  FROM times
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY station, year) AS observations,
    row_number() OVER (PARTITION BY station, year ORDER BY gap_end - gap_start DESC NULLS LAST, gap_start) AS place
  FROM gaps
)
SELECT station, year, observations, CASE WHEN gap_end IS NOT NULL THEN gap_start END, gap_end,
  date_diff('minute', gap_start, gap_end)
FROM ranked WHERE place = 1"""

# Every outage compared with every other outage and station.
OUTAGE_OVERLAPS_SQL = READINGS_CTE + """
, times AS (
  SELECT DISTINCT station, observed_at FROM readings WHERE station IS NOT NULL AND observed_at IS NOT NULL
),
spans AS (SELECT station, min(observed_at) AS first, max(observed_at) AS last FROM times GROUP BY station HAVING first < last),
outages AS (
  SELECT station, observed_at AS s, lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS e
  FROM times QUALIFY e - s > INTERVAL 72 HOURS
),
silent AS (
  SELECT a.station, a.s, count(DISTINCT b.station) AS n FROM outages a JOIN outages b
    ON a.station <> b.station AND b.s < a.e AND b.e > a.s
  GROUP BY a.station, a.s
)
SELECT o.station, o.s, o.e, coalesce(silent.n, 0),
  (SELECT count(*) FROM spans WHERE spans.station <> o.station AND spans.first < o.e AND spans.last > o.s)
FROM outages o LEFT JOIN silent ON silent.station = o.station AND silent.s = o.s"""

ANOMALIES_CTE = READINGS_CTE + """
, station_months AS (
  SELECT station, year(observed_at) AS y, month(observed_at) AS m, sum(temperature) AS total, count(*) AS n
  FROM accepted WHERE observed_at IS NOT NULL GROUP BY ALL
),
anomalies AS (
  SELECT station, CAST(y AS INT) AS year, CAST(m AS INT) AS month,
    total / n - sum(total) OVER (PARTITION BY station, m) / sum(n) OVER (PARTITION BY station, m) AS anomaly
  FROM station_months
)
"""

# Every station-month compared with that of every other station.
STATION_NEIGHBOURS_SQL = ANOMALIES_CTE + """
, placed AS (
  SELECT station, CAST(substr(line, 29, 6) AS INT) / 1000.0 AS lat, CAST(substr(line, 35, 7) AS INT) / 1000.0 AS lon
  FROM readings
  WHERE station IS NOT NULL AND observed_at IS NOT NULL
    AND regexp_full_match(substr(line, 29, 6), '[+-][0-9]{5}') AND regexp_full_match(substr(line, 35, 7), '[+-][0-9]{6}')
    AND abs(TRY_CAST(substr(line, 29, 6) AS INT)) <= 90000 AND abs(TRY_CAST(substr(line, 35, 7) AS INT)) <= 180000
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY observed_at DESC, path DESC, line_no DESC) = 1
),
distances AS (
  SELECT a.station, b.station AS other, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS km
  FROM placed a JOIN placed b ON a.station <> b.station
),
nearest AS (
  SELECT a.station, a.year, a.month, a.anomaly, b.anomaly AS theirs
  FROM anomalies a JOIN distances d ON d.station = a.station AND km <= 2500
    JOIN anomalies b ON b.station = d.other AND b.year = a.year AND b.month = a.month
  QUALIFY row_number() OVER (PARTITION BY a.station, a.year, a.month ORDER BY km, d.other) <= 3
)
SELECT station, year, month, CAST(count(*) AS INT), round(first(anomaly), 6), round(avg(theirs), 6), round(first(anomaly) - avg(theirs), 6)
FROM nearest GROUP BY station, year, month"""

LIVE_ARCHIVE_DIFFERENCES_SQL = READINGS_CTE + """
, timed AS (
  SELECT *, coalesce(epoch_us(received_at) - epoch_us(observed_at) > 172800000000, false) AS late
  FROM readings WHERE observed_at IS NOT NULL
),
archive AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY station, observed_at ORDER BY received_at DESC NULLS LAST, path DESC, line_no DESC) = 1
),
live AS (
  SELECT *, true AS there FROM timed WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY station, observed_at ORDER BY received_at DESC NULLS LAST, path DESC, line_no DESC) = 1
)
SELECT a.station, a.observed_at, CASE WHEN there THEN 'changed' ELSE 'missing' END,
  l.temperature, l.quality, a.temperature, a.quality
FROM archive a LEFT JOIN live l ON l.station = a.station AND l.observed_at = a.observed_at
WHERE there IS NULL OR l.temperature IS DISTINCT FROM a.temperature OR l.quality IS DISTINCT FROM a.quality"""

SILENT_STATIONS_SQL = READINGS_CTE + """
, seen AS (
  SELECT DISTINCT station, observed_at FROM readings
  WHERE station IS NOT NULL AND observed_at IS NOT NULL
    AND NOT coalesce(epoch_us(received_at) - epoch_us(observed_at) > 172800000000, false)
),
followed AS (
  SELECT station, observed_at AS last_seen, lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS resumed_at
  FROM seen
)
SELECT station, last_seen, last_seen + INTERVAL 72 HOURS, resumed_at FROM followed
WHERE coalesce(resumed_at, (SELECT max(observed_at) FROM seen)) - last_seen > INTERVAL 72 HOURS"""

USER_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 4 HOURS, false) AS starts FROM seen
),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts), max(ts), count(*) FROM numbered GROUP BY user_id, session"""
