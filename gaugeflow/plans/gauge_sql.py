"""Reference SQL for the gauge results, in DuckDB's dialect.

Each constant states one result independently of the Spark plans, over the
delivered tables registered as views under their own names. The tests run
them with DuckDB and compare the rows with the Spark jobs.
"""

# Raw readings: every data line after the four preamble lines, read by position.
RAW_RIVER_DATA_SQL = r"""
SELECT TRY_CAST(f[2] AS FLOAT) AS water_level,
       TRY_CAST(f[3] AS FLOAT) AS cond_at_25_degc,
       TRY_CAST(f[4] AS FLOAT) AS water_temp_degc,
       CAST(try_strptime(string_split(f[1], ' ')[2], '%d/%m/%Y') AS DATE) AS date,
       NULLIF(regexp_extract(path, '(?:^|/)landing/([^/]+)/', 1), '') AS place
FROM (
  SELECT path, string_split(regexp_replace(text, '\r$', ''), ',') AS f
  FROM gauge_lines
  WHERE line_no > 4 AND regexp_replace(text, '\r$', '') <> ''
)
"""

WATER_LEVEL_SILVER_SQL = f"""
SELECT place, date, water_level FROM ({RAW_RIVER_DATA_SQL}) raw WHERE water_level IS NOT NULL
"""

# Each day's levels as a list, the lists of 15 days in a row, and one level picked from each.
TWO_WEEK_TABLE_SQL = f"""
WITH days AS (SELECT place, date, list(water_level) AS levels FROM ({WATER_LEVEL_SILVER_SQL}) s GROUP BY place, date),
fortnights AS (
  SELECT ending.place, ending.date, list(day.levels ORDER BY day.date DESC) AS back
  FROM days ending JOIN days day ON day.place = ending.place AND day.date BETWEEN ending.date - 14 AND ending.date
  GROUP BY ending.place, ending.date HAVING COUNT(*) = 15
)
SELECT place, date, pick0.level AS water_level, {", ".join(f"pick{k}.level AS water_level_{k}" for k in range(1, 15))}
FROM fortnights, {", ".join(f"unnest(back[{k + 1}]) pick{k}(level)" for k in range(15))}
"""

DAILY_LEVEL_SUMMARY_SQL = f"""
SELECT place, date, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE isnan(water_level)) AS n_nan,
       MIN(CAST(water_level AS DOUBLE)) FILTER (WHERE NOT isnan(water_level)) AS min_level,
       MAX(CAST(water_level AS DOUBLE)) FILTER (WHERE NOT isnan(water_level)) AS max_level,
       AVG(CAST(water_level AS DOUBLE)) FILTER (WHERE NOT isnan(water_level)) AS mean_level
FROM ({WATER_LEVEL_SILVER_SQL}) s
WHERE place IS NOT NULL AND date IS NOT NULL
GROUP BY place, date
"""

TWO_WEEK_TABLE_DAILY_MEAN_SQL = f"""
WITH days AS (SELECT place, date, mean_level FROM ({DAILY_LEVEL_SUMMARY_SQL}) x WHERE mean_level IS NOT NULL),
fortnights AS (
  SELECT ending.place, ending.date, list(day.mean_level ORDER BY day.date DESC) AS back
  FROM days ending JOIN days day ON day.place = ending.place AND day.date BETWEEN ending.date - 14 AND ending.date
  GROUP BY ending.place, ending.date HAVING COUNT(*) = 15
)
SELECT place, date, back[1] AS water_level, {", ".join(f"back[{k + 1}] AS water_level_{k}" for k in range(1, 15))}
FROM fortnights
"""

OFFSET_JOIN_ONE_DAY_SQL = f"""
WITH s AS ({WATER_LEVEL_SILVER_SQL})
SELECT a.place, a.date, a.water_level, b.water_level AS water_level_k
FROM s a JOIN s b ON a.place = b.place AND a.date = b.date + 1
"""

GAUGE_INGEST_QUALITY_SQL = r"""
WITH parsed AS (
  SELECT path,
         TRY_CAST(f[2] AS FLOAT) AS water_level,
         TRY_CAST(f[3] AS FLOAT) AS cond_at_25_degc,
         TRY_CAST(f[4] AS FLOAT) AS water_temp_degc,
         CAST(try_strptime(string_split(f[1], ' ')[2], '%d/%m/%Y') AS DATE) AS date,
         NULLIF(regexp_extract(path, '(?:^|/)landing/([^/]+)/', 1), '') AS place
  FROM (SELECT path, string_split(regexp_replace(text, '\r$', ''), ',') AS f
        FROM gauge_lines WHERE line_no > 4 AND regexp_replace(text, '\r$', '') <> '')
), per_file AS (
  SELECT path, COUNT(*) AS data_rows,
         COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
         COUNT(*) FILTER (WHERE water_level IS NULL) AS null_level,
         COUNT(*) FILTER (WHERE isnan(water_level)) AS nan_level,
         MIN(date) AS first_date, MAX(date) AS last_date
  FROM parsed GROUP BY path
), uniq AS (
  SELECT path, COUNT(*) AS distinct_rows FROM (
    SELECT DISTINCT path, water_level, cond_at_25_degc, water_temp_degc, date, place FROM parsed) u
  GROUP BY path
), lines AS (SELECT path, COUNT(*) AS lines FROM gauge_lines GROUP BY path)
SELECT l.path, NULLIF(regexp_extract(l.path, '(?:^|/)landing/([^/]+)/', 1), '') AS place,
       l.lines, COALESCE(p.data_rows, 0) AS data_rows, COALESCE(p.null_date, 0) AS null_date,
       COALESCE(p.null_level, 0) AS null_level, COALESCE(p.nan_level, 0) AS nan_level,
       COALESCE(p.data_rows, 0) - COALESCE(u.distinct_rows, 0) AS repeated_rows,
       p.first_date, p.last_date
FROM lines l LEFT JOIN per_file p USING (path) LEFT JOIN uniq u USING (path)
"""

FEATURE_TABLE_NAMES_SQL = f"""
WITH s AS ({WATER_LEVEL_SILVER_SQL}), t AS ({TWO_WEEK_TABLE_SQL})
SELECT p.place, 'water_level_feature_' || regexp_replace(p.place, '[^a-z0-9_]', '_', 'g') AS table_name,
       COALESCE(c.n, 0) AS n_rows
FROM (SELECT DISTINCT place FROM s WHERE place IS NOT NULL) p
LEFT JOIN (SELECT place, COUNT(*) AS n FROM t GROUP BY place) c USING (place)
"""

GAUGE_TABLE_ROW_COUNTS_SQL = f"""
SELECT 'raw_river_data' AS table_name, place, COUNT(*) AS n_rows FROM ({RAW_RIVER_DATA_SQL}) r GROUP BY place
UNION ALL
SELECT 'water_level_silver', place, COUNT(*) FROM ({WATER_LEVEL_SILVER_SQL}) s GROUP BY place
UNION ALL
SELECT 'water_level_two_week_silver', place, COUNT(*) FROM ({TWO_WEEK_TABLE_SQL}) t GROUP BY place
"""

DATE_MODEL_SQL = f"""
SELECT place, COUNT(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT place, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x, CAST(water_level AS DOUBLE) AS y
      FROM ({WATER_LEVEL_SILVER_SQL}) s
      WHERE date IS NOT NULL AND NOT isnan(water_level) AND place IS NOT NULL) m
GROUP BY place
"""

# Fourteen days from 2027-01-01 for every station with a line.
FORECAST_ALL_STATIONS_SQL = f"""
SELECT m.place, CAST(DATE '2027-01-01' + CAST(k AS INTEGER) AS DATE) AS date,
       m.intercept + m.slope * CAST((DATE '2027-01-01' + CAST(k AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) AS predictions
FROM ({DATE_MODEL_SQL}) m, range(14) r(k)
"""

# Fourteen days from 2027-01-01 for the station with most silver rows (ties: smaller name).
FORECAST_FOURTEEN_DAYS_SQL = f"""
WITH s AS ({WATER_LEVEL_SILVER_SQL}),
     top AS (SELECT place FROM s WHERE place IS NOT NULL GROUP BY place ORDER BY COUNT(*) DESC, place LIMIT 1),
     m AS (SELECT * FROM ({DATE_MODEL_SQL}) x WHERE place = (SELECT place FROM top))
SELECT CAST(DATE '2027-01-01' + CAST(k AS INTEGER) AS DATE) AS date,
       (SELECT intercept + slope * CAST((DATE '2027-01-01' + CAST(k AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) FROM m) AS predictions
FROM range(14) r(k)
"""

# Month starts 1995-01-01 .. 2027-01-01 for every station of the daily-mean lag table.
LOOKUP_LEVELS_AS_OF_SQL = f"""
WITH f AS ({TWO_WEEK_TABLE_DAILY_MEAN_SQL}),
     months AS (SELECT CAST(DATE '1995-01-01' + to_months(CAST(k AS INTEGER)) AS DATE) AS as_of FROM range(385) r(k)),
     req AS (SELECT p.place, m.as_of FROM (SELECT DISTINCT place FROM f) p, months m),
     best AS (SELECT r.place, r.as_of, MAX(f.date) AS feature_date
              FROM req r LEFT JOIN f ON f.place = r.place AND f.date <= r.as_of GROUP BY r.place, r.as_of)
SELECT b.place, b.as_of, b.feature_date, f.water_level, """ + ", ".join(
    f"f.water_level_{k}" for k in range(1, 15)
) + """
FROM best b LEFT JOIN f ON f.place = b.place AND f.date = b.feature_date
"""

KEY_REPEATS_SQL = f"""
SELECT place, date, COUNT(*) AS n FROM ({TWO_WEEK_TABLE_SQL}) t GROUP BY place, date HAVING COUNT(*) > 1
"""

LIST_STATIONS_SQL = f"""
WITH sites AS (SELECT lower(replace(place, ' ', '-')) AS place, COUNT(*) AS n FROM gauge_sites WHERE place IS NOT NULL GROUP BY 1),
levels AS (
  SELECT place, COUNT(*) AS n, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days
  FROM ({WATER_LEVEL_SILVER_SQL}) s WHERE place IS NOT NULL GROUP BY place)
SELECT place, COALESCE(sites.n, 0) AS n_sites, COALESCE(levels.n, 0) AS n_levels, first_date, last_date,
       date_diff('day', first_date, last_date) + 1 - days AS missing_days
FROM sites FULL JOIN levels USING (place)
"""

STATION_FEATURES_SQL = f"""
SELECT s.site_id, t.* FROM gauge_sites s JOIN ({TWO_WEEK_TABLE_SQL}) t ON t.place = lower(replace(s.place, ' ', '-'))
WHERE t.date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
"""

# The last line of the day in the file that reaches furthest, beside all levels of the day.
REPAIRED_LEVELS_SQL = r"""
WITH fields AS (
  SELECT path, line_no, regexp_extract(path, '(?:^|/)landing/([^/]+)/', 1) AS folder,
         string_split(regexp_replace(text, '\r$', ''), ',') AS f
  FROM gauge_lines WHERE line_no > 4),
tokens AS (
  SELECT path, line_no, NULLIF(folder, '') AS place, regexp_extract(trim(f[1]), '[^ ]*$') AS token, TRY_CAST(f[2] AS FLOAT) AS level FROM fields),
counted AS (
  SELECT *, CAST(COALESCE(CASE WHEN regexp_full_match(token, '\d\d/\d\d/\d{4}') THEN try_strptime(token, '%d/%m/%Y') END,
                          CASE WHEN regexp_full_match(token, '\d{4}-\d\d-\d\d') THEN try_strptime(token, '%Y-%m-%d') END) AS DATE) AS date
  FROM tokens WHERE level IS NOT NULL AND CAST(level AS VARCHAR) <> 'nan'),
reaching AS (SELECT *, MAX(date) OVER (PARTITION BY path) AS reach FROM counted WHERE date IS NOT NULL)
SELECT place, date, arg_max(level, (reach, path, line_no)) AS water_level, COUNT(DISTINCT level) AS n_levels
FROM reaching GROUP BY place, date
"""
