"""Reference SQL for the basin results, in DuckDB's dialect.

Each constant states one result over the delivered tables registered as
views under their own names; the tests compare the Spark jobs with them.
"""

_DATE = "CAST(try_strptime(printf('%d-%d-%d', year, mnth, day), '%Y-%m-%d') AS DATE)"

FORCING_DAYS_SQL = f"""
SELECT DISTINCT basin, product, {_DATE} AS date, dayl, prcp, srad, swe, tmax, tmin, vp
FROM forcings WHERE {_DATE} IS NOT NULL
"""


def basin_forcings_sql(product: str) -> str:
    """One product's daily weather, repeats once."""
    return f"""
SELECT basin, date, dayl, prcp, srad, swe, tmax, tmin, vp
FROM ({FORCING_DAYS_SQL}) f WHERE product = '{product}'
"""


DAYMET_FORCINGS_SQL = basin_forcings_sql("daymet")

STREAMFLOW_SQL = f"""
SELECT s.basin, s.date,
       CASE WHEN s.flow_cfs >= 0 AND b.area_m2 > 0
            THEN s.flow_cfs * 0.028316846592 * 86400 * 1000 / b.area_m2 END AS qobs,
       s.flag
FROM (SELECT DISTINCT basin, {_DATE} AS date, flow_cfs, flag FROM streamflow WHERE {_DATE} IS NOT NULL) s
LEFT JOIN basins b USING (basin)
"""

BASIN_ATTRIBUTES_SQL = """
SELECT basin, huc, gauge_name, gauge_lat, gauge_lon, elev_mean, area_m2, area_gages2,
       p_mean, pet_mean, aridity, frac_snow, high_prec_freq, forest_frac, soil_depth_m
FROM basins
"""

_VARS = ("prcp", "srad", "swe", "tmax", "tmin", "vp", "dayl")
_PRODUCTS = ("daymet", "maurer", "nldas")

MERGE_FORCINGS_SQL = (
    "SELECT basin, date, "
    + ", ".join(f"MAX(CASE WHEN product = '{p}' THEN {v} END) AS {v}_{p}" for p in _PRODUCTS for v in _VARS)
    + f"\nFROM ({FORCING_DAYS_SQL}) f GROUP BY basin, date"
)

ATTACH_TARGET_SQL = f"""
SELECT m.*, q.qobs FROM ({MERGE_FORCINGS_SQL}) m LEFT JOIN ({STREAMFLOW_SQL}) q USING (basin, date)
"""

SERIES_INPUTS = ("prcp_nldas", "prcp_maurer", "prcp_daymet", "srad_daymet", "tmax_daymet", "tmin_daymet", "vp_daymet")
_SERIES_VALUES = (*SERIES_INPUTS, "qobs")

BASIN_SERIES_SQL = f"""
SELECT basin, date, {', '.join(_SERIES_VALUES)} FROM ({ATTACH_TARGET_SQL}) a
"""

_PERIOD = """CASE WHEN date BETWEEN DATE '1980-10-01' AND DATE '1989-09-30' THEN 'validation'
            WHEN date BETWEEN DATE '1989-10-01' AND DATE '1999-09-30' THEN 'test'
            WHEN date BETWEEN DATE '1999-10-01' AND DATE '2008-09-30' THEN 'train' END"""

SPLIT_PERIODS_SQL = f"SELECT basin, date, {_PERIOD} AS period FROM ({BASIN_SERIES_SQL}) s"

FIT_SCALER_SQL = (
    f"WITH t AS (SELECT * FROM ({BASIN_SERIES_SQL}) s WHERE date BETWEEN DATE '1999-10-01' AND DATE '2008-09-30')\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{v}' AS variable, COUNT(x) AS n, AVG(x) AS center,
       CASE WHEN COALESCE(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM (SELECT CASE WHEN NOT isnan({v}) THEN {v} END AS x FROM t) u"""
        for v in _SERIES_VALUES
    )
)

STANDARDIZE_SERIES_SQL = (
    f"WITH sc AS ({FIT_SCALER_SQL})\nSELECT basin, date, "
    + ", ".join(
        f"({v} - (SELECT center FROM sc WHERE variable = '{v}')) / (SELECT scale FROM sc WHERE variable = '{v}') AS {v}"
        for v in _SERIES_VALUES
    )
    + f"\nFROM ({BASIN_SERIES_SQL}) s"
)

BASIN_RECORD_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT basin, '{v}' AS "column", MIN(date) FILTER (WHERE {v} IS NOT NULL) AS first_date,
       MAX(date) FILTER (WHERE {v} IS NOT NULL) AS last_date, COUNT({v}) AS n_days,
       COALESCE(MAX(date) FILTER (WHERE {v} IS NOT NULL) - MIN(date) FILTER (WHERE {v} IS NOT NULL) + 1 - COUNT({v}), 0) AS n_missing
FROM ({BASIN_SERIES_SQL}) s GROUP BY basin"""
    for v in _SERIES_VALUES
)

FORCING_QUALITY_REPORT_SQL = f"""
WITH f AS (SELECT *, {_DATE} AS date FROM forcings),
     d AS (SELECT basin, product, COUNT(DISTINCT date) AS n_dates, MIN(date) AS first_date, MAX(date) AS last_date
           FROM f GROUP BY basin, product),
     u AS (SELECT basin, product, COUNT(*) AS distinct_rows
           FROM (SELECT DISTINCT basin, product, year, mnth, day, hr, dayl, prcp, srad, swe, tmax, tmin, vp FROM forcings) x
           GROUP BY basin, product)
SELECT f.basin, f.product, COUNT(*) AS n_rows, COUNT(*) - ANY_VALUE(u.distinct_rows) AS repeated_rows,
       ANY_VALUE(d.first_date) AS first_date, ANY_VALUE(d.last_date) AS last_date,
       COALESCE(ANY_VALUE(d.last_date) - ANY_VALUE(d.first_date) + 1 - ANY_VALUE(d.n_dates), 0) AS missing_days,
       COUNT(*) FILTER (WHERE prcp < 0) AS negative_prcp,
       COUNT(*) FILTER (WHERE tmin > tmax) AS tmin_above_tmax,
       COUNT(*) FILTER (WHERE hr <> 12) AS bad_hr
FROM f JOIN d USING (basin, product) JOIN u USING (basin, product)
GROUP BY f.basin, f.product
"""

_COMPLETE = " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in SERIES_INPUTS)


def valid_samples_sql(seq_length: int, require_target: bool) -> str:
    """Days that end ``seq_length`` complete days, by a calendar-range window."""
    target = "AND qobs IS NOT NULL AND NOT isnan(qobs)" if require_target else ""
    return f"""
SELECT basin, date, {_PERIOD} AS period FROM (
  SELECT basin, date, qobs,
         COUNT(*) FILTER (WHERE {_COMPLETE}) OVER (
           PARTITION BY basin ORDER BY date
           RANGE BETWEEN INTERVAL {seq_length - 1} DAYS PRECEDING AND CURRENT ROW) AS k
  FROM ({BASIN_SERIES_SQL}) s) w
WHERE k = {seq_length} {target}
"""


VALID_SAMPLES_SQL = valid_samples_sql(365, True)

FLOW_SIGNATURES_SQL = f"""
WITH f AS (SELECT basin, date, qobs FROM ({STREAMFLOW_SQL}) q WHERE qobs IS NOT NULL),
     p AS (SELECT basin, date, prcp_daymet FROM ({BASIN_SERIES_SQL}) s),
     st AS (SELECT f.basin, COUNT(*) AS n_days, AVG(qobs) AS q_mean,
                   quantile_cont(qobs, 0.05) AS q5, quantile_cont(qobs, 0.5) AS med, quantile_cont(qobs, 0.95) AS q95,
                   AVG(p.prcp_daymet) AS p_mean, COUNT(*) FILTER (WHERE qobs = 0) AS zero
            FROM f LEFT JOIN p USING (basin, date) GROUP BY f.basin),
     k AS (SELECT f.basin, f.date, qobs > 9 * med AS hi, qobs < 0.2 * q_mean AS lo FROM f JOIN st USING (basin)),
     s AS (SELECT k.basin,
                  COUNT(*) FILTER (WHERE k.hi) AS hi_days,
                  COUNT(*) FILTER (WHERE k.hi AND NOT COALESCE(pk.hi, false)) AS hi_spells,
                  COUNT(*) FILTER (WHERE k.lo) AS lo_days,
                  COUNT(*) FILTER (WHERE k.lo AND NOT COALESCE(pk.lo, false)) AS lo_spells
           FROM k LEFT JOIN k pk ON pk.basin = k.basin AND pk.date = k.date - 1 GROUP BY k.basin)
SELECT basin, n_days, q_mean, q5, q95, q_mean / NULLIF(p_mean, 0) AS runoff_ratio,
       zero / n_days AS zero_q_freq,
       hi_days / n_days * 365.25 AS high_q_freq, hi_days / NULLIF(hi_spells, 0) AS high_q_dur,
       lo_days / n_days * 365.25 AS low_q_freq, lo_days / NULLIF(lo_spells, 0) AS low_q_dur
FROM st JOIN s USING (basin)
"""

RUN_BASIN_ROWS_SQL = f"""
WITH l AS (SELECT DISTINCT run_id, unnest(basin_list) AS basin FROM runs)
SELECT l.run_id, s.basin, s.date FROM ({BASIN_SERIES_SQL}) s JOIN l ON l.basin = s.basin
"""

NSE_LOSS_SQL = f"""
WITH sd AS (SELECT basin, stddev_pop(qobs) AS sd FROM ({STREAMFLOW_SQL}) q
            WHERE qobs IS NOT NULL AND date BETWEEN DATE '1999-10-01' AND DATE '2008-09-30'
            GROUP BY basin HAVING stddev_pop(qobs) IS NOT NULL),
     r AS (SELECT DISTINCT run_id, epoch, period, basin, variable, date, time_step, obs, sim
           FROM run_results WHERE period = 'test'),
     m AS (SELECT run_id, MAX(time_step) AS last_step FROM r GROUP BY run_id),
     p AS (SELECT r.run_id, r.basin, r.obs AS o, r.sim AS s
           FROM r JOIN m ON r.run_id = m.run_id AND r.time_step = m.last_step
           WHERE r.obs IS NOT NULL AND lower(CAST(r.obs AS VARCHAR)) NOT LIKE '%nan%'
             AND r.sim IS NOT NULL AND lower(CAST(r.sim AS VARCHAR)) NOT LIKE '%nan%')
SELECT p.run_id, COUNT(*) AS n, AVG((p.s - p.o) * (p.s - p.o) / ((sd.sd + 0.1) * (sd.sd + 0.1))) AS nse_loss
FROM p JOIN sd USING (basin) GROUP BY p.run_id
"""

LINEAR_MODEL_SCORES_SQL = f"""
SELECT basin, date, 0.5 * prcp_daymet + 0.1 * tmax_daymet + 1.0 AS predictions FROM ({BASIN_SERIES_SQL}) s
"""

_INPUT_LIST = "[" + ", ".join(SERIES_INPUTS) + "]"


def sequences_sql(seq_length: int, predict_last_n: int) -> str:
    """Valid samples (target required) with their input lists and last targets, by range windows."""
    return f"""
SELECT basin, date, inputs, targets FROM (
  SELECT basin, date, qobs,
         COUNT(*) FILTER (WHERE {_COMPLETE}) OVER w AS k,
         list({_INPUT_LIST}) OVER w AS inputs,
         list(qobs) OVER (PARTITION BY basin ORDER BY date
                          RANGE BETWEEN INTERVAL {predict_last_n - 1} DAYS PRECEDING AND CURRENT ROW) AS targets
  FROM ({BASIN_SERIES_SQL}) s
  WINDOW w AS (PARTITION BY basin ORDER BY date RANGE BETWEEN INTERVAL {seq_length - 1} DAYS PRECEDING AND CURRENT ROW)) x
WHERE k = {seq_length} AND qobs IS NOT NULL AND NOT isnan(qobs)
"""


BUILD_SEQUENCES_SQL = sequences_sql(30, 1)


def training_samples_sql(seq_length: int) -> str:
    """Standardized samples: sequences of scaled inputs and the scaled target, with their period."""
    scaled = ", ".join(
        f"({v} - (SELECT center FROM sc WHERE variable = '{v}')) / (SELECT scale FROM sc WHERE variable = '{v}') AS z_{v}"
        for v in _SERIES_VALUES
    )
    z_list = "[" + ", ".join(f"z_{c}" for c in SERIES_INPUTS) + "]"
    return f"""
WITH sc AS ({FIT_SCALER_SQL}),
     s AS (SELECT *, {scaled} FROM ({BASIN_SERIES_SQL}) b)
SELECT basin, date, {_PERIOD} AS period, inputs, z_qobs AS target FROM (
  SELECT basin, date, qobs, z_qobs,
         COUNT(*) FILTER (WHERE {_COMPLETE}) OVER w AS k,
         list({z_list}) OVER w AS inputs
  FROM s
  WINDOW w AS (PARTITION BY basin ORDER BY date RANGE BETWEEN INTERVAL {seq_length - 1} DAYS PRECEDING AND CURRENT ROW)) x
WHERE k = {seq_length} AND qobs IS NOT NULL AND NOT isnan(qobs)
"""


TRAINING_SAMPLES_SQL = training_samples_sql(30)

_NUMBER = "CASE WHEN CAST({0} AS VARCHAR) <> 'nan' THEN {0} END"


def _filled(column: str) -> str:
    return f"COALESCE(own.{column}, (before.{column} + after.{column}) / 2)"


# Every day with a row, or with one on both sides, beside its two neighbours.
FILLED_SERIES_SQL = f"""
WITH s AS (SELECT basin, date, {", ".join(f"{_NUMBER.format(c)} AS {c}" for c in SERIES_INPUTS)} FROM ({MERGE_FORCINGS_SQL}) m),
days AS (
  SELECT basin, date FROM s
  UNION SELECT a.basin, a.date + 1 FROM s a JOIN s b ON a.basin = b.basin AND b.date = a.date + 2)
SELECT days.basin, CAST(days.date AS DATE) AS date, {", ".join(f"{_filled(c)} AS {c}" for c in SERIES_INPUTS)}, q.qobs,
       CAST({" + ".join(f"(own.{c} IS NULL AND {_filled(c)} IS NOT NULL)::INT" for c in SERIES_INPUTS)} AS INTEGER) AS n_filled
FROM days
LEFT JOIN s own ON own.basin = days.basin AND own.date = days.date
LEFT JOIN s before ON before.basin = days.basin AND before.date = days.date - 1
LEFT JOIN s after ON after.basin = days.basin AND after.date = days.date + 1
LEFT JOIN ({STREAMFLOW_SQL}) q ON q.basin = days.basin AND q.date = days.date
"""
