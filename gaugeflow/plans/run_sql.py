"""Reference SQL for the run results, in DuckDB's dialect.

Each constant states one result over the delivered tables registered as
views under their own names; the tests compare the Spark jobs with them.
NaN is tested through the value's text: DuckDB pushes ``isnan`` filters into
its Parquet scan, where NaN values are not recognised.
"""

# A double that is neither NULL nor NaN.
_NUMBER = "({c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) NOT LIKE '%nan%')"


def pairs_sql(period: str) -> str:
    """Pairs of ``period`` at each run's largest step, repeats once, numbers only."""
    return f"""
WITH r AS (SELECT DISTINCT run_id, epoch, period, basin, variable, date, time_step, obs, sim
           FROM run_results WHERE period = '{period}'),
     m AS (SELECT run_id, MAX(time_step) AS last_step FROM r GROUP BY run_id)
SELECT r.run_id, r.epoch, r.basin, r.date, r.obs AS o, r.sim AS s
FROM r JOIN m ON r.run_id = m.run_id AND r.time_step = m.last_step
WHERE {_NUMBER.format(c="r.obs")} AND {_NUMBER.format(c="r.sim")}
"""


TEST_PAIRS_SQL = pairs_sql("test")

MOMENT_SCORES_SQL = f"""
SELECT run_id, basin, n, mse, sqrt(mse) AS rmse,
       1 - mse / NULLIF(var_o, 0) AS nse,
       cov / NULLIF(sd_o * sd_s, 0) AS r,
       sd_s / NULLIF(sd_o, 0) AS alpha_nse,
       (mean_s - mean_o) / NULLIF(sd_o, 0) AS beta_nse,
       mean_s / NULLIF(mean_o, 0) AS beta_kge,
       1 - sqrt(power(cov / NULLIF(sd_o * sd_s, 0) - 1, 2) + power(sd_s / NULLIF(sd_o, 0) - 1, 2)
                + power(mean_s / NULLIF(mean_o, 0) - 1, 2)) AS kge
FROM (SELECT run_id, basin, COUNT(*) AS n, AVG((s - o) * (s - o)) AS mse, var_pop(o) AS var_o,
             stddev_pop(o) AS sd_o, stddev_pop(s) AS sd_s, covar_pop(o, s) AS cov, AVG(o) AS mean_o, AVG(s) AS mean_s
      FROM ({TEST_PAIRS_SQL}) p GROUP BY run_id, basin) a
"""

NSE_PER_BASIN_SQL = f"SELECT run_id, basin, n, nse FROM ({MOMENT_SCORES_SQL}) m"
ERROR_METRICS_SQL = f"SELECT run_id, basin, n, mse, rmse FROM ({MOMENT_SCORES_SQL}) m"
KGE_COMPONENTS_SQL = f"SELECT run_id, basin, r, alpha_nse, beta_nse, beta_kge, kge FROM ({MOMENT_SCORES_SQL}) m"

FLOW_DURATION_BIAS_SQL = f"""
WITH p AS (
  SELECT run_id, basin, o, s,
         row_number() OVER (PARTITION BY run_id, basin ORDER BY o DESC) AS ro,
         row_number() OVER (PARTITION BY run_id, basin ORDER BY s DESC) AS rs,
         COUNT(*) OVER (PARTITION BY run_id, basin) AS n
  FROM ({TEST_PAIRS_SQL}) x),
a AS (
  SELECT run_id, basin,
         SUM(o) FILTER (WHERE ro <= CEIL(n * 2 / 100.0)) AS hi_o,
         SUM(s) FILTER (WHERE rs <= CEIL(n * 2 / 100.0)) AS hi_s,
         MAX(o) FILTER (WHERE ro = CEIL(n * 20 / 100.0)) AS o20,
         MAX(o) FILTER (WHERE ro = CEIL(n * 70 / 100.0)) AS o70,
         MAX(s) FILTER (WHERE rs = CEIL(n * 20 / 100.0)) AS s20,
         MAX(s) FILTER (WHERE rs = CEIL(n * 70 / 100.0)) AS s70,
         SUM(ln(greatest(o, 1e-6))) FILTER (WHERE ro > n - CEIL(n * 30 / 100.0)) AS lo_o,
         SUM(ln(greatest(s, 1e-6))) FILTER (WHERE rs > n - CEIL(n * 30 / 100.0)) AS lo_s,
         MIN(o) AS min_o, MIN(s) AS min_s, MAX(CEIL(n * 30 / 100.0)) AS k_low
  FROM p GROUP BY run_id, basin)
SELECT run_id, basin,
       100 * (hi_s - hi_o) / NULLIF(hi_o, 0) AS fhv,
       100 * ((ln(greatest(s20, 1e-6)) - ln(greatest(s70, 1e-6))) - (ln(greatest(o20, 1e-6)) - ln(greatest(o70, 1e-6))))
           / NULLIF(ln(greatest(o20, 1e-6)) - ln(greatest(o70, 1e-6)), 0) AS fms,
       -100 * ((lo_s - k_low * ln(greatest(min_s, 1e-6))) - (lo_o - k_low * ln(greatest(min_o, 1e-6))))
           / NULLIF(lo_o - k_low * ln(greatest(min_o, 1e-6)), 0) AS flv
FROM a
"""

VALIDATION_CURVE_SQL = f"""
SELECT run_id, epoch, COUNT(nse) AS n_basins, median(nse) AS median_nse
FROM (SELECT run_id, epoch, basin, 1 - AVG((s - o) * (s - o)) / NULLIF(var_pop(o), 0) AS nse
      FROM ({pairs_sql("validation")}) p GROUP BY run_id, epoch, basin) b
GROUP BY run_id, epoch
"""

COMPARE_RUNS_SQL = f"""
SELECT run_id, n_basins, median_nse, CAST(rank() OVER (ORDER BY median_nse DESC) AS INTEGER) AS rank
FROM (SELECT run_id, COUNT(nse) AS n_basins, median(nse) AS median_nse FROM ({NSE_PER_BASIN_SQL}) x GROUP BY run_id) r
WHERE n_basins > 0
"""

SELECT_RESULT_SQL = """
SELECT run_id, date, arg_max(obs, time_step) AS obs, arg_max(sim, time_step) AS sim
FROM (SELECT DISTINCT run_id, epoch, period, basin, variable, date, time_step, obs, sim
      FROM run_results WHERE period = 'test' AND basin = '00000017') r
GROUP BY run_id, date
"""

RUN_RESULTS_CHECKS_SQL = """
WITH d AS (SELECT run_id, COUNT(*) AS distinct_rows FROM
             (SELECT DISTINCT run_id, epoch, period, basin, freq, date, time_step, variable, obs, sim FROM run_results) x
           GROUP BY run_id),
     a AS (SELECT run_id, COUNT(*) AS n_rows,
                  COUNT(*) FILTER (WHERE obs IS NULL OR isnan(obs)) AS nan_obs,
                  COUNT(*) FILTER (WHERE sim < 0) AS negative_sim,
                  COUNT(DISTINCT basin) FILTER (WHERE period = 'test') AS test_basins,
                  MAX(epoch) AS max_epoch
           FROM run_results GROUP BY run_id),
     l AS (SELECT DISTINCT run_id, unnest(basin_list) AS basin FROM runs),
     miss AS (SELECT l.run_id, COUNT(*) AS missing_basins FROM l
              WHERE NOT EXISTS (SELECT 1 FROM run_results r WHERE r.run_id = l.run_id AND r.basin = l.basin AND r.period = 'test')
              GROUP BY l.run_id)
SELECT r.run_id, COALESCE(a.n_rows, 0) AS n_rows, COALESCE(a.n_rows - d.distinct_rows, 0) AS repeated_rows,
       COALESCE(a.nan_obs, 0) AS nan_obs, COALESCE(a.negative_sim, 0) AS negative_sim,
       COALESCE(a.test_basins, 0) AS test_basins, COALESCE(miss.missing_basins, 0) AS missing_basins,
       a.max_epoch
FROM runs r LEFT JOIN a USING (run_id) LEFT JOIN d USING (run_id) LEFT JOIN miss USING (run_id)
"""

# Streamed and batch scores share one definition: n, MSE and NSE per run and test basin.
NSE_AND_MSE_SQL = f"SELECT run_id, basin, n, mse, nse FROM ({MOMENT_SCORES_SQL}) m"

STORED_RUN_COUNTS_SQL = """
SELECT run_id, 'config' AS part, 1 AS n_rows FROM runs
UNION ALL
SELECT r.run_id, 'results' AS part, COUNT(rr.run_id) AS n_rows
FROM runs r LEFT JOIN run_results rr USING (run_id) GROUP BY r.run_id
"""

MERGED_RESULTS_SQL = """
SELECT DISTINCT run_id, epoch, period, basin, variable, date, time_step, obs, sim FROM run_results
"""

PAIR_OBS_SIM_SQL = """
WITH r AS (SELECT DISTINCT run_id, epoch, period, basin, variable, date, time_step, obs, sim
           FROM run_results WHERE period = 'test'),
     m AS (SELECT run_id, MAX(time_step) AS last_step FROM r GROUP BY run_id),
     s AS (SELECT r.run_id, r.basin, r.date, ANY_VALUE(r.sim) AS sim
           FROM r JOIN m ON r.run_id = m.run_id AND r.time_step = m.last_step GROUP BY r.run_id, r.basin, r.date),
     q AS (SELECT DISTINCT basin,
                  CAST(try_strptime(printf('%d-%d-%d', year, mnth, day), '%Y-%m-%d') AS DATE) AS date,
                  flow_cfs FROM streamflow),
     qo AS (SELECT q.basin, q.date,
                   CASE WHEN q.flow_cfs >= 0 AND b.area_m2 > 0
                        THEN q.flow_cfs * 0.028316846592 * 86400 * 1000 / b.area_m2 END AS qobs
            FROM q LEFT JOIN basins b USING (basin) WHERE q.date IS NOT NULL)
SELECT s.run_id, s.basin, s.date, qo.qobs AS qobs_obs, s.sim AS qobs_sim
FROM s LEFT JOIN qo ON qo.basin = s.basin AND qo.date = s.date
"""

_INT_DEFAULTS = {"seq_length": 365, "predict_last_n": 1, "epochs": 50, "batch_size": 256, "hidden_size": 20, "validate_every": 3}
_DATE_DEFAULTS = {
    "train_start": "1999-10-01", "train_end": "2008-09-30",
    "validation_start": "1980-10-01", "validation_end": "1989-09-30",
    "test_start": "1989-10-01", "test_end": "1999-09-30",
}


def _int_setting(key: str, default: int) -> str:
    return f"CASE WHEN params['{key}'] IS NULL THEN {default} ELSE TRY_CAST(trim(params['{key}']) AS INTEGER) END"


def _date_setting(name: str, default: str) -> str:
    key = f"{name}_date"
    return (
        f"CASE WHEN params['{key}'] IS NULL THEN DATE '{default}' "
        f"ELSE CAST(try_strptime(trim(params['{key}']), '%d/%m/%Y') AS DATE) END"
    )


RUN_SETTINGS_SQL = (
    "SELECT run_id, "
    + ", ".join(f"{_int_setting(k, v)} AS {k}" for k, v in _INT_DEFAULTS.items())
    + ", "
    + ", ".join(f"{_date_setting(k, v)} AS {k}" for k, v in _DATE_DEFAULTS.items())
    + ", CASE WHEN params['forcings'] IS NULL THEN ['maurer', 'daymet', 'nldas'] "
    "ELSE list_transform(string_split(params['forcings'], ','), lambda x: trim(x)) END AS forcings, "
    + " AND ".join(
        [f"(params['{k}'] IS NULL OR TRY_CAST(trim(params['{k}']) AS INTEGER) IS NOT NULL)" for k in _INT_DEFAULTS]
        + [
            f"(params['{k}_date'] IS NULL OR try_strptime(trim(params['{k}_date']), '%d/%m/%Y') IS NOT NULL)"
            for k in _DATE_DEFAULTS
        ]
        + [f"COALESCE({_int_setting('predict_last_n', 1)} <= {_int_setting('seq_length', 365)}, false)"]
    )
    + " AS valid FROM runs"
)

ENSEMBLE_SKILL_SQL = f"""
WITH days AS (SELECT basin, date, AVG(s) AS s, MAX(o) AS o FROM ({TEST_PAIRS_SQL}) p GROUP BY basin, date),
     single AS (SELECT basin, COUNT(*) AS n_runs, median(nse) AS median_nse_single, MAX(nse) AS best_nse_single
                FROM ({MOMENT_SCORES_SQL}) m GROUP BY basin)
SELECT basin, n_runs, n_days, nse_ensemble, median_nse_single, best_nse_single
FROM single JOIN (SELECT basin, COUNT(*) AS n_days, 1 - AVG((s - o) * (s - o)) / NULLIF(var_pop(o), 0) AS nse_ensemble
                  FROM days GROUP BY basin) e USING (basin)
"""
