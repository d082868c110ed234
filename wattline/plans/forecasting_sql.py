"""Reference SQL (DuckDB dialect) for the feature and baseline-forecast jobs."""

from wattline.plans.links_sql import GOLD_LINK_WINDOWS_SQL

# Gold series with the chronological split: a = max(1, floor(0.7n)),
# b = min(max(a, floor(n * (0.7 + 0.1))), max(n - 1, 1)) in doubles.
SPLIT_SERIES_SQL = f"""
SELECT *, CASE WHEN r <= a THEN 'train' WHEN r <= b THEN 'val' ELSE 'test' END AS split
FROM (
  SELECT *, least(greatest(a, floor(n * (0.7::DOUBLE + 0.1::DOUBLE))), greatest(n - 1, 1)) AS b
  FROM (
    SELECT *, greatest(1, floor(n * 0.7::DOUBLE)) AS a
    FROM (
      SELECT *, row_number() OVER (PARTITION BY src_node, dst_node ORDER BY window_start_ts, date) AS r,
             count(*) OVER (PARTITION BY src_node, dst_node) AS n
      FROM ({GOLD_LINK_WINDOWS_SQL}) g
    ) x
  ) y
) z
"""

SPLIT_SIZES_SQL = f"""
SELECT src_node, dst_node, count(*) AS n_rows,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'val') AS n_val,
       count(*) FILTER (WHERE split = 'test') AS n_test
FROM ({SPLIT_SERIES_SQL}) s
GROUP BY ALL
"""

ELIGIBLE_SERIES_SQL = f"""
SELECT src_node, dst_node, n_train, n_val, n_test,
       (n_train + n_val >= 3 AND n_test >= 1) AS arima_ok,
       (n_train > 24 AND n_test >= 1) AS lstm_ok,
       (sum(n_train) OVER () >= 10 AND sum(n_test) OVER () >= 1) AS trees_ok
FROM ({SPLIT_SIZES_SQL}) c
"""

_BASELINE_PREDICTIONS_SQL = f"""
SELECT src_node, dst_node, date, window_start_ts, split, family, target, actual, prediction
FROM (
  SELECT *,
    lag(sum_energy_Wh) OVER w AS p_e, lag(sum_duration_s) OVER w AS p_d,
    avg(sum_energy_Wh) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS r_e,
    avg(sum_duration_s) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS r_d
  FROM ({SPLIT_SERIES_SQL}) s
  WINDOW w AS (PARTITION BY src_node, dst_node ORDER BY window_start_ts, date)
) p,
LATERAL (VALUES ('persistence', 'sum_energy_Wh', sum_energy_Wh, p_e),
                ('rolling_mean', 'sum_energy_Wh', sum_energy_Wh, r_e),
                ('persistence', 'sum_duration_s', sum_duration_s, p_d),
                ('rolling_mean', 'sum_duration_s', sum_duration_s, r_d)) v(family, target, actual, prediction)
WHERE split = 'test'
"""

_ERRORS = """
count(prediction - actual) AS n_test,
avg(abs(actual - prediction)) AS mae,
sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
avg(abs(actual - prediction) / CASE WHEN (abs(actual) + abs(prediction)) / 2 = 0 THEN 1
                                   ELSE (abs(actual) + abs(prediction)) / 2 END) AS smape
"""

BASELINE_ERROR_SUMMARY_SQL = f"""
SELECT family, target, src_node, dst_node, {_ERRORS}
FROM ({_BASELINE_PREDICTIONS_SQL}) p
GROUP BY family, target, src_node, dst_node
"""

PERSISTENCE_FORECAST_ERRORS_SQL = f"""
SELECT src_node, dst_node, target, n_test, mae, rmse, smape
FROM ({BASELINE_ERROR_SUMMARY_SQL}) b
WHERE family = 'persistence'
"""

CHAMPION_SELECTION_SQL = f"""
SELECT target, family AS model_type, n_test, mae, rmse, smape
FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY rmse, family) AS k
  FROM (
    SELECT family, target, sum(n_test) AS n_test,
           sum(n_test * mae) / sum(n_test) AS mae,
           sqrt(sum(n_test * rmse * rmse) / sum(n_test)) AS rmse,
           sum(n_test * smape) / sum(n_test) AS smape
    FROM ({BASELINE_ERROR_SUMMARY_SQL}) b
    WHERE n_test > 0
    GROUP BY family, target
  ) pooled
) ranked
WHERE k = 1
"""

SITE_KPI_JOIN_SQL = f"""
SELECT g.src_node, g.dst_node, g.date, g.window_start_ts, g.n_events,
       k.n_events AS n_events_kpi, k.temperature_c, k.pue
FROM ({GOLD_LINK_WINDOWS_SQL}) g
LEFT JOIN site_kpis k ON k.site = g.src_node AND k.ts = g.window_start_ts
"""

LATEST_WINDOWS_SQL = f"""
SELECT src_node, dst_node, max(window_start_ts) AS last_window_start_ts,
       CAST(count(*) AS INTEGER) AS n_steps,
       list([sum_energy_Wh, sum_duration_s] ORDER BY window_start_ts, date) AS window
FROM (
  SELECT *, row_number() OVER (PARTITION BY src_node, dst_node ORDER BY window_start_ts DESC, date DESC) AS k
  FROM ({GOLD_LINK_WINDOWS_SQL}) g
) r
WHERE k <= 24
GROUP BY src_node, dst_node
"""
