-- uses: backtest_cases
SELECT target_date, category, count(*) AS cases, sum(forecast) AS forecast_total,
       CAST(sum(actual) AS BIGINT) AS actual_total,
       avg(abs(forecast - actual)) AS mean_abs_error, avg(abs(base_count - actual)) AS naive_abs_error
FROM (SELECT *, base_count * (1 + 0.7530688 * shift) AS forecast FROM backtest_cases)
GROUP BY target_date, category
