-- uses: backtest_cases
SELECT category, CAST(step AS INTEGER) AS step_no, step / 20 AS coefficient, count(*) AS cases,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, base_count * (1 + step / 20 * shift) - actual AS miss
      FROM (SELECT *, unnest(range(31)) AS step FROM backtest_cases))
GROUP BY category, step
