-- uses: forecast_backtest
SELECT 'original' AS weighting, count(inaccuracy) AS boroughs_scored, count(*) - count(inaccuracy) AS boroughs_skipped,
       avg(inaccuracy) AS mean_inaccuracy, avg(abs(inaccuracy)) AS mean_abs_inaccuracy
FROM forecast_backtest
UNION ALL
SELECT 'equal', count(inaccuracy_equal), count(*) - count(inaccuracy_equal), avg(inaccuracy_equal),
       avg(abs(inaccuracy_equal))
FROM forecast_backtest
