-- uses: backtest_cases
WITH fitted AS (
    SELECT category,
           sum(base_count * shift * (actual - base_count)) / nullif(sum(pow(base_count * shift, 2)), 0) AS coefficient
    FROM backtest_cases
    WHERE target_date < 201601
    GROUP BY category
)
SELECT category, count(*) FILTER (target_date < 201601) AS train_cases,
       count(*) FILTER (target_date >= 201601) AS test_cases,
       coefficient,
       sqrt(avg(pow(base_count * (1 + coefficient * shift) - actual, 2)) FILTER (target_date >= 201601)) AS test_rmse,
       sqrt(avg(pow(base_count * (1 + 0.7530688 * shift) - actual, 2)) FILTER (target_date >= 201601)) AS preset_rmse
FROM backtest_cases
LEFT JOIN fitted USING (category)
GROUP BY category, coefficient
