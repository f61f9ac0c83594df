SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std_dev,
    min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM (SELECT unnest(['bid_price', 'buyout_price', 'quantity', 'times_seen']) AS measure)
LEFT JOIN (
    UNPIVOT cohort ON bid_price, buyout_price, quantity, times_seen INTO NAME measure VALUE value
) USING (measure)
GROUP BY measure
