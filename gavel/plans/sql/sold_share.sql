SELECT sold, count(*) AS listing_count, 100 * count(*) / (SELECT count(*) FROM cohort) AS percent
FROM cohort
GROUP BY sold
