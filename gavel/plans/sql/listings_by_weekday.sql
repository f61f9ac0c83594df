SELECT (isodow(first_seen) - 1)::INT AS weekday, count(*) AS listing_count,
    count(*) FILTER (sold) AS sold_listings,
    row_number() OVER (ORDER BY listing_count DESC, weekday)::INT AS place
FROM cohort
GROUP BY weekday
