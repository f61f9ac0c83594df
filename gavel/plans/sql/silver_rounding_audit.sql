SELECT buyout, gold, silver, legacy_silver, count(DISTINCT auction_id) AS auction_count
FROM (
    SELECT auction_id, buyout, (buyout % 10000 + 10000) % 10000 AS remainder,
        (buyout - remainder) // 10000 AS gold, (remainder // 100)::INT AS silver,
        floor((buyout / 10000 - floor(buyout / 10000)) * 100)::INT AS legacy_silver
    FROM auction_feed
)
WHERE silver != legacy_silver
GROUP BY ALL
