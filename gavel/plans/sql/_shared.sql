WITH
auction_sightings AS (
    SELECT auction_id, count(*) AS times_seen,
        min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
    FROM sightings
    GROUP BY auction_id
),
priced_listings AS (
    SELECT *,
        (bid_gold::BIGINT * 100 + bid_silver) / 100 AS bid_price,
        (buyout_gold::BIGINT * 100 + buyout_silver) / 100 AS buyout_price,
        (buyout_gold::BIGINT * 100 + buyout_silver) / (nullif(quantity, 0)::BIGINT * 100) AS unit_price
    FROM listings
),
history AS (
    SELECT *
    FROM priced_listings JOIN item_catalog USING (item_id) JOIN auction_sightings USING (auction_id)
    WHERE buyout_price > 0 AND date_diff('hour', first_seen, TIMESTAMP '2024-01-10 12:10:00') >= 48
),
cohort AS (SELECT *, times_seen <= 12 AS sold FROM history WHERE time_left = 'VERY_LONG'),
sales AS (SELECT * FROM cohort WHERE sold AND unit_price IS NOT NULL),
item_prices AS (
    SELECT item_id, count(*) AS sold_listings, median(unit_price) AS historical_price
    FROM sales
    GROUP BY item_id
),
training_rows AS (
    SELECT auction_id, quantity,
        median(unit_price) FILTER (sold) OVER (PARTITION BY item_id) AS historical_price,
        median(unit_price) OVER same_hour AS median_competitor_price,
        coalesce(min(unit_price) FILTER (unit_price > 0) OVER same_hour, 0) AS lowest_competitor_price,
        unit_price
    FROM cohort
    WINDOW same_hour AS (PARTITION BY item_id, date_trunc('hour', first_seen))
    QUALIFY sold AND unit_price IS NOT NULL
),

usable_feed AS (
    SELECT DISTINCT *,
        floor(bid / 10000)::BIGINT AS bid_gold,
        (floor(bid / 100) - 100 * bid_gold)::INT AS bid_silver,
        floor(buyout / 10000)::BIGINT AS buyout_gold,
        (floor(buyout / 100) - 100 * buyout_gold)::INT AS buyout_silver,
        floor(buyout / 100) / 100 AS buyout_price,
        floor(buyout / 100) / (nullif(quantity, 0)::BIGINT * 100) AS unit_price
    FROM auction_feed
    WHERE COLUMNS(['item_id', 'bid', 'buyout', 'quantity', 'time_left']) IS NOT NULL
),
buyable_feed AS (SELECT * FROM usable_feed WHERE buyout >= 100),
underpriced_feed AS (
    SELECT *, sell_gold::HUGEINT * 100 + sell_silver AS vendor_silver, vendor_silver / 100 AS sell_price
    FROM buyable_feed JOIN item_catalog USING (item_id)
    WHERE sign(quantity) * (vendor_silver * quantity - buyout // 100) > 0
),
live AS (
    SELECT auction_id, seen_at, item_id, quantity, time_left, buyout_price, unit_price
    FROM buyable_feed
    WHERE seen_at = (SELECT max(seen_at) FROM auction_feed)
),
live_prices AS (
    SELECT item_id, count(*) AS listing_count, median(unit_price) AS median_competitor_price,
        min(unit_price) FILTER (unit_price > 0) AS lowest_competitor_price
    FROM live
    GROUP BY item_id
),
requests_with_signals AS (
    SELECT request_id, item_id, quantity, coalesce(COLUMNS('_price$'), 0), name, quality, item_class
    FROM quote_requests
    LEFT JOIN item_prices USING (item_id)
    LEFT JOIN live_prices USING (item_id)
    LEFT JOIN item_catalog USING (item_id)
),
feed_listings AS (
    SELECT auction_id, item_id, bid_gold, bid_silver, buyout_gold, buyout_silver, quantity,
        time_left, item_rand, item_seed, seen_at AS first_seen, landed_at
    FROM usable_feed
),
earliest_feed_listings AS (
    SELECT DISTINCT ON (auction_id) * EXCLUDE (landed_at) FROM feed_listings ORDER BY first_seen
),
merged_listings AS (
    SELECT *, false AS is_new FROM listings
    UNION ALL
    SELECT *, true FROM earliest_feed_listings ANTI JOIN listings USING (auction_id)
),
streamed_listings AS (
    SELECT * FROM listings
    UNION ALL (
        SELECT DISTINCT ON (auction_id) * EXCLUDE (landed_at)
        FROM feed_listings ANTI JOIN listings USING (auction_id)
        ORDER BY landed_at, first_seen
    )
),
merged_sightings AS (
    SELECT * FROM sightings
    UNION ALL (SELECT auction_id, seen_at FROM usable_feed EXCEPT SELECT * FROM sightings)
),
merged_history AS (
    SELECT *, buyout_gold * 100 + buyout_silver AS silver
    FROM merged_listings
    JOIN (SELECT auction_id, count(*) AS times_seen FROM merged_sightings GROUP BY ALL) USING (auction_id)
    SEMI JOIN item_catalog USING (item_id)
    WHERE silver > 0 AND date_diff('hour', first_seen, TIMESTAMP '2024-01-17 12:10:00') >= 48
),
feed_cohort AS (
    SELECT *, times_seen <= 12 AS sold
    FROM (
        SELECT DISTINCT ON (auction_id) *, count(*) OVER (PARTITION BY auction_id) AS times_seen
        FROM usable_feed
        ORDER BY seen_at
    ) SEMI JOIN item_catalog USING (item_id)
    WHERE time_left = 'VERY_LONG' AND buyout >= 100
),

checked_files AS (
    SELECT file_name,
        try_strptime(
            regexp_extract(file_name, '^snapshot_(\d{8}T\d{6})_\d+\.json$', 1), '%Y%m%dT%H%M%S'
        ) AS seen_at,
        CASE WHEN json_valid(body) THEN body END AS document,
        CASE
            WHEN seen_at IS NULL THEN 'bad_name'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_type(document, '$.auctions') IS DISTINCT FROM 'ARRAY' THEN 'no_auctions'
            ELSE 'ok'
        END AS status
    FROM snapshot_files
),
parsed_entries AS (
    SELECT file_name, position, seen_at,
        list_transform(
            json_extract(
                entry,
                ['$.id', '$.item.id', '$.bid', '$.buyout', '$.quantity', '$.item.rand', '$.item.seed']
            ),
            lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS BIGINT) END
        ) AS integers,
        integers[1] AS auction_id, integers[2] AS item_id, integers[3] AS bid, integers[4] AS buyout,
        try_cast(integers[5] AS INT) AS quantity, integers[6] AS item_rand, integers[7] AS item_seed,
        CASE WHEN json_type(entry, '$.time_left') = 'VARCHAR' THEN entry ->> '$.time_left' END AS time_left,
        list_count([auction_id, item_id, bid, buyout, quantity]) = 5 AND time_left IS NOT NULL AS valid
    FROM (
        SELECT file_name, seen_at, unnest(entries) AS entry,
            (generate_subscripts(entries, 1) - 1)::INT AS position
        FROM (
            SELECT *, document -> '$.auctions[*]' AS entries
            FROM checked_files
            WHERE json_type(document, '$.auctions') = 'ARRAY'
        )
    )
),
entries_of_any_file AS (
    SELECT file_name, position, seen_at, auction_id, item_id,
        floor(bid / 10000)::BIGINT AS bid_gold,
        (floor(bid / 100) - 100 * bid_gold)::INT AS bid_silver,
        floor(buyout / 10000)::BIGINT AS buyout_gold,
        (floor(buyout / 100) - 100 * buyout_gold)::INT AS buyout_silver,
        quantity, time_left, item_rand, item_seed
    FROM parsed_entries
    WHERE valid
),
snapshot_entries AS (SELECT * FROM entries_of_any_file WHERE seen_at IS NOT NULL),

document_values AS (
    SELECT fetch_id, item_id, fetched_at,
        CASE WHEN json_valid(body) THEN body END AS document,
        list_transform(
            json_extract(
                document, ['$.name', '$.quality.name', '$.item_class.name', '$.item_subclass.name']
            ),
            lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
        ) AS texts,
        list_transform(
            json_extract(
                document,
                ['$.level', '$.required_level', '$.max_count', '$.purchase_price', '$.sell_price']
            ),
            lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS BIGINT) END
        ) AS integers,
        list_transform(
            json_extract(document, ['$.is_equippable', '$.is_stackable']),
            lambda v: CASE WHEN json_type(v) = 'BOOLEAN' THEN v::VARCHAR = 'true' END
        ) AS flags
    FROM item_documents
),
valid_documents AS (
    SELECT fetch_id, fetched_at, item_id, texts[1] AS name, texts[2] AS quality,
        try_cast(integers[1] AS INT) AS level, try_cast(integers[2] AS INT) AS required_level,
        texts[3] AS item_class, texts[4] AS item_subclass,
        floor(integers[4] / 10000)::BIGINT AS purchase_gold,
        (floor(integers[4] / 100) - 100 * purchase_gold)::INT AS purchase_silver,
        floor(integers[5] / 10000)::BIGINT AS sell_gold,
        (floor(integers[5] / 100) - 100 * sell_gold)::INT AS sell_silver,
        try_cast(integers[3] AS INT) AS max_count, flags[1] AS is_equippable, flags[2] AS is_stackable
    FROM document_values
    WHERE name IS NOT NULL AND quality IS NOT NULL AND level IS NOT NULL
),
fetchable_items AS (
    SELECT DISTINCT ON (item_id) * EXCLUDE (fetch_id, fetched_at)
    FROM valid_documents ANTI JOIN item_catalog USING (item_id)
    ORDER BY fetched_at, fetch_id
),
missing_items AS (
    SELECT item_id, count(*) AS listing_count, row_number() OVER (ORDER BY item_id) <= 200 AS in_next_batch
    FROM listings ANTI JOIN item_catalog USING (item_id)
    WHERE item_id IS NOT NULL
    GROUP BY item_id
)
