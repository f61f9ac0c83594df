SELECT *, (sell_gold::BIGINT * 100 + sell_silver) / 100 AS sell_price FROM item_catalog
