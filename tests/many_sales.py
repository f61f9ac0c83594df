"""Synthetic sales data with distinct prices, where many rows fall into the same feature bins."""

import numpy as np
import pandas as pd

from gavel.models.encoding import prepare_training


def make_sales_training_set(spark, num_rows):
    rng = np.random.default_rng(3)
    base_price = rng.lognormal(2, 1, num_rows)
    quantity = rng.choice([1, 5, 20], num_rows)
    columns = {
        "auction_id": np.arange(num_rows) - 40,
        "quantity": quantity,
        "historical_price": base_price,
        "median_competitor_price": base_price * rng.uniform(0.98, 1.02, num_rows),
        "lowest_competitor_price": base_price * rng.uniform(0.88, 0.92, num_rows),
        "unit_price": base_price
        * rng.uniform(0.9, 1.1, num_rows)
        * (1 - quantity / 100),
    }
    return prepare_training(spark.createDataFrame(pd.DataFrame(columns)))
