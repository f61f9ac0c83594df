"""MLlib price models: feature encoding, training, validation, tuning and scoring."""
