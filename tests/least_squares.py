"""NumPy reference implementations of least squares and cross-validation, over rows as dicts."""

import numpy as np

from gavel.models.encoding import LABEL_COLUMN, NUMERIC_FEATURES


def build_design_matrix(rows, features=NUMERIC_FEATURES):
    return np.array(
        [[1, *(row[name] or 0 for name in features)] for row in rows], dtype=float
    )


def extract_labels(rows):
    return np.array([row[LABEL_COLUMN] for row in rows])


def fit_least_squares(rows, features=NUMERIC_FEATURES):
    """Return the fitted intercept followed by the feature weights."""
    return np.linalg.lstsq(
        build_design_matrix(rows, features), extract_labels(rows), rcond=None
    )[0]


def kfold_splits(rows, num_folds):
    for fold in range(num_folds):
        validation = [row for row in rows if row["auction_id"] % num_folds == fold]
        yield [row for row in rows if row["auction_id"] % num_folds != fold], validation


def compute_fold_errors(rows, num_folds, features=NUMERIC_FEATURES):
    """Return the training and validation mean absolute error for each fold."""
    errors = []
    for train, validation in kfold_splits(rows, num_folds):
        coefs, splits = fit_least_squares(train, features), (train, validation)
        errors.append(
            [
                mean_absolute_error(split, build_design_matrix(split, features) @ coefs)
                for split in splits
            ]
        )
    return np.array(errors)


def baseline_error(rows, num_folds):
    splits = kfold_splits(rows, num_folds)
    return np.mean(
        [
            mean_absolute_error(validation, np.median(extract_labels(train)))
            for train, validation in splits
        ]
    )


def mean_absolute_error(rows, predictions):
    return np.abs(extract_labels(rows) - predictions).mean()
