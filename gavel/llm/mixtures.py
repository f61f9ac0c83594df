"""Vectorised expectation-maximisation (EM) of mixture proportions for a batch of texts.

A text is a sequence of spans, each drawn from one of several known components. Arrays have one
row per component and one column per span or per text.
"""

import numpy as np

from gavel.llm.texts import lengths_to_offsets

MAX_ITERATIONS = 50
TOLERANCE = 1e-3


def select_mixtures(
    log_likelihoods: np.ndarray, n_spans: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return each text's proportions over the component set with the best penalised likelihood.

    The text's penalty applies once per selected component. The search tries the best single
    component, then the top k components by share in the full mixture for increasing k. The full
    mixture's likelihood is an upper bound, so most texts need no further fitting.
    """
    single_scores = sum_by_text(log_likelihoods, n_spans)
    best_scores = single_scores.max(axis=0) - penalties
    shares = (
        np.arange(len(single_scores))[:, None] == single_scores.argmax(axis=0)
    ).astype(np.float32)

    likelihoods = np.exp(log_likelihoods)
    full_shares, upper_bound = fit_proportions(
        likelihoods, n_spans, np.ones_like(shares)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for k in range(2, len(single_scores) + 1):
        can_improve = upper_bound - k * penalties > best_scores
        if not can_improve.any():
            break
        text_indices = np.flatnonzero(can_improve)
        span_mask = np.repeat(can_improve, n_spans)
        new_shares, log_likelihood = fit_proportions(
            likelihoods.compress(span_mask, axis=1),
            n_spans[text_indices],
            ranks[:, text_indices] < k,
        )
        scores = log_likelihood - k * penalties[text_indices]
        improved = scores > best_scores[text_indices]
        best_scores[text_indices[improved]], shares[:, text_indices[improved]] = (
            scores[improved],
            new_shares[:, improved],
        )
    return shares


def fit_proportions(
    likelihoods: np.ndarray, n_spans: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's proportions over ``component_mask`` and return them with the log-likelihood.

    Convergence is checked per text, so a text's result does not depend on the rest of the batch.
    """
    shares = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
    active_indices = np.arange(len(n_spans))
    active_likelihoods = likelihoods
    for _ in range(MAX_ITERATIONS):
        responsibilities = active_likelihoods * np.repeat(
            shares[:, active_indices], n_spans[active_indices], axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_shares = (
            sum_by_text(responsibilities, n_spans[active_indices])
            / n_spans[active_indices]
        )
        unconverged = (
            np.abs(new_shares - shares[:, active_indices]).max(axis=0) > TOLERANCE
        )
        shares[:, active_indices] = new_shares
        if not unconverged.any():
            break
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, n_spans[active_indices]), axis=1
            )
            active_indices = active_indices[unconverged]
    mixture_likelihoods = (likelihoods * np.repeat(shares, n_spans, axis=1)).sum(axis=0)
    return shares, sum_by_text(np.log(mixture_likelihoods), n_spans)


def sum_by_text(values: np.ndarray, n_spans: np.ndarray) -> np.ndarray:
    """Sum the span values of each text. Every text must have at least one span."""
    return np.add.reduceat(values, lengths_to_offsets(n_spans)[:-1], axis=-1)
