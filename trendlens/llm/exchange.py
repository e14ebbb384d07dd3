"""Exchange clustering (Kneser and Ney, 1993) for the class bigram model of Brown et al. (1992)."""

import numpy as np

# Clustering stops once a pass improves the log-likelihood by at most this many nats per token.
TOLERANCE = 1e-4

# Pseudocount added to every class bigram, so that one unusual neighbour cannot rule out a class.
_PRIOR_COUNT = 0.5


def cluster_by_exchange(
    bigrams: np.ndarray, num_classes: int, tolerance: float = TOLERANCE
) -> np.ndarray:
    """Assign each item to a class, given the matrix of item bigram counts.

    Each pass moves every item to the class that maximises the likelihood of the counts. Item 0 is
    the text boundary and is the only member of class 0. All other items start in a single class.
    Using a new class is penalised by one nat per added transition, as in the Akaike information
    criterion (AIC), which prevents similar items from exhausting the available classes.
    """
    item_counts = bigrams.sum(axis=0)
    items_by_count = 1 + np.argsort(-item_counts[1:], kind="stable")
    assignments = np.minimum(np.arange(len(item_counts)), 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)
    while True:
        gain = sum(
            _reassign_item(item, bigrams, assignments, class_bigrams)
            for item in items_by_count[item_counts[items_by_count] > 0]
        )
        if gain <= tolerance * item_counts.sum():
            return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate item bigram counts into a matrix of class bigram counts."""
    class_bigrams = np.zeros((num_classes, num_classes))
    for item_class, successor_counts in zip(assignments, bigrams):
        class_bigrams[item_class] += np.bincount(
            assignments, successor_counts, num_classes
        )
    return class_bigrams


def reassign_words(
    context_counts: np.ndarray, assignments: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return a new class for each word in a batch, holding the class bigram counts fixed.

    Each row of ``context_counts`` counts the classes preceding a word, then those following it. The
    word moves to the non-empty class that maximises their likelihood, which approximates the
    exchange gain when the word's count is small relative to the class. The gain must also exceed
    the cost of encoding the class, or noise would move most rare words.
    """
    class_counts = class_bigrams.sum(axis=0)
    active_classes = 1 + np.flatnonzero(class_counts[1:])
    probs = (np.vstack([class_bigrams, class_bigrams.T]) + _PRIOR_COUNT) / (
        class_counts + _PRIOR_COUNT * len(class_bigrams)
    )
    scores = context_counts @ np.log(probs)
    word_indices = np.arange(len(scores))
    best_classes = active_classes[scores[:, active_classes].argmax(axis=1)]
    return np.where(
        scores[word_indices, best_classes] - scores[word_indices, assignments]
        > np.log(len(class_bigrams)),
        best_classes,
        assignments,
    )


def _reassign_item(
    item: int, bigrams: np.ndarray, assignments: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Move an item to its best class, updating the arrays in place. Return the log-likelihood gain."""
    old_class = assignments[item]
    self_loops = bigrams[item, item]
    outgoing = np.bincount(assignments, bigrams[item], len(class_bigrams))
    incoming = np.bincount(assignments, bigrams[:, item], len(class_bigrams))
    item_count = outgoing.sum()
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_counts(target_class: int, sign: int) -> None:
        class_bigrams[target_class] += sign * outgoing
        class_bigrams[:, target_class] += sign * incoming
        class_bigrams[target_class, target_class] += sign * self_loops

    update_counts(old_class, -1)
    terms = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_counts = class_bigrams.sum(axis=1) + incoming
    deltas = (
        _n_log_n(class_bigrams + outgoing)
        - terms
        + _n_log_n(class_bigrams.T + incoming)
        - terms.T
    )
    np.fill_diagonal(
        deltas, _n_log_n(diagonal + outgoing + incoming + self_loops) - terms.diagonal()
    )
    gains = deltas.sum(axis=1) - 2 * (
        _n_log_n(class_counts + item_count) - _n_log_n(class_counts)
    )
    gains[class_counts == 0] -= 2 * len(class_bigrams)
    best_class = 1 + gains[1:].argmax()
    assignments[item] = (
        best_class if gains[best_class] > gains[old_class] else old_class
    )
    update_counts(assignments[item], 1)
    return gains[assignments[item]] - gains[old_class]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
