"""Brute-force reference implementations for verifying the library's results."""

from collections import Counter
from itertools import chain, combinations

import numpy as np


def subsets(items):
    return chain.from_iterable(
        combinations(sorted(items), size) for size in range(1, len(items) + 1)
    )


def itemsets(baskets, least):
    counts = Counter(subset for basket in baskets for subset in subsets(basket))
    return {items: count for items, count in counts.items() if count >= least}


def rules(itemset_counts, total, min_confidence):
    for items, count in itemset_counts.items():
        for item in items:
            antecedent = tuple(other for other in items if other != item)
            if antecedent and count / itemset_counts[antecedent] >= min_confidence:
                confidence = count / itemset_counts[antecedent]
                yield list(antecedent), item, count / total, confidence, confidence / (
                    itemset_counts[(item,)] / total
                )


def mine_sequence_patterns(sequences, least):
    def is_subsequence(pattern, sequence):
        remaining = iter(sequence)
        return all(
            any(itemset.issuperset(required) for itemset in remaining)
            for required in pattern
        )

    sequence_counts = Counter(tuple(map(frozenset, sequence)) for sequence in sequences)
    extensions = {
        subset
        for sequence in sequence_counts
        for items in sequence
        for subset in subsets(items)
    }
    frequent_patterns, frontier = {}, [()]
    while frontier:
        candidates = [
            (*prefix, extension) for prefix in frontier for extension in extensions
        ]
        counts = {
            pattern: sum(
                n for seq, n in sequence_counts.items() if is_subsequence(pattern, seq)
            )
            for pattern in candidates
        }
        frontier = [pattern for pattern in candidates if counts[pattern] >= least]
        frequent_patterns.update((pattern, counts[pattern]) for pattern in frontier)
    return frequent_patterns


def auc(is_positive, scores):
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def squared_distances(a, b):
    b = np.asarray(b)
    return np.array([((b - row) ** 2).sum(axis=1) for row in np.asarray(a)])


def silhouette_scores(points, labels):
    distances, labels = (
        squared_distances(points, points),
        np.unique(labels, return_inverse=True)[1],
    )
    scores = []
    for row, label in zip(distances, labels, strict=True):
        num_peers = (labels == label).sum() - 1
        other_means = [row[labels == other].mean() for other in set(labels) - {label}]
        intra, inter = (
            (row[labels == label].sum() / num_peers, min(other_means))
            if num_peers and other_means
            else (0, 0)
        )
        scores.append((inter - intra) / max(intra, inter) if intra or inter else 0.0)
    return np.array(scores)


def within_cluster_sse(pdf, labels=None):
    """Sum the squared distances of pandas rows to their cluster mean, or to the overall mean if `labels` is None."""
    means = (
        pdf.mean()
        if labels is None
        else pdf.groupby(np.asarray(labels)).transform("mean")
    )
    return ((pdf - means) ** 2).to_numpy().sum()


def within_and_between_means(pairwise, labels):
    """Return the within-group and between-group means of a square pairwise matrix, excluding the diagonal."""
    labels = np.asarray(labels)
    same_group = labels[:, None] == labels
    return (
        pairwise[same_group & ~np.eye(len(labels), dtype=bool)].mean(),
        pairwise[~same_group].mean(),
    )


def treated_and_scaled(values):
    values = np.asarray(values, float)
    if values.min() == values.max():
        return min_max_scale(values)
    skewness = ((values - values.mean()) ** 3).mean() / values.std() ** 3
    clipped = values.clip(*np.quantile(values, [0.01, 0.99]))
    with np.errstate(all="ignore"):
        transformed = (
            np.log(clipped + 1)
            if skewness > 1
            else np.exp(clipped) if skewness < -1 else values
        )
    return min_max_scale(transformed if np.isfinite(transformed).all() else values)


def min_max_scale(values):
    value_range = values.max() - values.min()
    return (values - values.min()) / value_range if value_range else values * 0 + 0.5


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def least_squares(features, target):
    """Return the ordinary least squares coefficients, with the intercept last."""
    return np.linalg.lstsq(add_intercept_column(features), target)[0]


def chi_square(contingency_table):
    observed = np.asarray(contingency_table, float)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum(), (observed.shape[0] - 1) * (
        observed.shape[1] - 1
    )
