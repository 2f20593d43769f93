"""Numerical routines for Dirichlet distributions, with parameters along the last axis of an array."""

import math
from collections.abc import Sequence

import numpy as np

# Series in 1 / z**2 for exp(digamma(z + 1/2)) / z and z * trigamma(z + 1/2). Accurate to nine digits for z >= 5.5.
_DIGAMMA_SERIES = (
    2709398569 / 367873228800,
    -5509121 / 1393459200,
    10313 / 2903040,
    -37 / 5760,
    1 / 24,
    1,
)
_TRIGAMMA_SERIES = (-2555 / 33792, 127 / 3840, -31 / 1344, 7 / 240, -1 / 12, 1)
_INIT_GAMMA_SHAPE = 100


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log X] for each component of X ~ Dirichlet(alpha)."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def exp_digamma(alpha: np.ndarray) -> np.ndarray:
    """Return exp(digamma(alpha)), the exponential of `dirichlet_expectation` up to one factor per distribution."""
    factor, exponent = _digamma_parts(alpha)
    return factor * np.exp(exponent)


def kl_divergence(posteriors: np.ndarray, prior: np.ndarray) -> float:
    """Return the Kullback-Leibler divergence from `prior`, summed over the rows of `posteriors`."""
    log_normalizers = len(posteriors) * _log_beta(prior[None]) - _log_beta(posteriors)
    return float(
        ((posteriors - prior) * dirichlet_expectation(posteriors)).sum()
        + log_normalizers
    )


def newton_step(alpha: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Return the Newton step towards the parameters whose `dirichlet_expectation` equals `mean_logs`."""
    gradient = mean_logs - dirichlet_expectation(alpha)
    curvature = _trigamma(alpha)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(alpha.sum())
    )
    return (gradient - correction) / curvature


def sample_initial_parameters(seeds: Sequence[int], count: int) -> np.ndarray:
    """Sample `count` gamma-distributed parameters near 1 for each seed, using the Marsaglia-Tsang method.

    NumPy's sampler uses the same method, but would not match the initialization of Spark's `LDA` for the same seed.
    """
    rng = np.random.RandomState()
    num_pairs = count // 2 + count // 100 + 5
    bits = np.empty((len(seeds), num_pairs, 4, 2), np.uint32)
    for seed_bits, seed in zip(bits, seeds, strict=True):
        rng.seed(divmod(seed % 2**64, 2**32))
        seed_bits[:] = rng.randint(2**32, size=seed_bits.shape, dtype=np.uint32)
    uniform = (bits[..., 0] >> 6) / 2**26 + (bits[..., 1] >> 6) / 2**52
    angle = 2 * np.pi * uniform[..., 0]
    radius = np.sqrt(-2 * np.log(uniform[..., 1]))
    normal = np.stack([radius * np.cos(angle), radius * np.sin(angle)], axis=-1)
    shape = _INIT_GAMMA_SHAPE - 1 / 3
    candidates = (1 + normal / math.sqrt(9 * shape)) ** 3
    rejected = np.log(uniform[..., 2:]) >= normal**2 / 2 + shape * (
        1 - candidates + np.log(candidates)
    )
    accepted = np.argsort(rejected.reshape(-1, 2 * num_pairs), kind="stable")[:, :count]
    return np.take_along_axis(
        candidates.reshape(-1, 2 * num_pairs), accepted, axis=1
    ) * (shape / _INIT_GAMMA_SHAPE)


def _log_beta(alpha: np.ndarray) -> float:
    return math.fsum(map(math.lgamma, alpha.flat)) - math.fsum(
        map(math.lgamma, alpha.sum(axis=1))
    )


def _digamma(values: np.ndarray) -> np.ndarray:
    factor, exponent = _digamma_parts(values)
    return np.log(factor) + exponent


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return exp(digamma(x + 6)) and -(1 / x + ... + 1 / (x + 5)), the latter computed over a common denominator."""
    z, quadratic = x + 5.5, x * (x + 5)
    inverse_square = 1 / (z * z)
    series = _DIGAMMA_SERIES[0] * inverse_square + _DIGAMMA_SERIES[1]
    for coefficient in _DIGAMMA_SERIES[2:]:
        series *= inverse_square
        series += coefficient
    return z * series, (-2 * x - 5) * ((3 * quadratic + 20) * quadratic + 24) / (
        ((quadratic + 10) * quadratic + 24) * quadratic
    )


def _trigamma(values: np.ndarray) -> np.ndarray:
    z = values + 5.5
    return np.polyval(_TRIGAMMA_SERIES, z**-2) / z + sum(
        (values + shift) ** -2 for shift in range(6)
    )
