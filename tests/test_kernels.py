"""Numeric kernels against closed forms and independent computations."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spatialep.operators import kernels


def brute_u_cdf(n1, n2):
    """Exact U distribution by enumerating every split of ranks 1..n1+n2."""
    counts = {}
    for xs in combinations(range(1, n1 + n2 + 1), n1):
        u = sum(xs) - n1 * (n1 + 1) // 2
        counts[u] = counts.get(u, 0) + 1
    total = sum(counts.values())
    running, cdf = 0, []
    for u in range(n1 * n2 + 1):
        running += counts.get(u, 0)
        cdf.append(running / total)
    return cdf


@pytest.mark.parametrize("n1,n2", [(1, 1), (2, 3), (3, 3), (4, 6), (5, 2)])
def test_rank_sum_cdf_matches_enumeration(n1, n2):
    assert np.allclose(kernels.rank_sum_cdf(n1, n2), brute_u_cdf(n1, n2))


def test_mann_whitney_worked_cases():
    exact = kernels.mann_whitney_p(np.array([0.0]), np.array([3.0]), np.array([3.0]), np.array([0.0]))
    assert exact[0] == pytest.approx(0.1)
    approx = kernels.mann_whitney_p(np.array([0.0]), np.array([10.0]), np.array([10.0]), np.array([0.0]))
    assert approx[0] == pytest.approx(0.000182672, rel=1e-5)


def test_all_tied_samples_give_p_one():
    # 3 and 9 equal values: U = n1*n2/2, tie term covers all 12 values
    p = kernels.mann_whitney_p(np.array([13.5]), np.array([3.0]), np.array([9.0]), np.array([12.0 ** 3 - 12]))
    assert p[0] == pytest.approx(1.0)


@given(st.floats(-0.999, 0.999), st.integers(4, 200))
@settings(max_examples=200, deadline=None, derandomize=True)
def test_correlation_p_matches_student_t(r, n):
    # the same tail via the t statistic and the incomplete beta identity
    t = r * math.sqrt((n - 2) / (1 - r * r))
    x = (n - 2) / (n - 2 + t * t)
    assert kernels.correlation_p(np.array([r]), np.array([n]))[0] == pytest.approx(
        kernels.betainc((n - 2) / 2, 0.5, x), rel=1e-9, abs=1e-7)  # x rounds differently for |r| near 0


def test_correlation_p_closed_form_for_four_points():
    # with n = 4, I(1 - r^2; 1, 1/2) = 1 - |r|
    for r in (1e-8, 0.3, -0.75):
        assert kernels.correlation_p(np.array([r]), np.array([4]))[0] == pytest.approx(1 - abs(r), rel=1e-9)


def test_betainc_symmetry_and_known_value():
    assert kernels.betainc(2.0, 3.0, 0.4) == pytest.approx(1 - kernels.betainc(3.0, 2.0, 0.6))
    # I_x(1, 1) = x
    assert kernels.betainc(1.0, 1.0, 0.37) == pytest.approx(0.37)


def test_hypergeometric_tail():
    p = kernels.hypergeom_sf(np.array([3]), np.array([20]), np.array([5]), np.array([4]))[0]
    assert p == pytest.approx(155 / 4845)
    total = sum(math.comb(5, i) * math.comb(15, 4 - i) for i in range(0, 5)) / math.comb(20, 4)
    assert kernels.hypergeom_sf(np.array([0]), np.array([20]), np.array([5]), np.array([4]))[0] == pytest.approx(total)


def test_lgamma_and_trigamma():
    xs = np.array([0.1, 0.5, 1.0, 2.5, 10.0, 123.4, 1e5])
    assert np.allclose(kernels.lgamma_vec(xs), [math.lgamma(v) for v in xs], rtol=1e-12, atol=1e-9)
    assert kernels.trigamma(2.0) == pytest.approx(math.pi ** 2 / 6 - 1, rel=1e-7)


def test_dispersion_profile_recovers_simulated_dispersion():
    # made-up negative-binomial samples with known dispersion
    rng = np.random.default_rng(4)
    alpha, mean, n = 0.3, 40.0, 400
    y = rng.negative_binomial(1 / alpha, 1 / (1 + alpha * mean), size=(1, n)).astype(float)
    grid = np.linspace(math.log(1e-4), math.log(10), 300)
    ll = kernels.nb_dispersion_profile(y, np.full((1, n), y.mean()), np.zeros((1, n)), grid)
    assert math.exp(grid[ll.argmax()]) == pytest.approx(alpha, rel=0.2)
