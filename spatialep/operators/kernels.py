"""Small numeric kernels used inside Arrow-batched pandas UDFs.

Spark has no ``erfc``, log-gamma, incomplete beta or exact rank-sum
distribution. These helpers work on one Arrow batch at a time on the
executors; all grouping, joining and counting stays in Spark.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

_erfc = np.frompyfunc(math.erfc, 1, 1)
_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def erfc(x: np.ndarray) -> np.ndarray:
    """Complementary error function, elementwise (NaN stays NaN)."""
    out = np.full(np.shape(x), np.nan)
    ok = ~np.isnan(x)
    out[ok] = np.asarray(_erfc(x[ok]), dtype=float)
    return out


def lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma, elementwise, via the standard library."""
    return np.asarray(_lgamma(np.asarray(x, dtype=float)), dtype=float)


@lru_cache(maxsize=4096)
def rank_sum_cdf(n1: int, n2: int) -> np.ndarray:
    """Exact null CDF of the Mann-Whitney U for samples of sizes n1 and n2 (no ties).

    The number of arrangements with U = u is the coefficient of q^u in the
    Gaussian binomial coefficient [n1 + n2 choose n1]_q, built by multiplying
    (1 - q^(n2+i)) and dividing by (1 - q^i) for i = 1..n1 with exact integers.
    """
    small, large = (n1, n2) if n1 <= n2 else (n2, n1)
    size = small * large + 1
    coef = [0] * size
    coef[0] = 1
    for i in range(1, small + 1):
        step = large + i
        for k in range(size - 1, step - 1, -1):
            coef[k] -= coef[k - step]
        for k in range(i, size):
            coef[k] += coef[k - i]
    total = sum(coef)
    running, cdf = 0, []
    for c in coef:
        running += c
        cdf.append(running / total)
    return np.array(cdf)


def mann_whitney_p(u: np.ndarray, n1: np.ndarray, n2: np.ndarray,
                   tie_term: np.ndarray) -> np.ndarray:
    """Two-sided p-value of U given sample sizes and the tie term sum(t^3 - t).

    Exact when min(n1, n2) <= 8 and there are no ties; otherwise the normal
    approximation with tie correction and continuity correction.
    """
    u = np.asarray(u, dtype=float)
    n1 = np.asarray(n1, dtype=float)
    n2 = np.asarray(n2, dtype=float)
    tie_term = np.asarray(tie_term, dtype=float)
    p = np.full(u.shape, np.nan)
    valid = ~(np.isnan(u) | np.isnan(n1) | np.isnan(n2)) & (n1 > 0) & (n2 > 0)
    exact = valid & (np.minimum(n1, n2) <= 8) & (tie_term == 0)
    for i in np.flatnonzero(exact):
        a, b = int(n1[i]), int(n2[i])
        u_low = min(u[i], a * b - u[i])
        cdf = rank_sum_cdf(a, b)
        p[i] = min(1.0, 2.0 * cdf[int(math.floor(u_low + 1e-9))])
    approx = valid & ~exact
    if approx.any():
        a, b, uu, tt = n1[approx], n2[approx], u[approx], tie_term[approx]
        n = a + b
        with np.errstate(divide="ignore", invalid="ignore"):
            var = a * b / 12.0 * ((n + 1) - tt / (n * (n - 1)))
            sigma = np.sqrt(var)
            z = (np.maximum(uu, a * b - uu) - a * b / 2.0 - 0.5) / sigma
        z = np.where(sigma > 0, z, -np.inf)
        p[approx] = np.minimum(1.0, erfc(z / math.sqrt(2.0)))
    return p


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def correlation_p(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a correlation r from n pairs: I(1 - r^2; (n-2)/2, 1/2)."""
    r = np.asarray(r, dtype=float)
    n = np.asarray(n, dtype=float)
    out = np.full(r.shape, np.nan)
    for i in range(len(r)):
        if np.isnan(r[i]) or np.isnan(n[i]) or n[i] < 3:
            continue
        x = max(0.0, min(1.0, 1.0 - r[i] * r[i]))
        out[i] = betainc((n[i] - 2.0) / 2.0, 0.5, x)
    return out


def hypergeom_sf(k: np.ndarray, big_n: np.ndarray, big_k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """P(X >= k) for X ~ Hypergeometric(population N, successes K, draws n)."""
    out = np.full(np.shape(k), np.nan)
    for i in range(len(k)):
        kk, nn_, kk_big, n_draw = int(k[i]), int(big_n[i]), int(big_k[i]), int(n[i])
        hi = min(kk_big, n_draw)
        if kk > hi:
            out[i] = 0.0
            continue
        lo = max(kk, 0, n_draw - (nn_ - kk_big))
        js = np.arange(lo, hi + 1, dtype=float)
        log_terms = (_lchoose(kk_big, js) + _lchoose(nn_ - kk_big, n_draw - js)
                     - _lchoose(nn_, np.array([float(n_draw)]))[0])
        m = log_terms.max()
        out[i] = min(1.0, float(math.exp(m) * np.exp(log_terms - m).sum()))
    return out


def _lchoose(n, k) -> np.ndarray:
    k = np.asarray(k, dtype=float)
    return lgamma(n + 1.0) - lgamma(k + 1.0) - lgamma(n - k + 1.0)


# Lanczos approximation of log-gamma (g = 7, nine coefficients), vectorised over numpy arrays.
_LANCZOS_G = 7.0
_LANCZOS_COEF = np.array([
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7])


def lgamma_vec(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for positive x, elementwise (reflection below 0.5)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    acc = np.full(z.shape, _LANCZOS_COEF[0])
    for i in range(1, len(_LANCZOS_COEF)):
        acc = acc + _LANCZOS_COEF[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(acc)
    with np.errstate(divide="ignore"):
        refl = math.log(math.pi) - np.log(np.abs(np.sin(math.pi * x))) - big
    return np.where(small, refl, big)


def trigamma(x: float) -> float:
    """psi'(x) by recurrence up to x >= 6 and the asymptotic series."""
    acc = 0.0
    while x < 6.0:
        acc += 1.0 / (x * x)
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return acc + inv + inv2 / 2 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 / 42))


def nb_dispersion_profile(y: np.ndarray, mu: np.ndarray, group: np.ndarray,
                          log_alpha: np.ndarray) -> np.ndarray:
    """Cox-Reid adjusted negative-binomial log-likelihood of each gene over a grid of log dispersions.

    ``y``, ``mu`` and ``group`` are (genes x samples) arrays (NaN-padded); the
    design is one factor with two levels, so the Cox-Reid term is
    -1/2 * sum over levels of log(sum of mu / (1 + alpha * mu)). Terms
    constant in alpha are dropped. Returns a (genes x grid) array.
    """
    valid = ~np.isnan(y)
    yv = np.where(valid, y, 0.0)[:, :, None]
    mv = np.maximum(np.where(valid, mu, 1.0), 1e-8)[:, :, None]
    alpha = np.exp(log_alpha)[None, None, :]
    r = 1.0 / alpha
    ll = lgamma_vec(yv + r) - lgamma_vec(r + 0.0 * yv)
    ll = ll + r * np.log(r / (r + mv)) + yv * np.log(mv / (r + mv))
    ll = np.where(valid[:, :, None], ll, 0.0).sum(axis=1)
    w = np.where(valid[:, :, None], mv / (1.0 + alpha * mv), 0.0)
    cr = np.zeros_like(ll)
    for level in (0.0, 1.0):
        in_level = (group == level)[:, :, None]
        total = np.where(in_level, w, 0.0).sum(axis=1)
        with np.errstate(divide="ignore"):
            cr = cr + np.where(total > 0, np.log(np.where(total > 0, total, 1.0)), 0.0)
    return ll - 0.5 * cr


def nb_regression(y: np.ndarray, size: np.ndarray, design: np.ndarray, dispersion: np.ndarray,
                  least_mean: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a negative-binomial regression with log link, for many genes at once, and their covariances.

    ``y`` and ``size`` (counts and size factors) are (genes x samples) arrays,
    ``design`` is (genes x samples x terms), ``dispersion`` has one value per gene. The
    likelihood is maximised by iteratively reweighted least squares; genes that
    have converged are no longer updated. Missing counts (NaN) have no weight.
    Expected counts are held at ``least_mean`` or more, so a condition without any
    read has a finite coefficient.
    """
    known = ~np.isnan(y)
    counts, offset = np.where(known, y, 0.0), np.log(np.where(known, size, 1.0))
    alpha, terms = dispersion[:, None], design.shape[2]

    def normal(rows: np.ndarray, mu: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(known[rows], mu / (1 + alpha[rows] * mu), 0.0)
        weighted = design[rows] * weight[:, :, None]
        # a term that no sample of a gene tells apart keeps the coefficient 0
        return weighted, np.einsum("gsi,gsj->gij", weighted, design[rows]) + 1e-9 * np.eye(terms)

    mu = np.maximum(counts, least_mean)
    beta, moving = np.zeros((len(y), terms)), np.arange(len(y))
    for _ in range(200):
        if not len(moving):
            break
        part = mu[moving]
        weighted, matrix = normal(moving, part)
        response = np.log(part) - offset[moving] + (counts[moving] - part) / part
        new = np.linalg.solve(matrix, np.einsum("gsi,gs->gi", weighted, response)[:, :, None])[:, :, 0]
        eta = np.einsum("gsi,gi->gs", design[moving], new) + offset[moving]
        mu[moving] = np.maximum(np.exp(np.minimum(eta, 60.0)), least_mean)
        still = np.abs(new - beta[moving]).max(axis=1) > 1e-10
        beta[moving] = new
        moving = moving[still]
    return beta, np.linalg.inv(normal(np.arange(len(y)), mu)[1])


def chi_square_sf(x: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-square distribution for whole degrees of freedom, elementwise.

    Starts from the closed forms for one and two degrees and adds two at a time.
    """
    half, freedom = np.asarray(x, dtype=float) / 2.0, np.asarray(freedom)
    odd = freedom % 2 == 1
    tail = np.where(odd, erfc(np.sqrt(half)), np.exp(-half))
    shape = np.where(odd, 0.5, 1.0)
    for _ in range(int(freedom.max(initial=1) - 1) // 2):
        with np.errstate(divide="ignore"):
            step = np.exp(shape * np.log(half) - half - lgamma(shape + 1.0))
        tail = np.where(2 * shape < freedom, tail + step, tail)
        shape = shape + 1.0
    return tail


def kruskal_wallis(values: np.ndarray, group: np.ndarray, test: np.ndarray, tests: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kruskal-Wallis statistic of many tests at once, with its p-value and the group of the smallest mean.

    ``test`` and ``group`` number the test and the group of each value. The statistic is
    corrected for ties; it is 0 where all values are equal.
    """
    order = np.lexsort((values, test))
    values, group, test = values[order], group[order], test[order]
    fresh = np.flatnonzero(np.append(True, (np.diff(values) != 0) | (np.diff(test) != 0)))
    run = np.diff(np.append(fresh, len(values)))
    n = np.bincount(test, minlength=tests)
    before = np.cumsum(n) - n
    rank = np.repeat(fresh + (run + 1) / 2.0, run) - before[test]
    groups = int(group.max(initial=0)) + 1
    cell = test * groups + group
    size = np.bincount(cell, minlength=tests * groups).reshape(tests, groups)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_rank = np.bincount(cell, rank, tests * groups).reshape(tests, groups) / size
        mean = np.bincount(cell, values, tests * groups).reshape(tests, groups) / size
        spread = np.where(size > 0, size * (mean_rank - (n[:, None] + 1) / 2.0) ** 2, 0.0).sum(axis=1)
        ties = np.bincount(test[fresh], run.astype(float) ** 3 - run, tests)
        h = 12.0 * spread / (n * (n + 1.0)) / (1.0 - ties / (n.astype(float) ** 3 - n))
    h = np.where(np.isfinite(h) & (ties < n.astype(float) ** 3 - n), h, 0.0)
    p = chi_square_sf(h, np.maximum((size > 0).sum(axis=1) - 1, 1))
    return h, np.where(h > 0, p, 1.0), np.where(size > 0, mean, np.inf).argmin(axis=1)
