"""Tail probabilities of the t, F, chi-square, normal and studentized range
distributions.

Hypothesis tests reduce their input rows to a few sufficient statistics per
test inside Spark; only those one-row-per-test results pass through these
functions, as vectorised Arrow (pandas) UDFs. Every tail is the integral of the
density beyond the statistic over the integral of the whole density, both by
Gauss-Legendre panels. F and chi-square variables are taken by their logarithm,
where their densities have one peak and fall off fast on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)
#: Panels for each side of a density, and how far (as a logarithm) a density falls before it is left out.
_PANELS, _DEPTH = 60, 50.0


def _integral(log_density: Callable[[np.ndarray], np.ndarray], low: float, high: float) -> float:
    edges = np.linspace(low, high, _PANELS + 1)
    half = (edges[1:] - edges[:-1]) / 2
    points = (edges[1:] + edges[:-1])[:, None] / 2 + half[:, None] * _NODES
    return float((np.exp(log_density(points)) * _WEIGHTS * half[:, None]).sum())


def _foot(log_density: Callable[[np.ndarray], np.ndarray], start: float, step: float) -> float:
    """Where the density, falling from ``start`` in the direction of ``step``, is no longer worth adding."""
    least = log_density(start) - _DEPTH
    while log_density(start + step) > least:
        step *= 1.3
    return start + step


def _share(log_density: Callable[[np.ndarray], np.ndarray], peak: float, width: float, cut: float,
           above: bool = True) -> float:
    """Share of a one-peaked density that lies above ``cut``, or below; ``log_density`` is 0 at the peak."""
    whole = (_integral(log_density, _foot(log_density, peak, -width), peak)
             + _integral(log_density, peak, _foot(log_density, peak, width)))
    if cut >= peak:
        tail = _integral(log_density, cut, _foot(log_density, cut, width / 10)) / whole
    else:
        tail = _integral(log_density, _foot(log_density, cut, -width / 10), cut) / whole
    return tail if above == (cut >= peak) else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t."""
    if t is None or df is None or not np.isfinite(t) or df <= 0:
        return float("nan")
    return f_upper(t * t, 1.0, df)


def f_upper(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or not np.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    # The reciprocal has the same distribution with d1 and d2 exchanged; the smaller first keeps more digits.
    a, b = sorted((d1 / 2.0, d2 / 2.0))
    cut = math.log(f) if d1 <= d2 else -math.log(f)

    def log_density(y):  # of the logarithm of f
        return a * y - (a + b) * np.log1p(a / (a + b) * np.expm1(y))

    return _share(log_density, 0.0, math.sqrt(1 / a + 1 / b), cut, above=d1 <= d2)


def chi2_upper(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or not np.isfinite(x) or dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0

    def log_density(y):  # of the logarithm of x / dof
        return dof / 2.0 * (y - np.expm1(y))

    return _share(log_density, 0.0, math.sqrt(2.0 / dof), math.log(x / dof))


def normal_two_sided(z: float) -> float:
    """Two-sided p-value of a standard normal z, capped at 1."""
    if z is None or not np.isfinite(z):
        return float("nan")
    return min(1.0, math.erfc(abs(z) / math.sqrt(2.0)))


# ---------------------------------------------------------------- studentized range

_GL_Z, _GL_ZW = np.polynomial.legendre.leggauss(200)
_GL_S, _GL_SW = np.polynomial.legendre.leggauss(240)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc)(-x / math.sqrt(2.0))


def _range_cdf_inf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals < w), for an array of w."""
    w = np.atleast_1d(np.asarray(w, dtype=float))
    lo, hi = -9.0, 9.0
    z = 0.5 * (hi - lo) * _GL_Z + 0.5 * (hi + lo)
    zw = 0.5 * (hi - lo) * _GL_ZW
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cz = _norm_cdf(z)
    czw = _norm_cdf(z[None, :] - w[:, None])
    inner = np.clip(cz[None, :] - czw, 0.0, 1.0) ** (k - 1)
    return np.clip(k * (inner * (phi * zw)[None, :]).sum(axis=1), 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """CDF of the studentized range with k groups and df degrees of freedom."""
    if q <= 0:
        return 0.0
    # s = sqrt(chi2_df / df) has a density proportional to s^(df-1) exp(-df s^2 / 2).
    mode = math.sqrt(max(df - 1.0, 0.0) / df)
    spread = 1.0 / math.sqrt(2.0 * df)
    lo = max(0.0, mode - 14.0 * spread)
    hi = mode + 14.0 * spread + (6.0 if df < 4 else 0.0)
    s = 0.5 * (hi - lo) * _GL_S + 0.5 * (hi + lo)
    if mode > 0:
        off = s / mode - 1.0
        log_dens = (df - 1.0) * (np.log1p(off) - off - off * off / 2.0)
    else:
        log_dens = -df * s * s / 2.0
    dens = np.exp(log_dens) * _GL_SW
    return float(np.clip((dens * _range_cdf_inf(q * s, k)).sum() / dens.sum(), 0.0, 1.0))


def studentized_range_sf(q: float, k: int, df: float) -> float:
    if q is None or not np.isfinite(q) or k < 2 or df <= 0:
        return float("nan")
    return max(0.0, 1.0 - studentized_range_cdf(q, k, df))


#: Pieces up to each whole number, and points of each, where the tail is computed to be interpolated.
_PIECES, _POINTS = 2, 14
_AT = np.cos(np.pi * (np.arange(_POINTS) + 0.5) / _POINTS)


@lru_cache(maxsize=4096)
def _range_piece(number: int, k: int, df: float) -> np.ndarray:
    """Chebyshev coefficients of the tail on one piece."""
    tails = [studentized_range_sf((number + (1 + x) / 2) / _PIECES, k, df) for x in _AT]
    return np.polynomial.chebyshev.chebfit(_AT, tails, _POINTS - 1)


def studentized_range_tails(q: np.ndarray, k: int, df: float) -> np.ndarray:
    """Upper tails of many statistics with the same k and df.

    Each piece of the range that holds many statistics is interpolated by one polynomial
    through the tails at its Chebyshev points, so the integrals don't grow with ``q``.
    """
    out = np.full(len(q), np.nan)
    piece = np.floor(np.where(np.isfinite(q), q, -1.0) * _PIECES)
    for number, count in zip(*np.unique(piece[piece >= 0], return_counts=True)):
        if studentized_range_sf(number / _PIECES, k, df) == 0.0:  # so are all tails beyond
            out[piece >= number] = 0.0
            break
        at = np.flatnonzero(piece == number)
        if count <= _POINTS:
            out[at] = [studentized_range_sf(x, k, df) for x in q[at]]
        else:
            fitted = np.polynomial.chebyshev.chebval(2 * (q[at] * _PIECES - number) - 1, _range_piece(int(number), k, df))
            out[at] = np.clip(fitted, 0.0, 1.0)
    return out


def studentized_range_ppf(p: float, k: int, df: float) -> float:
    """Quantile of the studentized range by bisection."""
    if k < 2 or df <= 0:
        return float("nan")
    lo, hi = 0.0, 1.0
    while studentized_range_cdf(hi, k, df) < p and hi < 1e4:
        hi *= 2.0
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


# ---------------------------------------------------------------- column functions

def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for vals in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out.append(None)
            continue
        r = fn(*vals)
        out.append(None if r is None or (isinstance(r, float) and math.isnan(r)) else r)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(t_two_sided, t, df)


@F.pandas_udf(DoubleType())
def _f_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(f_upper, f, d1, d2)


@F.pandas_udf(DoubleType())
def _chi2_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(chi2_upper, x, dof)


@F.pandas_udf(DoubleType())
def _norm_p(z: pd.Series) -> pd.Series:
    return _apply(normal_two_sided, z)


@F.pandas_udf(DoubleType())
def _range_p(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    out = pd.Series(np.nan, index=q.index)
    for (groups, dof), part in pd.DataFrame({"q": q, "k": k, "df": df}).dropna().groupby(["k", "df"]):
        out[part.index] = studentized_range_tails(part["q"].to_numpy(), int(groups), dof)
    return out.astype(object).where(out.notna(), None)


@F.pandas_udf(DoubleType())
def _range_q(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: studentized_range_ppf(a, int(b), c), p, k, df)


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t with ``df`` degrees of freedom."""
    return _t_p(t.cast("double"), df.cast("double"))


def f_p_value(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p of F(d1, d2)."""
    return _f_p(f.cast("double"), d1.cast("double"), d2.cast("double"))


def chi2_p_value(x: Column, dof: Column) -> Column:
    """Upper-tail p of chi-square with ``dof`` degrees of freedom."""
    return _chi2_p(x.cast("double"), dof.cast("double"))


def normal_p_value(z: Column) -> Column:
    """Two-sided p of a standard normal statistic (capped at 1)."""
    return _norm_p(z.cast("double"))


def range_p_value(q: Column, k: Column, df: Column) -> Column:
    """Upper-tail p of the studentized range."""
    return _range_p(q.cast("double"), k.cast("double"), df.cast("double"))


def range_quantile(p: Column, k: Column, df: Column) -> Column:
    """Quantile of the studentized range."""
    return _range_q(p.cast("double"), k.cast("double"), df.cast("double"))
