"""Eigenvalues and eigenvectors of symmetric integer matrices from the exact characteristic polynomial.

The polynomial is computed modulo primes, each by reduction to Hessenberg form,
and put together by Chinese remaindering. All roots of a symmetric matrix are
real, so the sign changes of the polynomial shifted by x count the roots above x
exactly, repeated ones too; halving the range finds each root as closely as
wanted. Eigenvectors follow from inverse iteration on the null space at a root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np

#: Binary digits of a root after the point.
ROOT_BITS = 64
#: Decimal digits that inverse iteration calculates with.
DIGITS = 80
TURNS = 3


def is_prime(n: int) -> bool:
    """Miller-Rabin with the bases that are certain below 3,215,031,751."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x in (1, n - 1):
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(size: int, trace: int) -> list[int]:
    """Primes whose product exceeds twice any coefficient of a positive semidefinite matrix of this size and trace."""
    bound, product, found = 2 * (1 + trace // max(size, 1) + 1) ** size, 1, []
    candidate = 2**31 - 1
    while product <= bound:
        if is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime; 0 for 0."""
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], dtype=np.int64)


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo each prime, lowest power first."""
    size, p = len(matrix), np.array(primes, dtype=np.int64)
    h = np.array([[[entry % prime for entry in row] for row in matrix] for prime in primes],
                 dtype=np.int64).reshape(len(p), size, size)
    every, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(size - 2):
        at = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[every, at], h[:, k + 1] = h[:, k + 1].copy(), h[every, at]
        h[every, :, at], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, at]
        by = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], p)[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - by[:, :, None] * h[:, k + 1, None, :] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * by[:, None, :] % p2).sum(axis=2)) % p1
    found = np.zeros((size + 1, len(p), size + 1), dtype=np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] -= h[:, k, k, None] * found[k] % p1
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            found[k + 1] -= (h[:, i, k] * below % p)[:, None] * found[i] % p1
        found[k + 1] %= p1
    return found[size]


def combine(residues: Iterator[tuple[int, list[int]]]) -> list[int]:
    """The integers, positive or negative, with these remainders: pairs of a prime and a list."""
    residues = list(residues)
    product = math.prod(prime for prime, _ in residues)
    totals = [0] * len(residues[0][1])
    for prime, values in residues:
        rest = product // prime
        weight = rest * pow(rest, -1, prime)
        totals = [total + weight * value for total, value in zip(totals, values)]
    return [(total + product // 2) % product - product // 2 for total in totals]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with only real roots are larger than x."""
    shifted = list(polynomial)
    for low in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, low - 1, -1):
            shifted[i] += x * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The largest positive roots, falling, as multiples of 2**-ROOT_BITS, rounded up."""
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]
    top = 1 + max((-scaled[-2] if degree else 0), 0)  # all roots of a positive semidefinite matrix add up to this
    counts = {0: roots_above(scaled, 0), top: 0}
    roots = []
    for k in range(1, min(most, counts[0]) + 1):
        low, high = max(x for x, n in counts.items() if n >= k), min(x for x, n in counts.items() if n < k)
        while high - low > 1:
            middle = (low + high) // 2
            counts[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counts[middle] >= k else (low, middle)
        roots.append(high)
    return roots


def eigenvectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root in turn, as rows; those of equal roots are orthogonal."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(entry) for entry in row] for row in matrix], dtype=object).reshape(size, size)
        for root in roots:
            left = exact.copy()
            left[np.arange(size), np.arange(size)] -= Decimal(root) / 2**ROOT_BITS
            order = np.arange(size)
            for k in range(size):  # lower and upper factors in place, rows swapped for the largest pivot
                at = k + int(np.argmax(np.abs(left[k:, k])))
                left[[k, at]], order[[k, at]] = left[[at, k]], order[[at, k]]
                left[k, k] = left[k, k] or Decimal(10) ** (-DIGITS // 2)
                left[k + 1:, k] /= left[k, k]
                left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])
            vector = np.array([Decimal(1) + Decimal(i * i % 7) / 10 for i in range(size)], dtype=object)
            for _ in range(TURNS):
                vector = vector[order]
                for k in range(size):
                    vector[k + 1:] -= left[k + 1:, k] * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] /= left[k, k]
                    vector[:k] -= left[:k, k] * vector[k]
                vector = vector / np.abs(vector).max()
                for other in found:
                    vector = vector - other * (vector * other).sum()
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
    return np.array(found, dtype=np.float64).reshape(len(found), size)
