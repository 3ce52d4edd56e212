"""Singular values and right singular vectors of a small square matrix by its bidiagonal form.

Householder reflections bring the matrix to an upper bidiagonal one.  The
differential quotient-difference algorithm with shifts (dqds) finds the squares
of its singular values; it never subtracts in a way that loses small ones.  A
twisted factorisation at each value then gives the vector: the one that is
closest to solving the equations exactly.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the orthogonal matrix whose columns take the place of the unit vectors."""
    a = matrix.astype(float).copy()
    n = len(a)
    right = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; nothing if the shift was above the least value."""
    d = q[0] - shift
    new_q, new_e = [], []
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if new_q[k] else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling."""
    found: list[float] = []
    blocks = [(list(diagonal**2), list(upper**2), 0.0)]
    while blocks:
        q, e, taken = blocks.pop()
        while len(q) > 1:
            if e[-1] <= EPS * EPS * (taken + q[-1]):
                found.append(taken + q.pop())
                e.pop()
                continue
            split = next((k for k in range(len(e)) if e[k] <= EPS * EPS * (taken + min(q[k], q[k + 1]))), None)
            if split is not None:
                blocks.append((q[: split + 1], e[:split], taken))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            # The last row suggests a shift; when it proves too large, smaller ones follow.
            guess = max(0.0, np.sqrt(q[-1]) - np.sqrt(e[-1]) / 2) ** 2
            for shift in (guess, guess * 0.75, guess * 0.25, 0.0):
                if (after := _step(q, e, shift)) is not None:
                    (q, e), taken = after, taken + shift
                    break
        found += [taken + v for v in q]
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit vector of an unreduced bidiagonal matrix for one squared singular value."""
    n = len(diagonal)
    d, low = diagonal**2, upper / diagonal[:-1]
    tiny = EPS * EPS * (value + d.max())
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        down[k] = d[k] * low[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / safe(d[k] * low[k] ** 2 + p[k + 1])
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    twist = int(np.abs(s + p + value).argmin())
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest squared singular values that are not zero, and their vectors as columns."""
    diagonal, upper, right = bidiagonalised(matrix)
    norm = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not norm:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal = np.where(np.abs(diagonal) < EPS * norm, EPS * norm, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= EPS * norm) + 1), len(diagonal)]
    pairs = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        for value in squared_singular_values(diagonal[a:b], upper[a : b - 1]):
            pairs.append((value, a, b))
    pairs = [p for p in sorted(pairs, reverse=True)[:most] if p[0] > (len(matrix) * EPS * norm) ** 2]
    vectors = np.zeros((len(matrix), len(pairs)))
    for k, (value, a, b) in enumerate(pairs):
        vectors[a:b, k] = _twisted(diagonal[a:b], upper[a : b - 1], value) if b - a > 1 else 1
    return np.array([p[0] for p in pairs]), right @ vectors
