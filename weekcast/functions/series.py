"""Series arithmetic on columns: smoothing, weighted means, medians, running sums.

The smoother is the fixed-parameter local-level Kalman model (transition and
observation 1, process variance ``q``, observation variance ``r``, initial
mean ``y[0]`` and initial variance ``p0``), followed by the Rauch-Tung-Striebel
backward pass; only the smoothed means are kept::

    forward   t = 0:  m[0] = y[0],                 P[0] = p0 * r / (p0 + r)
              t > 0:  V = P[t-1] + q,  K = V / (V + r)
                      m[t] = m[t-1] + K (y[t] - m[t-1]),  P[t] = (1 - K) V
    backward  s[n-1] = m[n-1]
              s[t] = m[t] + P[t] / (P[t] + q) * (s[t+1] - m[t])

The gains do not depend on the data, so for a fixed length ``n`` the whole
smoother is one constant linear map ``s = S y``.  :func:`smooth_columns`
applies that map as plain column arithmetic (whole-stage codegen, no Python
at run time); :func:`smooth_array` folds the recursion over an array column
for series whose length is only known at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast.functions import sqltext as sql


def _recursion(y: np.ndarray, q: float, r: float, p0: float) -> np.ndarray:
    n = len(y)
    m = np.empty(n)
    p = np.empty(n)
    m[0] = y[0]
    p[0] = p0 * r / (p0 + r)
    for t in range(1, n):
        v = p[t - 1] + q
        k = v / (v + r)
        m[t] = m[t - 1] + k * (y[t] - m[t - 1])
        p[t] = (1.0 - k) * v
    s = np.empty(n)
    s[n - 1] = m[n - 1]
    for t in range(n - 2, -1, -1):
        s[t] = m[t] + p[t] / (p[t] + q) * (s[t + 1] - m[t])
    return s


def smoothing_matrix(n: int, q: float = 1.0, r: float = 1.0, p0: float = 1.0) -> np.ndarray:
    """The n x n matrix ``S`` with ``smooth(y) = S @ y`` (column j smooths the unit vector e_j)."""
    eye = np.eye(n)
    return np.column_stack([_recursion(eye[:, j], q, r, p0) for j in range(n)])


def smooth_columns(values: Sequence[str], q: float = 1.0, r: float = 1.0, p0: float = 1.0) -> list[Column]:
    """Smoothed series, newest first, of the columns named ``values`` (one per step), as doubles.

    Each output is one linear combination, written as SQL text and parsed
    once.  A NULL step makes every smoothed value NULL.
    """
    s = smoothing_matrix(len(values), q, r, p0)
    ys = [f"CAST({sql.name(v)} AS DOUBLE)" for v in values]
    return [F.expr(" + ".join(f"{sql.double(s[t, j])} * {y}" for j, y in enumerate(ys)))
            for t in range(len(values))]


def smooth_array(values: Column, q: float = 1.0, r: float = 1.0, p0: float = 1.0) -> Column:
    """Smooth an ``array<double>`` column of any length with the exact recursion.

    Two folds (``aggregate``): forward over ``y`` collecting filtered means and
    variances, backward over their reversal.  NULL array gives NULL.
    """
    y = values.cast("array<double>")
    empty = F.array().cast("array<double>")
    start = F.struct(empty.alias("m"), empty.alias("p"))

    def forward(acc: Column, x: Column) -> Column:
        first = F.size(acc["m"]) == 0
        v = F.element_at(acc["p"], -1) + F.lit(q)
        k = v / (v + F.lit(r))
        prev = F.element_at(acc["m"], -1)
        m_next = F.when(first, x).otherwise(prev + k * (x - prev))
        p_next = F.when(first, F.lit(p0 * r / (p0 + r))).otherwise((F.lit(1.0) - k) * v)
        return F.struct(F.concat(acc["m"], F.array(m_next)).alias("m"),
                        F.concat(acc["p"], F.array(p_next)).alias("p"))

    filtered = F.aggregate(y, start, forward)
    pairs = F.reverse(F.arrays_zip(filtered["m"].alias("m"), filtered["p"].alias("p")))

    def backward(acc: Column, e: Column) -> Column:
        first = F.size(acc) == 0
        nxt = F.element_at(acc, -1)
        s_t = F.when(first, e["m"]).otherwise(e["m"] + e["p"] / (e["p"] + F.lit(q)) * (nxt - e["m"]))
        return F.concat(acc, F.array(s_t))

    smoothed = F.reverse(F.aggregate(pairs, empty, backward))
    return F.when(y.isNull(), F.lit(None).cast("array<double>")).otherwise(smoothed)


def weighted_mean(values: Sequence[str], weights: Sequence[float], divisor: float) -> Column:
    """``(w0 x0 + w1 x1 + ...) / divisor`` over columns named ``values``, added left to right.

    Zero weights are skipped.
    """
    terms = [f"{sql.double(w)} * CAST({sql.name(v)} AS DOUBLE)" for v, w in zip(values, weights) if w != 0]
    if not terms:
        return F.lit(0.0)
    return F.expr(f"({' + '.join(terms)}) / {sql.double(divisor)}")


def plain_mean(values: Sequence[str]) -> Column:
    """Arithmetic mean of the columns named ``values``; NULL if any value is NULL."""
    total = " + ".join(f"CAST({sql.name(v)} AS DOUBLE)" for v in values)
    return F.expr(f"({total}) / {sql.double(len(values))}")


def exact_median(values: Sequence[str]) -> Column:
    """Exact median of the columns named ``values``; NULL if any value is NULL.

    Sorted with ``array_sort``; an even count averages the two middle values.
    """
    n = len(values)
    arr = f"array_sort(array({', '.join(f'CAST({sql.name(v)} AS DOUBLE)' for v in values)}))"
    mid = f"{arr}[{n // 2}]" if n % 2 else f"({arr}[{n // 2 - 1}] + {arr}[{n // 2}]) / 2.0D"
    any_null = " OR ".join(f"{sql.name(v)} IS NULL" for v in values)
    return F.expr(f"CASE WHEN {any_null} THEN CAST(NULL AS DOUBLE) ELSE {mid} END")


def running_sums(values: Sequence[str]) -> list[Column]:
    """Prefix sums of the columns named ``values``, added in order; a NULL term makes the sum NULL."""
    names = [sql.name(v) for v in values]
    return [F.expr(" + ".join(names[: i + 1])) for i in range(len(names))]
