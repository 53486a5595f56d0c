"""Fixed-interval Kalman smoothing of many series, with bounded groups.

Model: ``x_t = A x_(t-1) + w``, ``z_t = x_t + v`` with ``w ~ N(0, Q)`` and
``v ~ N(0, R)``, ``Q`` and ``R`` diagonal. The first state's prior has mean
``z_1`` and covariance ``R`` and the first step has no prediction. A missing
reading (NULL or NaN) is left out of its row's update, which uses the others;
a channel missing in the first row has its first later reading as prior mean,
and one without any reading is NULL in the result.

The recursion is sequential, but both the forward filter and the backward
(Rauch-Tung-Striebel) smoother can be written as associative compositions of
per-step elements (Sarkka and Garcia-Fernandez, "Temporal parallelization of
Bayesian smoothers", 2021). That lets a long series be cut into chunks of
bounded size:

1. each chunk composes its rows' filtering elements into one element;
2. per series, the chunk elements are composed in order, giving the
   filtered state entering every chunk (a small table: one row per chunk);
3. each chunk re-runs its filter from that state and composes its rows'
   smoothing elements into one element;
4. per series, those are composed from the end, giving the smoothed state
   just after every chunk;
5. each chunk runs its backward pass from that state.

Steps 1, 3 and 5 are ``applyInPandas`` over (series, chunk) groups, whose
size the caller bounds through the chunk column (for example a time window);
steps 2 and 4 see one row per chunk. The result equals the plain sequential
smoother over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import reliable_checkpoint


#: Covariances whose gains a task remembers.
REMEMBERED = 20_000


class Model:
    """Transition matrix and diagonal noise standard deviations."""

    def __init__(self, transition, obs_sd, trans_sd):
        self.A = np.asarray(transition, dtype=float)
        self.R = np.diag(np.asarray(obs_sd, dtype=float) ** 2)
        self.Q = np.diag(np.asarray(trans_sd, dtype=float) ** 2)
        self.d = self.A.shape[0]
        self.remembered = {}

    def once(self, compute, cov, seen=None):
        """``compute(self, cov, seen)``, remembered: covariances don't depend on the values read, so they
        are the same in every series and soon settle."""
        key = compute.__name__, cov.tobytes(), None if seen is None else seen.tobytes()
        if key not in self.remembered:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[key] = compute(self, cov, seen)
        return self.remembered[key]


# ---------------------------------------------------------------- numerics

def _corrected(m: Model, cov, seen):
    """Gain for the channels that were read, and the covariance after the update."""
    gain = cov[:, seen] @ np.linalg.inv((cov + m.R)[np.ix_(seen, seen)])
    return gain, cov - gain @ cov[seen]


def _advanced(m: Model, cov, seen):
    """The same, one prediction later."""
    return _corrected(m, m.A @ cov @ m.A.T + m.Q, seen)


def _first_state(z: np.ndarray, prior: np.ndarray, m: Model):
    """Filtered state of a series' first row: the prior, with covariance R, updated with z."""
    seen = ~np.isnan(z)
    gain, cov = m.once(_corrected, m.R, seen)
    return prior + gain @ (z - prior)[seen], cov


def _step(mean, cov, z, m: Model):
    """One predict-and-update step of the filter."""
    seen = ~np.isnan(z)
    gain, cov = m.once(_advanced, cov, seen)
    mean = m.A @ mean
    return mean + gain @ (z - mean)[seen], cov


def _element_parts(m: Model, cov, seen):
    """What the filtering elements of all rows with these channels have in common."""
    gain, left = _corrected(m, cov, seen)
    kept = np.eye(m.d)
    kept[:, seen] -= gain
    weight = m.A[seen].T @ np.linalg.inv((cov + m.R)[np.ix_(seen, seen)])
    return kept @ m.A, gain, left, weight, weight @ m.A[seen]


def _filter_element(z, m: Model, prior=None):
    """(A, b, C, eta, J) of one row, in the associative filtering form; a series' first row has a prior."""
    if prior is not None:
        mean, cov = _first_state(z, prior, m)
        return np.zeros((m.d, m.d)), mean, cov, np.zeros(m.d), np.zeros((m.d, m.d))
    seen = ~np.isnan(z)
    moved, gain, cov, weight, known = m.once(_element_parts, m.Q, seen)
    return moved, gain @ z[seen], cov, weight @ z[seen], known


def _combine_filter(e1, e2):
    """Compose filtering elements: e1 (earlier) then e2 (later)."""
    a1, b1, c1, n1, j1 = e1
    a2, b2, c2, n2, j2 = e2
    d = a1.shape[0]
    mi = np.linalg.inv(np.eye(d) + c1 @ j2)
    ni = np.linalg.inv(np.eye(d) + j2 @ c1)
    return (a2 @ mi @ a1, a2 @ mi @ (b1 + c1 @ n2) + b2, a2 @ mi @ c1 @ a2.T + c2,
            a1.T @ ni @ (n2 - j2 @ b1) + n1, a1.T @ ni @ j2 @ a1 + j1)


def _run_filter(zs, m: Model, entering, prior=None):
    """Filtered means and covariances of a chunk's rows; the first chunk of a series has a prior."""
    means, covs = [], []
    if prior is not None:
        mean, cov = _first_state(zs[0], prior, m)
    else:
        mean, cov = _step(entering[0], entering[1], zs[0], m)
    means.append(mean)
    covs.append(cov)
    for z in zs[1:]:
        mean, cov = _step(mean, cov, z, m)
        means.append(mean)
        covs.append(cov)
    return means, covs


def _smoother_gain(m: Model, cov, seen=None):
    return cov @ m.A.T @ np.linalg.inv(m.A @ cov @ m.A.T + m.Q)


# ---------------------------------------------------------------- Spark plumbing

def _flat(x) -> list[float]:
    return [float(v) for v in np.asarray(x).ravel()]


def kalman_smooth(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], model: Model,
                  chunk: Column, out_names: Sequence[str] | None = None) -> DataFrame:
    """Smoothed means of ``cols`` per series ``by``, in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a series (for
    example ``floor(unix_seconds(ts) / 21600)``); it bounds the rows any one
    task holds. Returns ``by``, ``order`` and one smoothed column per input
    column (named ``out_names`` or the input names).
    """
    by = list(by)
    cols = list(cols)
    out_names = list(out_names or cols)
    d = model.d
    base = df.select(*by, order, *[F.col(c).cast("double").alias(f"__z{i}") for i, c in enumerate(cols)],
                     chunk.cast("long").alias("__chunk"))
    zcols = [f"__z{i}" for i in range(d)]
    base = base.withColumns({z: F.nanvl(z, F.lit(None).cast("double")) for z in zcols})
    priors = [F.min_by(z, F.when(F.col(z).isNotNull(), F.col(order))).alias(f"__prior{z}") for z in zcols]
    starts = base.groupBy(*by).agg(F.min("__chunk").alias("__first_chunk"), F.max("__chunk").alias("__last_chunk"), *priors)
    base = reliable_checkpoint(base.join(starts, by))
    key_fields = [base.schema[c] for c in by]
    arr = T.ArrayType(T.DoubleType())

    def zs_of(pdf):
        return pdf[zcols].to_numpy(dtype=float, na_value=np.nan)

    def prior_of(pdf):
        """Prior mean in the first chunk of a series, None in others."""
        if int(pdf["__chunk"].iloc[0]) == int(pdf["__first_chunk"].iloc[0]):
            return np.nan_to_num(pdf[[f"__prior{z}" for z in zcols]].iloc[0].to_numpy(dtype=float, na_value=np.nan))

    # When every series fits in one chunk, step 5 alone is the sequential smoother.
    single_chunk = (base.agg(F.max(F.col("__last_chunk") - F.col("__first_chunk"))).first()[0] or 0) == 0

    # 1. one filtering element per chunk
    elem_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType())] +
                               [T.StructField(n, arr) for n in ("A", "b", "C", "eta", "J")])

    def chunk_element(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        zs = zs_of(pdf)
        e = _filter_element(zs[0], model, prior_of(pdf))
        for k in range(1, len(zs)):
            e = _combine_filter(e, _filter_element(zs[k], model))
        row = {c: pdf[c].iloc[0] for c in by}
        row["__chunk"] = int(pdf["__chunk"].iloc[0])
        for name, val in zip(("A", "b", "C", "eta", "J"), e):
            row[name] = _flat(val)
        return pd.DataFrame([row])

    elements = base.groupBy(*by, "__chunk").applyInPandas(chunk_element, elem_schema)

    # 2. filtered state entering each chunk (one row per chunk per series)
    enter_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()),
                                              T.StructField("m_in", arr), T.StructField("P_in", arr)])

    def entering(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk")
        out, acc = [], None
        for _, r in pdf.iterrows():
            row = {c: r[c] for c in by}
            row["__chunk"] = int(r["__chunk"])
            row["m_in"] = None if acc is None else _flat(acc[1])
            row["P_in"] = None if acc is None else _flat(acc[2])
            out.append(row)
            e = (np.array(r["A"]).reshape(d, d), np.array(r["b"]), np.array(r["C"]).reshape(d, d),
                 np.array(r["eta"]), np.array(r["J"]).reshape(d, d))
            acc = e if acc is None else _combine_filter(acc, e)
        return pd.DataFrame(out)

    if single_chunk:
        enter = None
        with_enter = base
    else:
        enter = reliable_checkpoint(elements.groupBy(*by).applyInPandas(entering, enter_schema))
        with_enter = base.join(enter, [*by, "__chunk"])

    def chunk_filter(pdf):
        pdf = pdf.sort_values(order, kind="stable")
        zs = zs_of(pdf)
        prior, ent = prior_of(pdf), None
        if prior is None:
            ent = (np.array(pdf["m_in"].iloc[0]), np.array(pdf["P_in"].iloc[0]).reshape(d, d))
        means, covs = _run_filter(zs, model, ent, prior)
        last = int(pdf["__chunk"].iloc[0]) == int(pdf["__last_chunk"].iloc[0])
        return pdf, means, covs, last

    # 3. one smoothing element per chunk: s_first = E s_next + g
    back_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()),
                                             T.StructField("E", arr), T.StructField("g", arr)])

    def chunk_smoother_element(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, means, covs, last = chunk_filter(pdf)
        n = len(means)
        if last:
            big_e, g = np.zeros((d, d)), means[-1]
            rng = range(n - 2, -1, -1)
        else:
            big_e, g = np.eye(d), np.zeros(d)
            rng = range(n - 1, -1, -1)
        for k in rng:
            gk = model.once(_smoother_gain, covs[k])
            # s_k = G s_(k+1)' ... composed: s_k = G (E s_next + g) + (m_k - G A m_k)
            g = gk @ g + (means[k] - gk @ model.A @ means[k])
            big_e = gk @ big_e
        row = {c: pdf[c].iloc[0] for c in by}
        row["__chunk"] = int(pdf["__chunk"].iloc[0])
        row["E"], row["g"] = _flat(big_e), _flat(g)
        return pd.DataFrame([row])

    back = with_enter.groupBy(*by, "__chunk").applyInPandas(chunk_smoother_element, back_schema)

    # 4. smoothed state of the first row after each chunk
    next_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()), T.StructField("s_next", arr)])

    def following(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk", ascending=False)
        out, s = [], None
        for _, r in pdf.iterrows():
            row = {c: r[c] for c in by}
            row["__chunk"] = int(r["__chunk"])
            row["s_next"] = None if s is None else _flat(s)
            out.append(row)
            big_e, g = np.array(r["E"]).reshape(d, d), np.array(r["g"])
            s = g if s is None else big_e @ s + g
        return pd.DataFrame(out)

    nxt = None if single_chunk else reliable_checkpoint(back.groupBy(*by).applyInPandas(following, next_schema))

    # 5. backward pass inside each chunk
    out_fields = key_fields + [base.schema[order]] + [T.StructField(n, T.DoubleType()) for n in out_names]

    def chunk_smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, means, covs, last = chunk_filter(pdf)
        n = len(means)
        s = [None] * n
        if last:
            s[-1] = means[-1]
            start = n - 2
            nxt_s = s[-1]
        else:
            nxt_s = np.array(pdf["s_next"].iloc[0])
            start = n - 1
        for k in range(start, -1, -1):
            gk = model.once(_smoother_gain, covs[k])
            s[k] = means[k] + gk @ (nxt_s - model.A @ means[k])
            nxt_s = s[k]
        res = pdf[by + [order]].copy()
        mat = np.vstack(s)
        for i, name in enumerate(out_names):
            res[name] = mat[:, i] if pd.notna(pdf[f"__prior__z{i}"].iloc[0]) else np.nan
        return res

    if single_chunk:
        # Every series is one chunk: its own sequential pass is the whole answer.
        return base.groupBy(*by, "__chunk").applyInPandas(chunk_smooth, T.StructType(out_fields))
    final = with_enter.join(nxt, [*by, "__chunk"])
    return final.groupBy(*by, "__chunk").applyInPandas(chunk_smooth, T.StructType(out_fields))


def sequential_smooth(zs: np.ndarray, model: Model) -> np.ndarray:
    """Plain forward filter and RTS smoother over one whole series (for checks)."""
    means, covs = _run_filter(zs, model, None, np.array([next((v for v in channel if not np.isnan(v)), 0.0) for channel in zs.T]))
    s = [None] * len(means)
    s[-1] = means[-1]
    for k in range(len(means) - 2, -1, -1):
        gk = model.once(_smoother_gain, covs[k])
        s[k] = means[k] + gk @ (s[k + 1] - model.A @ means[k])
    return np.vstack(s)
