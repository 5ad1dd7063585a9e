"""A plain NumPy Lloyd fit, the brute-force check for the Spark fits.

Distances are summed in dimension order, the lowest index wins a tie, an
empty cluster keeps its centroid, and the fit stops once the mean cost
changes by at most ε or at the iteration cap.
"""

import math

import numpy as np

EPS = 10.0


def sq_dists(x, centres):
    out = np.zeros((x.shape[0], len(centres)))
    for j, c in enumerate(centres):
        acc = np.zeros(x.shape[0])
        for i in range(x.shape[1]):
            acc += (x[:, i] - c[i]) * (x[:, i] - c[i])
        out[:, j] = acc
    return out


def lloyd(x, init, max_iter=100, start=0, start_cost=None, eps=EPS):
    centres = [list(map(float, c)) for c in init]
    t, prev, history = start, start_cost, []
    while True:
        t += 1
        d = sq_dists(x, centres)
        labels = d.argmin(axis=1)
        cost = math.fsum(d[np.arange(len(x)), labels]) / len(x)
        delta = None if prev is None else abs(cost - prev)
        history.append((t, cost, delta))
        updated = [x[labels == j].mean(axis=0).tolist() if (labels == j).any() else c for j, c in enumerate(centres)]
        if (delta is not None and delta <= eps) or t >= max_iter:
            return {"labels": labels, "previous": centres, "centroids": updated, "history": history}
        prev, centres = cost, updated
