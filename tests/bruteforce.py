"""Plain-Python reimplementations used to check jobs that have no SQL form."""

from __future__ import annotations

import math
import re

import pandas as pd

_WS = re.compile(r"[ \t\n\x0b\f\r]+")


def edge_set(lines: list[str]) -> set[tuple[str, str]]:
    out = set()
    for line in lines:
        parts = [p for p in _WS.split(line) if p]
        if len(parts) >= 2:
            out.add((parts[0], parts[1]))
    return out


def pagerank_rounds(lines: list[str], max_rounds: int, until_stable: bool, keep_all: bool = False):
    edges = edge_set(lines)
    targets: dict[str, list[str]] = {}
    for s, d in edges:
        targets.setdefault(s, []).append(d)
    hosts = {h for edge in edges for h in edge}
    ranks = {h: 1.0 for h in (hosts if keep_all else targets)}
    done = 0
    for i in range(1, max_rounds + 1):
        units: dict[str, int] = {}
        for s, r in ranks.items():
            outs = targets.get(s)
            if not outs:
                continue
            share = math.floor(r / len(outs) * 1e12 + 0.5)
            for d in outs:
                units[d] = units.get(d, 0) + share
        new = {n: math.floor((0.15 + 0.85 * (u / 1e12)) * 100 + 0.5) / 100 for n, u in units.items()}
        if keep_all:
            new = {h: new.get(h, 0.15) for h in hosts}
        done = i
        stable = new == ranks
        ranks = new
        if until_stable and stable:
            break
    return ranks, done


def normality(scores: pd.Series, ddof: int = 0):
    size = len(scores)
    valid = scores.dropna()
    valid = valid[(valid >= 1) & (valid <= 10)]
    bins = valid.value_counts().sort_index()
    if bins.empty:
        return None
    x = bins.index.to_numpy(dtype=float)
    f = bins.to_numpy(dtype=float)
    mean = math.floor((x * f).sum() / f.sum() * 100 + 0.5) / 100
    var = math.floor((((x - mean) ** 2) * f).sum() / f.sum() * 100 + 0.5) / 100
    s = math.sqrt(var)
    t = (x - mean) / s
    expected = size * 0.1 / s * (pd.Series(t).pow(2).mul(-0.5).map(math.exp).to_numpy()
                                 / math.sqrt(2 * math.pi))
    expected = expected * f.sum() / expected.sum()
    stat = float((((f - expected) ** 2) / expected).sum())
    return {"statistic": stat, "degrees_of_freedom": len(bins) - 1 - ddof, "bins": len(bins),
            "mean": mean, "variance": var, "size": size}


def chi_square_sf_series(x: float, k: int) -> float:
    """Upper tail as 1 - lower regularised gamma by its power series (independent of the library)."""
    a, z = k / 2.0, x / 2.0
    if z == 0:
        return 1.0
    total, n = 0.0, 0
    limit = z + 12 * math.sqrt(z) + 100
    while n < limit:
        total += math.exp(-z + (a + n) * math.log(z) - math.lgamma(a + n + 1))
        n += 1
    return max(0.0, 1.0 - total)
