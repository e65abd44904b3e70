"""Least squares written as SQL (DuckDB dialect), for checking the Spark fits.

Gauss-Jordan elimination on the population covariance matrix of the features,
augmented with their covariance with the label, one CTE per pivot. A pivot
whose residual variance is at most 1e-9 of the feature's own variance is
skipped: that feature is a combination of the features before it and gets
coefficient 0. The intercept makes the fit pass through the means.
"""

from __future__ import annotations

ALIAS_TOLERANCE = 1e-9


def coefficients_ctes(source: str, features, label: str, group: str = "g") -> str:
    """CTE text ending in ``coefs(<group>, intercept, beta_0, ...)``.

    ``source`` names a relation with columns ``<group>``, the features and the label.
    """
    k = len(features)
    f = list(features)
    stats_cols = [f"count(*) AS n", f"avg({label}) AS my"]
    stats_cols += [f"avg({c}) AS m{i}" for i, c in enumerate(f)]
    for i in range(k):
        for j in range(k):
            stats_cols.append(f"covar_pop({f[i]}, {f[j]}) AS c_{i}_{j}")
        stats_cols.append(f"covar_pop({f[i]}, {label}) AS cy_{i}")
    parts = [f"ls_stats AS (SELECT {group}, {', '.join(stats_cols)} FROM {source} GROUP BY {group})"]
    rows = []
    for i in range(k):
        cols = ", ".join(f"c_{i}_{j} AS a{j}" for j in range(k))
        rows.append(f"SELECT {group}, {i} AS i, {cols}, cy_{i} AS b, c_{i}_{i} AS orig FROM ls_stats")
    flags0 = ", ".join(f"NULL::BOOLEAN AS kept{p}" for p in range(k))
    parts.append(f"ls_m0 AS (SELECT *, {flags0} FROM ({' UNION ALL '.join(rows)}))")
    for p in range(k):
        keep = f"(pv.a{p} > {ALIAS_TOLERANCE} * pv.orig)"
        new_a = []
        for j in range(k):
            new_a.append(
                f"CASE WHEN NOT {keep} THEN m.a{j} WHEN m.i = {p} THEN m.a{j} / pv.a{p} "
                f"ELSE m.a{j} - m.a{p} * pv.a{j} / pv.a{p} END AS a{j}"
            )
        new_b = (
            f"CASE WHEN NOT {keep} THEN m.b WHEN m.i = {p} THEN m.b / pv.a{p} "
            f"ELSE m.b - m.a{p} * pv.b / pv.a{p} END AS b"
        )
        flags = ", ".join(
            (f"{keep} AS kept{q}" if q == p else f"m.kept{q}") for q in range(k)
        )
        parts.append(
            f"ls_m{p + 1} AS (SELECT m.{group}, m.i, {', '.join(new_a)}, {new_b}, m.orig, {flags} "
            f"FROM ls_m{p} m JOIN ls_m{p} pv ON pv.{group} IS NOT DISTINCT FROM m.{group} AND pv.i = {p})"
        )
    betas = ", ".join(
        f"coalesce(max(CASE WHEN i = {p} AND kept{p} THEN b END), 0) AS beta_{p}" for p in range(k)
    )
    parts.append(f"ls_beta AS (SELECT {group}, {betas} FROM ls_m{k} GROUP BY {group})")
    intercept = "s.my - (" + " + ".join(f"b.beta_{p} * s.m{p}" for p in range(k)) + ")"
    beta_cols = ", ".join(f"b.beta_{p}" for p in range(k))
    parts.append(
        f"coefs AS (SELECT s.{group}, {intercept} AS intercept, {beta_cols} "
        f"FROM ls_stats s JOIN ls_beta b ON b.{group} IS NOT DISTINCT FROM s.{group})"
    )
    return ",\n".join(parts)


def prediction(features, alias: str = "c") -> str:
    """SQL expression of the prediction, with coefficients from relation ``alias``."""
    return f"{alias}.intercept + " + " + ".join(f"{alias}.beta_{i} * {col}" for i, col in enumerate(features))
