"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated subset of a group's points. It is
computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from a
deterministic start: refitting on the points nearest the current estimate lowers the determinant.

Each step is a single aggregation over all points. It sums their moments by group and distance bin,
which reduces a group of any size to a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    hypot,
    lit,
    log1p,
    posexplode,
    struct,
    when,
)

from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.sequences import binned_quantiles

_BINS_PER_LOG = 32
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = (
    "scope string, points bigint, center array<double>, whitening array<double>, "
    "log_determinant double, progress double"
)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate the chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` under the estimate joined to its row."""
    whitened_coords = [
        " + ".join(
            f"whitening[{i * num_dims + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(num_dims)
    ]
    return expr(" + ".join(f"pow({coord}, 2)" for coord in whitened_coords))


def _start(points_df: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build initial estimates from medians and interquartile ranges, which resist extreme outliers."""
    values_df = points_df.select("scope", posexplode("point").alias("axis", "value"))
    quartiles_df = binned_quantiles(
        values_df,
        ["scope", "axis"],
        col("value"),
        min(min_stddevs) / 2,
        low=0.25,
        mid=0.5,
        high=0.75,
    )
    robust_stddev = (col("high") - col("low")) / _NORMAL_IQR
    scale = 1 / hypot(robust_stddev, lit(list(min_stddevs))[col("axis")])
    whitening_row = array(
        *(when(col("axis") == j, scale).otherwise(0.0) for j in range(len(min_stddevs)))
    )
    axes = array_sort(collect_list(struct("axis", "mid", whitening_row.alias("row"))))
    return quartiles_df.groupBy("scope").agg(
        axes["mid"].alias("center"),
        flatten(axes["row"]).alias("whitening"),
        lit(float("inf")).alias("log_determinant"),
    )


def fit_covariances(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> LookupTable:
    """Compute ``points``, ``center`` and ``whitening`` per ``scope`` from ``(scope, point)`` rows.

    ``support_fraction`` is the fraction of points used for the estimate. ``min_stddevs`` gives a
    minimum standard deviation per axis, which keeps the covariance nonsingular when most points are
    identical. Iteration stops once no log determinant decreases by ``tolerance`` or more.
    """
    num_dims = len(min_stddevs)
    upper_indices = np.triu_indices(num_dims)
    # Correct for the nearest points of a normal sample having lower variance than the full sample.
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )

    def run_concentration_step(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("bin")
        counts = bins["count"].to_numpy()
        support_size = np.ceil(support_fraction * counts.sum())
        # The bin that straddles the cutoff gets a fractional weight.
        bin_weights = np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)
        moments = bin_weights @ np.array(bins["moments"].to_pylist()) / support_size
        center = moments[:num_dims]
        second_moments = np.zeros((num_dims, num_dims))
        second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
            num_dims:
        ]
        covariance = consistency_factor * (second_moments - np.outer(center, center))
        cholesky_factor = np.linalg.cholesky(covariance + np.diag(min_stddevs) ** 2)
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        estimate = {
            "scope": bins["scope"][0].as_py(),
            "points": counts.sum(),
            "center": center,
            "whitening": np.linalg.inv(cholesky_factor).ravel(),
            "log_determinant": log_determinant,
            "progress": bins["log_determinant"][0].as_py() - log_determinant,
        }
        return pa.Table.from_pylist([estimate])

    terms = [f"point[{i}]" for i in range(num_dims)]
    terms += [f"point[{i}] * point[{j}]" for i, j in zip(*upper_indices)]
    moment_sums = expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    distance_bin = floor(log1p(squared_mahalanobis_distance(num_dims)) * _BINS_PER_LOG)
    estimates = LookupTable.of(_start(points_df, min_stddevs), ["scope"])
    for _ in range(max_steps):
        bins_df = (
            estimates.join(points_df, "inner")
            .groupBy("scope", "log_determinant", distance_bin.alias("bin"))
            .agg(count("*").alias("count"), moment_sums.alias("moments"))
        )
        updated_df = bins_df.groupBy("scope").applyInArrow(
            run_concentration_step, _ESTIMATE_SCHEMA
        )
        estimates = LookupTable.of(updated_df, ["scope"], progress=F.max("progress"))
        if (estimates.totals["progress"] or 0) < tolerance:
            break
    return estimates.transform(lambda df: df.drop("log_determinant", "progress"))
