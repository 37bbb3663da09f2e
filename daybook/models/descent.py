"""Linear regression by gradient descent on the Huber loss, in a few passes over the data.

Standard gradient descent needs one Spark job per step, because each step depends on the previous
one. However, the Huber gradient is piecewise linear in the two coefficients, so the gradient and
Hessian at one estimate give the exact gradient in its neighbourhood, until a residual crosses
the clipping threshold.

Each pass therefore computes both at an estimate for *every* step. The descent is replayed from
those statistics at a few multiplications per step, and its trajectory becomes the next estimate.
This is Newton's method applied to the whole trajectory, initialised with the unclipped one. It
stops at a fixed point, which is the trajectory of standard gradient descent. At least one more
step converges with each pass, and in practice four or five passes are enough for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import ConfigError

# A trajectory has converged when no coefficient changes by more than this between passes. The
# error remaining after the last correction is on the order of this value squared.
_CONVERGENCE_TOLERANCE = 1e-8


class LinearModel(NamedTuple):
    """Coefficients of the linear model `intercept + slope * x`."""

    intercept: float
    slope: float


_INITIAL_MODEL = LinearModel(0.0, 0.0)


@dataclass(frozen=True)
class DescentConfig:
    """Descent settings: stop after `max_iter` steps or when both updates are smaller than `tol`."""

    learning_rate: float
    max_iter: int
    tol: float

    def __post_init__(self) -> None:
        if self.learning_rate <= 0 or self.max_iter < 1 or self.tol < 0:
            raise ConfigError(f"cannot descend with {self}")


@dataclass(frozen=True)
class FitResult:
    """Fitted model, step count and convergence status of a gradient descent run."""

    line: LinearModel
    n_steps: int
    converged: bool


class _GradientStats(NamedTuple):
    """Gradient and Hessian terms for one model.

    Holds the means of the clipped residual r and r*x, and of 1, x and x*x (zero where r is clipped).
    """

    at: LinearModel
    r: float
    rx: float
    inside: float
    inside_x: float
    inside_xx: float

    def direction(self, model: LinearModel) -> tuple[float, float]:
        """Estimate the means of r and r*x at a nearby model. Standardised x bounds both to [-1, 1]."""
        delta_intercept = model.intercept - self.at.intercept
        delta_slope = model.slope - self.at.slope
        r = self.r - self.inside * delta_intercept - self.inside_x * delta_slope
        rx = self.rx - self.inside_x * delta_intercept - self.inside_xx * delta_slope
        return max(-1.0, min(1.0, r)), max(-1.0, min(1.0, rx))


def run_gradient_descent(
    points_df: DataFrame, configs: Sequence[DescentConfig]
) -> list[FitResult]:
    """Regress `y` on a standardised `x` once per config, sharing the passes over `points_df`.

    Each point represents `weight` rows, and the input must not be empty. Starting from zero
    coefficients, each step clips the residuals r to [-1, 1], then adds `learning_rate * mean(r)`
    to the intercept and `learning_rate * mean(r * x)` to the slope.
    """
    unclipped_stats = _measure(points_df, [_INITIAL_MODEL], clip=math.inf)[
        _INITIAL_MODEL
    ]
    paths = {
        config: _replay_gradient_descent(config, [unclipped_stats])[0]
        for config in configs
    }
    fits = {}
    while paths:
        stats_by_model = _measure(
            points_df, sorted({model for path in paths.values() for model in path})
        )
        for config, previous_path in list(paths.items()):
            paths[config], fits[config] = _replay_gradient_descent(
                config, [stats_by_model[model] for model in previous_path]
            )
            if _trajectories_match(previous_path, paths[config]):
                del paths[config]
    return [fits[config] for config in configs]


def _measure(
    points_df: DataFrame, models: Sequence[LinearModel], clip: float = 1.0
) -> dict:
    intercepts, slopes = (
        ", ".join(f"{value!r}D" for value in coefficients)
        for coefficients in zip(*models)
    )
    threshold = f"double('{clip}')"
    terms = ("r", "r * x", "inside", "inside * x", "inside * x * x")
    means_df = (
        points_df.selectExpr(
            "*", f"posexplode(array({intercepts})) AS (line, intercept)"
        )
        .selectExpr("*", f"y - intercept - array({slopes})[line] * x AS residual")
        .selectExpr(
            "*",
            f"greatest(-{threshold}, least({threshold}, residual)) AS r",
            f"int(abs(residual) < {threshold}) AS inside",
        )
        .groupBy("line")
        .agg(*(F.expr(f"sum(weight * {term}) / sum(weight)") for term in terms))
    )
    return {
        models[index]: _GradientStats(models[index], *values)
        for index, *values in means_df.collect()
    }


def _replay_gradient_descent(
    config: DescentConfig, stats_by_step: Sequence[_GradientStats]
) -> tuple[list[LinearModel], FitResult]:
    """Return the model before each step and the final fit. Extra steps reuse the last statistics."""
    path, model, converged = [], _INITIAL_MODEL, False
    while len(path) < config.max_iter and not converged:
        stats = stats_by_step[min(len(path), len(stats_by_step) - 1)]
        delta_intercept, delta_slope = (
            config.learning_rate * mean for mean in stats.direction(model)
        )
        path.append(model)
        model = LinearModel(
            model.intercept + delta_intercept, model.slope + delta_slope
        )
        converged = abs(delta_intercept) < config.tol and abs(delta_slope) < config.tol
    return path, FitResult(model, len(path), converged)


def _trajectories_match(
    previous_path: Sequence[LinearModel], path: Sequence[LinearModel]
) -> bool:
    return len(previous_path) == len(path) and all(
        abs(old.intercept - new.intercept) <= _CONVERGENCE_TOLERANCE
        and abs(old.slope - new.slope) <= _CONVERGENCE_TOLERANCE
        for old, new in zip(previous_path, path)
    )
