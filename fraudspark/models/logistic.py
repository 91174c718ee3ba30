"""Regularised logistic regression, fitted with a distributed Newton's method.

Monetary features are so heavy-tailed that MLlib's first-order solver needs well over a hundred passes over
the data. With few features the exact Hessian is cheap to aggregate, and about a dozen passes suffice.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, greatest, least, lit

from fraudspark.functions.draws import DEFAULT_SEED
from fraudspark.models.base import FraudModel
from fraudspark.models.examples import ClassWeight, Examples, validate_class_weight
from fraudspark.schema import (
    INPUTS,
    validate_choice,
    validate_integer,
    validate_positive,
)

MAX_LOG_ODDS = 700.0
SUFFICIENT_DECREASE = 1e-4
NOISE_LEVEL = 1e-15
FLAT_CURVATURE = 1e-12
L1_TOLERANCE = 1e-9
MAX_ACTIVE_SET_CHANGES = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel(FraudModel):
    """Scores a row by applying the logistic function to a weighted sum of its inputs."""

    weights: tuple[float, ...]
    intercept: float

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds, accumulated one feature at a time so that identical rows get identical results."""
        total = np.full(len(inputs), self.intercept)
        for weight, column in zip(self.weights, inputs.T):
            total += weight * column
        return total

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        log_odds = inputs @ np.array(self.weights) + self.intercept
        return 1 / (1 + np.exp(-log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)))

    def mean_mixed_scores(
        self, rows: np.ndarray, background: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Average masked scores by factorising the odds. Masked rows are built only if a factor could overflow."""
        row_logits = masks @ (rows * self.weights).T
        background_logits = ~masks @ (background * self.weights).T + self.intercept
        if np.abs(background_logits).max() > 0.4 * MAX_LOG_ODDS:
            return super().mean_mixed_scores(rows, background, masks)
        factors = zip(
            np.exp(-background_logits),
            np.exp(-row_logits.clip(-MAX_LOG_ODDS / 2, MAX_LOG_ODDS / 2)),
        )
        return np.array(
            [np.reciprocal(1 + np.outer(*pair)).sum(axis=0) for pair in factors]
        ) / len(background)

    def score(self) -> Column:
        terms = (
            get(INPUTS, index) * weight for index, weight in enumerate(self.weights)
        )
        log_odds = least(
            greatest(sum(terms, lit(self.intercept)), lit(-MAX_LOG_ODDS)),
            lit(MAX_LOG_ODDS),
        )
        return 1 / (1 + exp(-log_odds))


class _TaylorExpansion(NamedTuple):
    """The objective value at ``coefficients``, with the gradient and Hessian (``curvature``) of its smooth part.

    ``kinks`` holds the L1 penalty strength of each coefficient.
    """

    coefficients: np.ndarray
    kinks: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def steepest_slope(self) -> np.ndarray:
        """Return the minimum-norm subgradient, which is zero at the optimum."""
        at_zero = self.gradient - self.gradient.clip(-self.kinks, self.kinks)
        return np.where(
            self.coefficients == 0,
            at_zero,
            self.gradient + self.kinks * np.sign(self.coefficients),
        )

    def promised_gain(self, step: np.ndarray) -> float:
        """Return the first-order estimate of how much ``step`` decreases the objective."""
        return (
            self.kinks @ (np.abs(self.coefficients) - np.abs(self.coefficients + step))
            - self.gradient @ step
        )

    def newton_step(self) -> np.ndarray:
        """Compute the step that minimises the L1-penalised quadratic model, using the active-set method.

        Updates keep the signs fixed. A coefficient that reaches zero stays there until its gradient exceeds its penalty.
        """
        step = np.zeros(len(self.kinks))
        signs = np.sign(self.coefficients)
        for _ in range(MAX_ACTIVE_SET_CHANGES * len(step)):
            is_free = (signs != 0) | (self.kinks == 0)
            direction = self._solve(
                self.gradient + self.curvature @ step + self.kinks * signs, is_free
            )
            shrinking = np.flatnonzero((self.kinks > 0) & (signs * direction < 0))
            max_step_sizes = (
                -(self.coefficients + step)[shrinking] / direction[shrinking]
            )
            step += max_step_sizes.min(initial=1.0) * direction
            if max_step_sizes.min(initial=1.0) < 1:
                blocking_index = shrinking[max_step_sizes.argmin()]
                step[blocking_index], signs[blocking_index] = (
                    -self.coefficients[blocking_index],
                    0,
                )
                continue
            gradient = self.gradient + self.curvature @ step
            violations = np.where(is_free, 0, np.abs(gradient) - self.kinks)
            if violations.max() <= L1_TOLERANCE:
                break
            signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
        return step

    def _solve(self, gradient: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        hessian = self.curvature[np.ix_(is_free, is_free)]
        direction = np.zeros(len(is_free))
        scales = np.sqrt(np.diag(hessian).clip(min=1.0))
        # Collinear inputs make the Hessian singular. Damping lets the L1 penalty still act along its null space.
        scaled_hessian = hessian / np.outer(scales, scales) + np.diag(
            FLAT_CURVATURE * (self.kinks[is_free] > 0)
        )
        direction[is_free] = (
            -np.linalg.lstsq(scaled_hessian, gradient[is_free] / scales, rcond=1e-15)[0]
            / scales
        )
        return direction


@dataclass(frozen=True)
class LogisticTrainer:
    """Minimises a penalty on the weights plus ``C`` times the weighted log loss; the intercept is not penalised.

    The ``l2`` penalty is half the sum of squared weights, ``l1`` is the sum of absolute weights, and
    ``elasticnet`` combines them, with ``l1_ratio`` as the L1 fraction.
    Training stops when the remaining relative improvement falls below ``tol``, or after ``max_iter`` passes.
    It is deterministic; ``random_state`` is accepted only for consistency with the other models.
    """

    penalty: str = "l2"
    C: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-9
    class_weight: ClassWeight = None
    random_state: int = DEFAULT_SEED
    l1_ratio: float = 0.5

    def __post_init__(self) -> None:
        validate_choice("penalty", self.penalty, ["l2", "l1", "elasticnet"])
        validate_positive("C", self.C)
        validate_positive("tol", self.tol)
        validate_positive("l1_ratio", self.l1_ratio, 1)
        validate_integer("max_iter", self.max_iter)
        validate_class_weight(self.class_weight)

    def fit(
        self, rows: DataFrame | Examples, warm_start: LogisticModel | None = None
    ) -> LogisticModel:
        """Fit on a DataFrame with ``txn_id``, ``inputs`` and a 0/1 label. A good ``warm_start`` saves passes."""
        return self.minimize(rows, warm_start)[0]

    def minimize(
        self, rows: DataFrame | Examples, warm_start: LogisticModel | None = None
    ) -> tuple[LogisticModel, float]:
        """Return the fitted model and its final objective value.

        If a step from ``warm_start`` overshoots, restart from zero. Badly misclassified rows have a large gradient but
        no curvature, so backtracking would take many times the passes of a cold start to reach the same minimum.
        """
        examples = Examples.of(rows)
        zeros = np.zeros(examples.n_features + 1)
        current = fallback = self._expand(
            examples,
            (
                np.array([*warm_start.weights, warm_start.intercept])
                if warm_start
                else zeros
            ),
        )
        step = current.newton_step()
        for _ in range(self.max_iter):
            # Under the L2 penalty, half the squared gradient norm bounds the remaining decrease.
            predicted_decrease = current.promised_gain(step)
            max_decrease = np.sum(current.steepest_slope() ** 2) / 2
            if (
                max_decrease <= self.tol * current.value
                or predicted_decrease <= NOISE_LEVEL * current.value
            ):
                break
            candidate = self._expand(examples, current.coefficients + step)
            if (
                candidate.value
                <= current.value - SUFFICIENT_DECREASE * predicted_decrease
            ):
                current, step = candidate, candidate.newton_step()
            elif warm_start and predicted_decrease > self.tol * current.value:
                warm_start = None
                fallback = current
                current = self._expand(examples, zeros)
                step = current.newton_step()
            else:
                step = step / 4
        else:
            current = min(current, fallback, key=lambda expansion: expansion.value)
            logger.warning(
                "The logistic regression used all of its %d passes", self.max_iter
            )
        *weights, intercept = current.coefficients.tolist()
        return LogisticModel(tuple(weights), intercept), current.value

    def _expand(self, examples: Examples, coefficients: np.ndarray) -> _TaylorExpansion:
        """Compute the objective, gradient and Hessian in one pass by adding per-block partial sums element-wise."""
        normal_weight, fraud_weight = examples.class_weights(self.class_weight)

        def aggregate_block(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return _loss_sums(
                inputs,
                labels,
                np.where(labels == 1, fraud_weight, normal_weight),
                coefficients,
            )

        n_coefficients = len(coefficients)
        loss, gradient, hessian = np.split(
            self.C * examples.total(aggregate_block), [1, 1 + n_coefficients]
        )
        l1_ratio = {"l2": 0.0, "l1": 1.0}.get(self.penalty, self.l1_ratio)
        l1_penalties, l2_penalties = np.outer(
            [l1_ratio, 1 - l1_ratio], np.append(np.ones(n_coefficients - 1), 0.0)
        )
        return _TaylorExpansion(
            coefficients,
            l1_penalties,
            float(
                loss[0]
                + l1_penalties @ np.abs(coefficients)
                + l2_penalties @ coefficients**2 / 2
            ),
            gradient + l2_penalties * coefficients,
            hessian.reshape(n_coefficients, n_coefficients) + np.diag(l2_penalties),
        )


def _loss_sums(
    features: np.ndarray,
    labels: np.ndarray,
    weight: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return a block's weighted log loss, gradient and Hessian as one flat vector."""
    inputs = np.ones((len(labels), len(coefficients)))
    sign = 2.0 * labels - 1
    inputs[:, :-1] = features
    margin = sign * (inputs @ coefficients)
    loss = np.logaddexp(0, -margin)
    p_correct = np.exp(-loss)
    p_incorrect = -np.expm1(-loss)
    hessian = inputs.T @ (inputs * (weight * p_correct * p_incorrect)[:, None])
    return np.concatenate(
        [[weight @ loss], -(weight * sign * p_incorrect) @ inputs, hessian.ravel()]
    )
