"""Per-collection hyperparameter tuning with cross-validation, using grid search or adaptive search."""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np

from topicsieve.learning.settings import (
    ALL_FOLDS,
    FitSpec,
    Hyperparams,
    make_holdout_fit,
)
from topicsieve.learning.trainer import Model, Trainer

# Adaptive search space: log2 of the number of hashed features, log10 of the penalty, and the L1 ratio.
_LOWER_BOUNDS = np.array([6.0, -4.0, 0.05])
_UPPER_BOUNDS = np.array([14.0, -0.5, 0.95])
_CANDIDATES_PER_TRIAL = 24
_BANDWIDTH = 0.2


@dataclass(frozen=True)
class Trial:
    """Cross-validation result for one collection and setting. `model` is the refit on all folds, if requested."""

    collection_id: str
    setting: Hyperparams
    mean_auc: float | None
    mean_log_loss: float | None = None
    model: Model | None = None


def cross_validate(
    trainer: Trainer,
    candidates: Sequence[tuple[str, Hyperparams]],
    refit: bool = False,
    with_loss: bool = False,
) -> list[Trial]:
    """Evaluate each (collection, hyperparameters) candidate on every holdout fold.

    Folds missing a class are excluded from the mean AUC, which defaults to 0.5 if no fold remains. Refitting every
    candidate alongside the folds costs 20% more compute, but avoids a second round of passes to train the best ones.
    """
    holdout_specs = [
        make_holdout_fit(*candidate, fold)
        for candidate in candidates
        for fold in ALL_FOLDS
    ]
    refit_specs = [FitSpec(*candidate) for candidate in candidates] if refit else []
    models = trainer.fit(holdout_specs + refit_specs)
    holdout_models = models[: len(holdout_specs)]
    refit_models = dict(zip(candidates, models[len(holdout_specs) :]))

    def average_by_candidate(
        scores: Iterable[float | None],
    ) -> dict[tuple[str, Hyperparams], float]:
        scores_by_candidate = defaultdict(list)
        for spec, score in zip(holdout_specs, scores):
            if score is not None:
                scores_by_candidate[spec.collection_id, spec.setting].append(score)
        return {
            candidate: fmean(values)
            for candidate, values in scores_by_candidate.items()
        }

    aucs = average_by_candidate(trainer.test_auc(holdout_models))
    losses = (
        average_by_candidate(trainer.test_log_loss(holdout_models)) if with_loss else {}
    )
    return [
        Trial(*pair, aucs.get(pair, 0.5), losses.get(pair), refit_models.get(pair))
        for pair in candidates
    ]


def grid_search(
    trainer: Trainer, collection_ids: Sequence[str], grid: Sequence[Hyperparams]
) -> list[Trial]:
    """Cross-validate and refit every grid point for every collection."""
    return cross_validate(
        trainer,
        [(id_, params) for id_ in collection_ids for params in grid],
        refit=True,
    )


def get_best_trials(trials: Iterable[Trial]) -> dict[str, Trial]:
    """Return the trial with the highest mean AUC per collection. Ties go to the lower loss, then the earlier trial."""
    best: dict[str, Trial] = {}
    for trial in sorted(trials, key=_trial_sort_key, reverse=True):
        best.setdefault(trial.collection_id, trial)
    return best


def select_best_models(
    trainer: Trainer, collection_ids: Sequence[str], grid: Sequence[Hyperparams]
) -> list[Trial]:
    """Return each collection's best trial with its model. Cross-validation is skipped for a single-point grid."""
    if len(grid) > 1:
        return list(
            get_best_trials(grid_search(trainer, collection_ids, grid)).values()
        )
    models = trainer.fit(
        [FitSpec(collection_id, grid[0]) for collection_id in collection_ids]
    )
    return [
        Trial(model.fit.collection_id, grid[0], mean_auc=None, model=model)
        for model in models
    ]


def adaptive_search(
    trainer: Trainer,
    collection_ids: Sequence[str],
    n_steps: int = 3,
    trials_per_step: int = 3,
) -> list[list[Trial]]:
    """Tune the feature count, penalty and L1 ratio for each collection, and return the trials of each step.

    The first step evaluates the defaults and random samples. Later trials are proposed from the collection's history,
    in the style of a tree-structured Parzen estimator (Bergstra et al., 2011). Each step batches all collections.
    """
    history: dict[str, list[Trial]] = {
        collection_id: [] for collection_id in collection_ids
    }
    rngs = {
        id_: np.random.default_rng(zlib.crc32(id_.encode())) for id_ in collection_ids
    }
    trials_by_step = []
    for step in range(n_steps):
        candidates = [
            (
                id_,
                (
                    Hyperparams()
                    if step == trial_idx == 0
                    else _propose_params(history[id_], rngs[id_])
                ),
            )
            for id_ in collection_ids
            for trial_idx in range(trials_per_step)
        ]
        trials_by_step.append(cross_validate(trainer, candidates, with_loss=True))
        for trial in trials_by_step[-1]:
            history[trial.collection_id].append(trial)
    return trials_by_step


def _trial_sort_key(trial: Trial) -> tuple[float, float]:
    return trial.mean_auc, -(trial.mean_log_loss or 0.0)


def _propose_params(history: Sequence[Trial], rng: np.random.Generator) -> Hyperparams:
    """Sample near the top third of the trials and return the candidate with the highest good-to-bad density ratio."""
    if len(history) < 2:
        return _point_to_params(rng.random(3))
    points = np.array(
        [
            _params_to_point(trial.setting)
            for trial in sorted(history, key=_trial_sort_key, reverse=True)
        ]
    )
    good_points, bad_points = np.split(points, [max(1, len(points) // 3)])
    samples = rng.normal(rng.choice(good_points, _CANDIDATES_PER_TRIAL), _BANDWIDTH)
    # Reflect out-of-bounds samples back into the search space. Clipping would oversample its corners.
    candidates = 1 - np.abs(samples % 2 - 1)

    def estimate_density(centres: np.ndarray) -> np.ndarray:
        squared_distances = ((candidates[:, None] - centres) ** 2).sum(axis=2)
        return np.exp(-squared_distances / (2 * _BANDWIDTH**2)).mean(axis=1) + 0.01

    return _point_to_params(
        candidates[
            np.argmax(estimate_density(good_points) / estimate_density(bad_points))
        ]
    )


def _point_to_params(point: np.ndarray) -> Hyperparams:
    log_width, log_penalty, l1_ratio = (
        _LOWER_BOUNDS + point * (_UPPER_BOUNDS - _LOWER_BOUNDS)
    ).tolist()
    return Hyperparams(
        num_features=round(2**log_width),
        penalty=round(10**log_penalty, 6),
        l1_ratio=round(l1_ratio, 3),
    )


def _params_to_point(params: Hyperparams) -> np.ndarray:
    values = np.array(
        [np.log2(params.num_features), np.log10(params.penalty), params.l1_ratio]
    )
    return (values - _LOWER_BOUNDS) / (_UPPER_BOUNDS - _LOWER_BOUNDS)
