"""Training configuration: classifier hyperparameters and train/test fold selection."""

from dataclasses import dataclass

LOGISTIC_REGRESSION = "logistic_regression"
LINEAR_SVM = "linear_svm"
NAIVE_BAYES = "naive_bayes"
CLASSIFIERS = (LINEAR_SVM, LOGISTIC_REGRESSION, NAIVE_BAYES)

N_FOLDS = 5
ALL_FOLDS = tuple(range(N_FOLDS))

# Grid search values for the number of hash buckets and the regularization strength.
NUM_FEATURES_OPTIONS = (10, 100, 1000, 10000)
PENALTIES = (0.1, 0.01)


@dataclass(frozen=True)
class Hyperparams:
    """Hyperparameters for a linear classifier over hashed TF-IDF features.

    The objective matches Spark ML: mean loss + penalty * (l1_ratio * |w| + (1 - l1_ratio) * w^2 / 2). With
    `standardize`, the penalty applies to the coefficients of features scaled to unit variance. Fitting stops after
    `max_iter` iterations, or once the objective is within `tolerance` of its minimum. `tokens` names the input
    column. Naive Bayes has a closed-form solution on raw counts, and uses only `tokens` and `num_features`.
    """

    num_features: int = 10000
    penalty: float = 0.01
    l1_ratio: float = 0.8
    max_iter: int = 10
    tolerance: float = 1e-4
    standardize: bool = True
    classifier: str = LOGISTIC_REGRESSION
    tokens: str = "words"

    def __post_init__(self) -> None:
        if self.classifier not in CLASSIFIERS:
            raise ValueError(
                f"the classifier must be one of {CLASSIFIERS}, not {self.classifier!r}"
            )
        if self.num_features < 1 or self.penalty < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                f"a positive width, a penalty of at least 0 and a mix in [0, 1] are needed, not {self}"
            )


@dataclass(frozen=True)
class FitSpec:
    """Specifies one model to train on a collection's examples whose `fold` is in `train_folds`."""

    collection_id: str
    setting: Hyperparams = Hyperparams()
    train_folds: tuple[int, ...] = ALL_FOLDS
    test_folds: tuple[int, ...] = ()


def make_holdout_fit(
    collection_id: str, hyperparams: Hyperparams, fold: int
) -> FitSpec:
    """Build a `FitSpec` that holds out `fold` for testing and trains on the remaining folds."""
    return FitSpec(
        collection_id,
        hyperparams,
        tuple(other for other in ALL_FOLDS if other != fold),
        (fold,),
    )


# Simpler models come first because ties are broken by grid order.
DEFAULT_GRID = tuple(
    Hyperparams(num_features, penalty)
    for num_features in NUM_FEATURES_OPTIONS
    for penalty in PENALTIES
)
PENALTY_GRID = tuple(Hyperparams(penalty=penalty) for penalty in PENALTIES)
