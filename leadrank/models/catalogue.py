"""Model configuration: preprocessing, feature selection, candidate models and search space."""

from __future__ import annotations

import random
from dataclasses import dataclass

from leadrank.models.base import Learner
from leadrank.models.boosting import Boosting
from leadrank.models.forest import Forest
from leadrank.models.logistic import Logistic
from leadrank.models.naive_bayes import NaiveBayes
from leadrank.models.neighbours import NearestNeighbours
from leadrank.operators.preparation import Recipe

RECIPE = Recipe(
    standardised=("annual_premium",),
    rescaled=("age", "vintage"),
    target_encoded=("gender", "region_code"),
    frequency_encoded=("policy_sales_channel",),
)

VEHICLE_AGES = ("between_1_2_years", "over_2_years", "under_1_year")
VEHICLE_AGE_FEATURES = tuple(f"vehicle_age_{level}" for level in VEHICLE_AGES)
ALL_FEATURES = (
    "gender",
    "age",
    "driving_license",
    "region_code",
    "previously_insured",
    "vehicle_damage",
    "annual_premium",
    "policy_sales_channel",
    "vintage",
    *VEHICLE_AGE_FEATURES,
)
# Model inputs: six features selected by importance, plus the driving licence.
MODEL_FEATURES = (
    "vintage",
    "annual_premium",
    "age",
    "region_code",
    "vehicle_damage",
    "policy_sales_channel",
    "driving_license",
)

IMPORTANCE_FOREST = Forest(trees=250, random_cuts=True)

LEARNERS: dict[str, Learner] = {
    "logistic": Logistic(),
    "naive_bayes": NaiveBayes(),
    "extra_trees": Forest(random_cuts=True),
    "random_forest": Forest(resample=True, min_leaf_rows=25),
    "nearest_neighbours": NearestNeighbours(k=8),
    "boosted_deep": Boosting(learning_rate=0.3, max_depth=6),
    "boosted_leafwise": Boosting(learning_rate=0.1, max_leaves=32),
    "boosted_symmetric": Boosting(learning_rate=0.1, max_depth=6, symmetric=True),
}
FINAL_MODEL = "boosted_leafwise"
BASELINE_MODEL = "naive_bayes"

# Hyperparameter values for the random search; a depth of -1 or 0 means no limit.
SEARCH_SPACE = {
    "num_leaves": (2, 5, 10, 30, 50),
    "max_depth": (-1, 0, 1, 5, 20),
    "num_iterations": (50, 100),
    "learning_rate": (0.001, 0.01, 0.1, 0.2, 0.3),
}
SEARCH_TRIALS = 10
SEARCH_SEED = 22


@dataclass(frozen=True)
class Trial:
    trial: int
    num_leaves: int
    max_depth: int
    num_iterations: int
    learning_rate: float

    def learner(self) -> Boosting:
        depth = self.max_depth if self.max_depth > 0 else None
        return Boosting(self.num_iterations, self.learning_rate, depth, self.num_leaves)


def sample_trials(count: int = SEARCH_TRIALS, seed: int = SEARCH_SEED) -> list[Trial]:
    """Sample the search space independently and uniformly. Deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        Trial(
            trial_id,
            **{name: rng.choice(values) for name, values in SEARCH_SPACE.items()},
        )
        for trial_id in range(1, count + 1)
    ]
