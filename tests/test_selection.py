import pandas as pd
import pytest
from leadrank.models.catalogue import SEARCH_SPACE, Trial, sample_trials
from leadrank.sources.publishing import read_published

SHORT_TRIALS = [Trial(1, 2, -1, 3, 0.001), Trial(2, 10, 5, 6, 0.3)]


def read_validation_scores(spark, out_dir: str, name: str, fold: int) -> pd.DataFrame:
    return read_published(
        spark, f"{out_dir}/validation_scores/{name}/fold_{fold}"
    ).toPandas()


def simulate_failure(*_):
    raise RuntimeError("stopped")


def test_trials_are_sampled_deterministically_from_search_space():
    trials = sample_trials()
    assert trials == sample_trials() != sample_trials(seed=1)
    assert [trial.trial for trial in trials] == list(range(1, 11))
    for name, values in SEARCH_SPACE.items():
        assert {getattr(trial, name) for trial in sample_trials(200)} == set(values)
    depths = [
        Trial(1, 30, limit, 50, 0.1).learner().max_depth for limit in (-1, 0, 1, 20)
    ]
    assert depths == [None, None, 1, 20]
