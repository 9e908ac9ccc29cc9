import itertools

import numpy as np
import pytest

from riskframe.plans import presets
from riskframe.plans.logs.trials import parameter_sample


class RecordingObjective:
    """Stub objective that records the parameter sets it scores and optionally raises after ``fail_after`` evaluations."""

    def __init__(self, fail_after=None):
        self.scored, self.fail_after = [], fail_after

    def __call__(self, parameter_sets):
        for index, parameters in enumerate(parameter_sets):
            if len(self.scored) == self.fail_after:
                raise RuntimeError("stopped")
            self.scored.append(parameters)
            yield index, (
                None if parameters["reg_alpha"] == 10 else parameters["reg_alpha"] / 100
            ), 7


def test_sampled_parameters_match_search_space_distributions(spark, tiny_data):
    searches = parameter_sample(spark, tiny_data).toPandas().groupby("search_id")
    assert len(searches) > 0
    for _, candidates in searches:
        assert sorted(candidates.candidate_no) == list(range(1000)) and set(
            candidates.boosting_type
        ) == {"gbdt"}
        for name in presets.TUNED_PARAMETERS:
            distribution = presets.TPE_SPACE[name]
            scale = np.log if distribution.log else np.asarray
            normalized = (
                scale(np.sort(candidates[name])) - scale(distribution.low)
            ) / (scale(distribution.high) - scale(distribution.low))
            assert (
                0 <= normalized[0]
                and normalized[-1] <= 1
                and np.abs(normalized - np.linspace(0, 1, 1000)).max() < 0.08
            )
        assert (
            np.abs(candidates[list(presets.TUNED_PARAMETERS)].corr() - np.eye(9)).max(
                axis=None
            )
            < 0.15
        )
