"""Fitted models are pickled by value for executors, so nothing their classes reference may hold a lock."""

import pickle

import numpy as np
import pytest
from pyspark import cloudpickle

from wardlens.models.forest import LEAF, Forest
from wardlens.models.logistic import LogisticModel

STUMP = Forest(
    *map(
        np.array,
        (
            [1, 1, 1],
            [1, 2, 3],
            [0, LEAF, LEAF],
            [0.5, 0, 0],
            [0.0, -1.0, 2.0],
            [1.0, 0, 0],
        ),
    )
)


@pytest.mark.parametrize(
    "model", [STUMP, LogisticModel(-1.0, (3.0,))], ids=["trees", "logistic"]
)
def test_pickled_model_includes_code_and_preserves_margins(model):
    serialized = cloudpickle.dumps(model)
    assert b"margins" in serialized
    assert pickle.loads(serialized).margins(np.array([[0.0], [1.0]])).tolist() == [
        -1,
        2,
    ]
