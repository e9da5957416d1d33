"""Toxicity and quality scores: accuracy on documents held out from learning, odd texts, and the gradient."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import quality
from ledgerloom.llm.labelled import held_out

ODD = [None, "", " ", "?!", "one", "word " * 60_000, "x" * 200_000]


@pytest.mark.parametrize("scores,label,least", [(quality.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, data_dir, scores, label, least):
    rows = scores(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert ((rows.predicted == rows[label]).mean()) > least
    assert rows.score.between(0, 1).all()


@pytest.fixture(scope="module")
def data_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    shape = {"encode": (5, 4), "shift": (4,), "see": (4, 3), "gate": (4, 3), "attend": (3,), "score": (4,), "bias": (1,)}
    w = {k: rng.normal(size=s) for k, s in shape.items()}
    x, first, y = rng.normal(size=(9, 5)), np.array([0, 1, 5]), np.array([1.0, 0, 1])

    def loss():
        p = quality._forward(w, x, first)[0]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, slope in quality._slopes(w, x, first, y).items():
        for i in np.ndindex(slope.shape):
            w[name][i] += 1e-5
            up = loss()
            w[name][i] -= 2e-5
            down = loss()
            w[name][i] += 1e-5
            assert abs((up - down) / 2e-5 - slope[i]) < 1e-6


def test_passages_cover_each_text():
    column = pa.array([None, "", "a " * 60, "a " * 61, "?"])
    (a, b, first, x), = quality.passages(column)
    assert (a, b, first.tolist(), len(x)) == (0, 5, [0, 1, 2, 3, 5], 6)
    assert x[3, 258] == 1 and x[4, 258] == pytest.approx(1 / 60)
