"""The approximate-search jobs at their registered settings, against brute force."""

import os

import numpy as np
import pytest

from vecrec.operators import ann
from vecrec.plans import jobs
from vecrec.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_train_cells_job_laws(spark, data_dir):
    cells = jobs.train_cells(spark, data_dir).orderBy("cell").collect()
    catalog = read_table(spark, data_dir, "product_catalog")
    pts = ann.unit_directions(catalog).select("unit_embedding").collect()
    x = np.array([r[0] for r in pts])
    cent = np.array([r["centroid"] for r in cells])
    members = np.array([r["members"] for r in cells])
    assert len(cells) == min(64, len(x)) and (members >= 1).all() and members.sum() == len(x)
    assert [r["cell"] for r in cells] == list(range(len(cells)))
    sims = x @ cent.T
    own = sims.argmax(axis=1)
    assert np.bincount(own, minlength=len(cent)).tolist() == members.tolist()
    for c in range(len(cent)):
        mean = x[own == c].sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), cent[c], atol=1e-6)
