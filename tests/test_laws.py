"""Laws the jobs promise, checked on the test tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire import config
from quire.plans import collections
from tabledata import tables_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_normalised_vectors(spark, data):
    rows = collections.l2_normalize(spark, tables_dir(data)).collect()
    for r in rows:
        n = np.linalg.norm(np.array(r["embedding"], dtype=np.float64))
        assert (r["norm"] == 0 and n == 0) or abs(n - 1) < 1e-6
