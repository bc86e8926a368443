"""Check that jobs expressible in SQL match their reference queries on typical and edge-case data."""

import pyarrow as pa
import pytest

from leadrank.plans import (
    features,
)
from tests.comparing import assert_tables_equal


@pytest.mark.parametrize("other", [[1.0], [1.0, 2.00001], [1.0, None], [1, 2]])
def test_assert_tables_equal_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table({"x": [1.0, 2.0]}), pa.table({"x": other}))
