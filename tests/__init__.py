"""Library tests. They read captures from the directory set in TEST_DATA_DIR."""

import pytest

pytest.register_assert_rewrite("tests.support")
