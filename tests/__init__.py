"""Library tests. Set the TEST_DATA_DIR environment variable to the directory containing the sample datasets."""

import pytest

pytest.register_assert_rewrite("tests.compare")
