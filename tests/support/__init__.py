"""Shared test utilities: synthetic data builders and result assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
