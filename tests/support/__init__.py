"""Helpers for building small inputs and for comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
