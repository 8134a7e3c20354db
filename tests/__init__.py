"""Test suite for the library. Run it with `python -m pytest tests`."""

import pytest

pytest.register_assert_rewrite("tests.compare")
