"""Tests of the jobs against reference SQL, brute-force results and hand-computed examples."""

import pytest

pytest.register_assert_rewrite("tests.support")
