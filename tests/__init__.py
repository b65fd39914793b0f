import pytest

pytest.register_assert_rewrite("tests.physical_plans", "tests.support")
