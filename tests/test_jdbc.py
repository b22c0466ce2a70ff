"""Large reads from a database must be split."""

from __future__ import annotations

import pytest

from wardbook.sources.jdbc import read_jdbc_table


def test_parallel_read_needs_bounds():
    with pytest.raises(ValueError, match="bound"):
        read_jdbc_table(None, "jdbc:none", "patient", {})
