"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def dataframes_only(spark, monkeypatch):
    """Fail the test on any access to ``rdd``, ``mapInArrow`` or ``mapInPandas``, even while building a plan."""
    for name in ("rdd", "mapInArrow", "mapInPandas"):
        failing_property = property(
            lambda _, name=name: pytest.fail(f"DataFrame.{name} was used")
        )
        monkeypatch.setattr(type(spark.range(0)), name, failing_property)
