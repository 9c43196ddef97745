"""Fault injection helper that simulates a node failure at a chosen step of a job."""

from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, name):
    """Patch the named function of a module or class to raise, and assert that the enclosed job fails with that error."""
    with mock.patch.object(
        owner, name, side_effect=RuntimeError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
