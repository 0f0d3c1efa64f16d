"""Waiting for a stream to finish."""

import pytest

from carepath.streaming.feeds import drain


class Running:
    """Stands in for a stream that is still running."""

    name = "slow"

    def awaitTermination(self, timeout=None):
        return False


def test_a_stream_that_still_runs_is_an_error():
    with pytest.raises(TimeoutError):
        drain(Running(), 0.01)
