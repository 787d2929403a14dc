"""Fault injection that simulates a node failure at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from tillroll.storage import files


@contextmanager
def stopped_before_commit(number: int = 1):
    """Fail the ``number``-th table commit in the block, after its data has been written."""
    call_counter = count(1)
    original_publish = files.publish_text

    def publish_or_fail(*args):
        if next(call_counter) == number:
            raise ConnectionError("stopped for the test")
        return original_publish(*args)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
