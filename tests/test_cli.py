"""The command-line runner finds jobs by name."""

from __future__ import annotations

from velotags.__main__ import find_job
from velotags.plans import bikeshare, reports


def test_find_job():
    assert find_job("busiest_bike") is bikeshare.busiest_bike
    assert find_job("top_languages") is reports.top_languages
    assert find_job("no_such_job") is None
    assert find_job("busiest_bike_of") is None
