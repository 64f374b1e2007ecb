import pytest

from termlink.execution.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, settings):
    """Run a test once with broadcast joins and once with shuffle joins and hot-key handling."""
    with settings(
        {BROADCAST_BYTES_SETTING: 0, HOT_KEY_ROWS_SETTING: 5}
        if request.param == "shuffled"
        else {}
    ):
        yield
