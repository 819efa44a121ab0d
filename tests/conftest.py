import os
from pathlib import Path

import pytest

from marketframe.session import local_session


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) of the landed tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()
