"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
