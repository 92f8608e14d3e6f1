"""Where the test tables live: TEST_DATA_DIR holds the sf0.001, sf0.01, sf0.1 and odd folders."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """A folder of test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
