"""Where the test tables live: folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
from pathlib import Path


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, odd ...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
