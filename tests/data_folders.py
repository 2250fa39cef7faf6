"""The test-data folders, below the one that ``TEST_DATA_DIR`` names."""

from __future__ import annotations

import os
from pathlib import Path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def data_dir(scale: str) -> str:
    return str(DATA_ROOT / scale)
