"""Where the sample tables live: the folder named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]
