"""Where the test tables live: the folder holding sf0.001, sf0.01 and sf0.1,
named by the TEST_DATA_DIR environment variable."""

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
