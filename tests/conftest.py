"""Session-scoped fixtures for the Spark session and shared datasets."""

import os
from pathlib import Path

import pytest

from tests import shops
from tests.sessions import create_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    return shops.write_exports(
        tmp_path_factory.mktemp("tidy"), shops.build_clean_shop()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, samples) -> str:
    return shops.write_exports(
        tmp_path_factory.mktemp("messy"),
        shops.build_edge_case_shop(samples / "sf0.001"),
    )
