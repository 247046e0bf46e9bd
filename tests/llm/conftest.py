import os

import pytest

from tests.support import get_sample_data_dir
from tillmark.llm import jobs


@pytest.fixture(scope="session")
def corpus():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture
def surrogate_key(spark):
    # Dummy key used only in tests.
    spark.conf.set(jobs.SURROGATE_KEY_SETTING, "a key for tests")
    yield
    spark.conf.unset(jobs.SURROGATE_KEY_SETTING)
