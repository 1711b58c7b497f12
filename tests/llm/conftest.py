import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from tenderlake.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from tenderlake.llm.vocabulary import tokenizer_file
from tests.llm import made_up

# Disable Hypothesis timing checks: Spark can saturate all cores, making timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return made_up.documents(spark, made_up.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return made_up.documents(spark, [])
