import pytest

from threadmill.llm.selection import BROADCAST_KEYS_SETTING
from threadmill.session import with_settings


@pytest.fixture(scope="session")
def unaided_spark(strained_spark):
    """A session that salts keys and never broadcasts data that scales with the corpus."""
    return with_settings(
        strained_spark.range(0), {BROADCAST_KEYS_SETTING: "-1"}
    ).sparkSession
