from collections.abc import Iterator

import pytest

from tallybook.session import configured


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Force shuffle joins to simulate a corpus whose lookup tables are too large to broadcast."""
    monkeypatch.setattr("tallybook.llm.tables.BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
