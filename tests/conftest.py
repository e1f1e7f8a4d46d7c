import pytest

from tallyflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Jobs write below the session's spark.checkpoint.dir; when the environment does not
    # set it, a local session falls back to a private temporary folder by itself.
    session = build_session("local[4]", "tallyflow-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    yield session
    session.stop()
