from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quayside.session import build_session
from quayside.sources.folders import Folder
from tests.odd_feeds import make_edge_case_feeds
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately non-UTC, with DST transitions at midnight: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), **make_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def run_ahead(request):
    """Run one job per selected case of a test concurrently, since small Spark jobs leave most cores idle."""

    def run_jobs(test_name: str, job: Callable[[str], object]) -> dict[str, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.originalname == test_name
        ]
        names = [case["name"] for case in cases if "name" in case]
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(job, name) for name in names}

    return run_jobs
