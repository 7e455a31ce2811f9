"""Shared fixtures: one local Spark session and the folder of sample tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; it has no default.
"""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
# Python workers import the package from the checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    from offerlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="offerlens-tests-")
    session = build_session("local[4]", "offerlens-tests", 4, {
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="offerlens-run-")


def page_rows(spark, pages):
    """A feed_pages frame from (page_id, provider, dialect, body) tuples, body a dict or text."""
    import datetime as dt

    from offerlens.sources.pages import PAGE_COLUMNS
    fetched = dt.datetime(2024, 6, 1, 12, 0)
    rows = []
    for page_id, provider, dialect, body in pages:
        text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
        rows.append((page_id, provider, dialect, None, 1, fetched, fetched, 200, text))
    schema = ("page_id bigint, provider string, dialect string, region string, page_no int, "
              "fetched_at timestamp, received_at timestamp, http_status int, body string")
    return spark.createDataFrame(rows, schema).select(*PAGE_COLUMNS)
