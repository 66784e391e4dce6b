import datetime as dt
import os
import sys
import tempfile
from decimal import Decimal

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from demandkit.session import build_session

    session = build_session("local[*]", "demandkit-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture
def tiny_history(spark):
    """Seven made-up history rows with a NULL unit, a zero-mean product and a holiday."""
    from demandkit import schemas

    rows = [
        (1, d("2024-01-30"), "A", 2, Decimal("10.00"), 0),
        (2, d("2024-01-31"), "A", 2, Decimal("10.00"), 0),
        (3, d("2024-03-01"), "A", 4, Decimal("10.03"), 0),
        (4, d("2024-01-30"), "B", 0, Decimal("5.00"), 0),
        (5, d("2024-01-31"), "B", 0, Decimal("5.00"), 0),
        (6, d("2024-02-01"), "B", None, Decimal("5.00"), 0),
        (7, d("2024-12-25"), "C", 7, Decimal("1.50"), 1),
    ]
    return spark.createDataFrame(rows, schemas.HISTORY)


@pytest.fixture
def tiny_predictions(spark):
    """Five made-up predictions: a repeated key, a zero and a negative forecast."""
    from demandkit import schemas

    at = dt.datetime(2024, 6, 1, 3, 0, 0)
    rows = [
        (1, d("2024-01-30"), "A", 3, at),
        (2, d("2024-01-30"), "B", 0, at),
        (3, d("2024-01-31"), "A", 1, at),
        (4, d("2024-01-31"), "A", 1, at),
        (5, d("2024-02-02"), "B", -1, at),
    ]
    return spark.createDataFrame(rows, schemas.PREDICTIONS)


@pytest.fixture
def ramp(spark):
    """Twenty made-up consecutive days: product A sells 1..20 and B sells 101..120."""
    from demandkit import schemas

    rows = []
    rid = 1
    for i in range(20):
        day = d("2024-01-01") + dt.timedelta(days=i)
        for product, base in (("A", 0), ("B", 100)):
            rows.append((rid, day, product, base + i + 1, Decimal("1.00"), 0))
            rid += 1
    return spark.createDataFrame(rows, schemas.HISTORY)
