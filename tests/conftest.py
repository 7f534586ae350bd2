import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TRADE_TABLES = [
    "geo_cities", "trade_suppliers", "stock_catalog", "buyer_versions", "customer_orders", "order_lines",
    "invoices", "invoice_lines", "purchase_orders", "stock_moves", "dim_keys", "landed_files", "events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quayside-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("quayside-tests")
               .config("spark.sql.shuffle.partitions", "8")
               # Whole documents of more than 100 MB are parsed beside the caches of earlier tests.
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="quayside-case-")
