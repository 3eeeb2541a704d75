import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from dinelens.functions import tile_scan
from dinelens.operators import search
from dinelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            # Fail on missing join keys instead of running an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, to force shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def costs(spark, monkeypatch):
    """Count the pairs scored by the tiled search and the vectors sent to its tasks."""
    scored_pairs, input_vectors = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_inner_products = tile_scan.inner_products
    original_scan_span = search.scan_span

    def inner_products_spy(left, right, mask=None):
        if left.values.dtype == np.float64:
            scored_pairs.add(
                left.size * right.size if mask is None else int(mask.sum())
            )
        return original_inner_products(left, right, mask)

    def scan_span_spy(queries, candidates, min_overlap):
        input_vectors.add(len(queries) + len(candidates))
        return original_scan_span(queries, candidates, min_overlap)

    monkeypatch.setattr(tile_scan, "inner_products", inner_products_spy)
    monkeypatch.setattr(search, "scan_span", scan_span_spy)
    return SimpleNamespace(scored=scored_pairs, shipped=input_vectors)
