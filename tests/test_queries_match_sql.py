"""Check that query results match the equivalent DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from frayscan.plans import (
    alerts,
    detection,
    detection_sql,
    videos,
)
from tests.support.rows import assert_same_rows, collect_rows

FLOAT32_QUERIES = {
    detection.detect_from_features: detection_sql.FEATURE_ALERTS,
    detection.score_feature_clips: detection_sql.CLIP_CLASSES,
}


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Run the selected queries concurrently, since Spark scheduling overhead dominates on small tables."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: collect_rows(query_fn(spark, data.dir)), query
            )
            for query in set(queries)
        }


@pytest.mark.parametrize("query", FLOAT32_QUERIES)
def test_model_query_matches_sql_within_tolerance(data, results, query):
    assert_same_rows(
        results[query].result(), data.sql(FLOAT32_QUERIES[query]), abs=1e-6
    )
