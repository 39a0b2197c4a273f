"""Compare each query with its DuckDB SQL equivalent on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventmart.analytics import queries as analytics
from eventmart.analytics import queries_sql as analytics_sql
from eventmart.plans import queries as jobs
from eventmart.plans import queries_sql as jobs_sql
from eventmart.plans import steps, steps_sql
from eventmart.quality import queries as quality
from eventmart.quality import queries_sql as quality_sql
from tests.comparison import assert_matches_sql, pair_queries_with_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        *pair_queries_with_sql(jobs, jobs_sql),
        *pair_queries_with_sql(steps, steps_sql),
        *pair_queries_with_sql(quality, quality_sql),
        *pair_queries_with_sql(analytics, analytics_sql),
    ],
)
def test_query_matches_reference_sql(
    spark, shop_data, odd_data, empty_data, query, statement
):
    def check_dataset(data_dir):
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, statement)

    # Jobs this small leave most cores idle, so check the three datasets concurrently.
    with ThreadPoolExecutor() as executor:
        list(executor.map(check_dataset, [shop_data, odd_data, empty_data]))
