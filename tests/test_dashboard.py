from datetime import date

import pytest
from pyspark.sql.functions import lit

from tenderlake.plans.demand import dashboard, queries
from tenderlake.plans.demand.window import min_window_months
from tenderlake.sources.published import get_current_release
from tenderlake.sources.scratch import create_local_df
from tests.compare import assert_same_table, run_reference_query


@pytest.fixture(scope="module")
def built(spark, dirty_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("dashboard")
    summary_df = queries.demand_dashboard_build(spark, dirty_dir, str(warehouse_dir))
    return summary_df, get_current_release(
        spark, str(warehouse_dir / dashboard.DASHBOARD_FOLDER)
    )


@pytest.mark.parametrize("panel", dashboard.PANELS)
def test_published_panels_match_reference_queries(built, dirty_dir, panel):
    assert_same_table(built[1].read(panel), run_reference_query(panel, dirty_dir))


def test_window_start_is_clamped_to_last_day_of_shorter_month(spark):
    expected = {
        date(2026, 3, 31): 1,
        date(2026, 2, 28): 1,
        date(2026, 2, 27): 2,
        date(2026, 1, 31): 2,
        date(2026, 1, 30): 3,
    }
    lines_df = create_local_df(spark, zip(expected), "published_on date")
    lines_df = lines_df.withColumn("window_end", lit(date(2026, 3, 31)))
    assert (
        dict(lines_df.select("published_on", min_window_months()).collect()) == expected
    )
