"""Run the monthly pipeline: load the fact table, then publish the dashboard."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.defaults import FOCUS_LABELS
from quayside.jobs.dashboard import Goods, run_dashboard
from quayside.jobs.monthly_load import run_monthly_load
from quayside.jobs.outcome import LoadResult
from quayside.plans.dependency import product_scorecard
from quayside.sources.tables import read_lookup


def run_monthly_update(
    spark: SparkSession,
    extracts: str,
    lookups: str,
    output: str,
    focus_labels: Sequence[str] = FOCUS_LABELS,
    goods: Goods = Goods(),
) -> LoadResult:
    """Rebuild the fact table in ``output``, then ``<output>/dashboard``, and return the scorecard.

    The reports are only updated if the load succeeds. Both stages are full rebuilds from the raw
    files, so an interrupted run can be recovered by rerunning the job.
    """
    load_result = run_monthly_load(spark, extracts, lookups, output, focus_labels)
    if not load_result.published:
        groups = read_lookup(spark, lookups, "product_groups")
        return LoadResult(product_scorecard(load_result.table, groups), published=False)
    tables = run_dashboard(spark, output, lookups, f"{output}/dashboard", goods)
    return LoadResult(tables["product_scorecard"])
