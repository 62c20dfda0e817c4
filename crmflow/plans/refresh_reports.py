"""Refresh the current tables and, from them, the business reports: all or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmflow.entities import ALL_ENTITIES, ENGAGEMENTS
from crmflow.plans.activity import contact_activity_summary, links, owner_activity_daily, owner_directory
from crmflow.plans.common import CurrentTables, current, current_engagement_rows, default_store
from crmflow.plans.current import ENGAGEMENT_COLUMNS
from crmflow.plans.history import history_rows, versions
from crmflow.plans.sales import company_rollup, deal_funnel_by_stage, won_revenue_monthly
from crmflow.warehouse import TableStore

REPORTS = (company_rollup, contact_activity_summary, owner_directory, owner_activity_daily, deal_funnel_by_stage,
           won_revenue_monthly)


def refresh_silver_gold(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store eight silver tables, then six gold reports that read them; report the rows of each.

    All tables are published together at the end. If a build fails, its error is
    raised and every stored table keeps its old rows.
    """
    store = default_store(spark, store)
    silver = {}

    def build(name: str, df: DataFrame) -> None:
        silver[name] = store.write(name, df, publish=False)

    for entity in ALL_ENTITIES:
        rows = (current_engagement_rows(spark, tables_dir).select(*ENGAGEMENT_COLUMNS) if entity == ENGAGEMENTS
                else current(spark, tables_dir, entity))
        build(f"latest_{entity}", rows)
    tables = CurrentTables({name: t.path for name, t in silver.items()})
    build("engagement_links", links(spark, tables))
    build("contact_history", history_rows(versions(spark, tables_dir, "contacts")))
    gold = [store.write(report.__name__, report(spark, tables), publish=False) for report in REPORTS]
    store.publish([*silver.values(), *gold])
    return spark.createDataFrame([("silver", t.name, t.n_rows) for t in silver.values()]
                                 + [("gold", t.name, t.n_rows) for t in gold],
                                 "layer string, table_name string, n_rows long")
