"""Queries against their reference SQL, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from bonusgrid import commands
from bonusgrid.plans import config, export, ingest, insights, quality
from bonusgrid.schemas import TABLE_SCHEMAS
from tests.conftest import rows_of, spark_rows

CASES = {
    "feed_tags": (commands.feed_tags, ingest.FEED_TAGS_SQL),
    "delivery_business_date": (commands.delivery_business_date, ingest.DELIVERY_BUSINESS_DATE_SQL),
    "area_lookup": (commands.area_lookup, config.AREA_LOOKUP_SQL),
    "rule_lookup": (commands.rule_lookup, config.RULE_LOOKUP_SQL),
    "tariff_lookup": (commands.tariff_lookup, config.TARIFF_LOOKUP_SQL),
    "provision_lookup": (commands.provision_lookup, config.PROVISION_LOOKUP_SQL),
    "internal_cost_pick": (commands.internal_cost_pick, config.INTERNAL_COST_PICK_SQL),
    "pid_fanout": (commands.pid_fanout, quality.PID_FANOUT_SQL),
    "place_collection_fanout": (commands.place_collection_fanout, quality.PLACE_COLLECTION_FANOUT_SQL),
    "rule_band_gaps": (commands.rule_band_gaps, quality.RULE_BAND_GAPS_SQL),
    "export_release_check": (commands.export_release_check, insights.EXPORT_RELEASE_CHECK_SQL),
    "latest_results": (commands.latest_results, export.LATEST_RESULTS_SQL),
    "latest_results_per_calculation": (commands.latest_results_per_calculation,
                                       export.LATEST_RESULTS_PER_CALCULATION_SQL),
    "latest_calculation_date": (commands.latest_calculation_date, export.LATEST_CALCULATION_DATE_SQL),
    "recipients_per_department": (commands.recipients_per_department, export.RECIPIENTS_PER_DEPARTMENT_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    got = spark_rows(query(spark, tables))
    expected = rows_of(duck(tables).sql(sql).fetchall())
    assert got == expected
