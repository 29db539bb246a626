"""The yearly refresh: publish the four datasets of a target release.

The account history is computed once and cut from its lineage with a
reliable checkpoint in the shared checkpoint folder; both account outputs
are read from that copy. The price-table anchor is checked before anything
is written, so a missing or repeated target year fails the run with no
output.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.text import BUDGET_AUTHORITY, OUTLAYS, release_year
from fiscalflow.operators.prices import check_anchor, current_deflators, deflator_history, historical_deflators, real_gdp
from fiscalflow.plans.history import Refresh, account_history, current_accounts, defense_compilation, is_defense_projection
from fiscalflow.session import ensure_checkpoint_dir
from fiscalflow.sources.snapshot import write_counted, write_counted_by
from fiscalflow.sources.tables import BudgetTables

PUBLISH_SCHEMA = "dataset string, rows bigint, path string"
FULL_HISTORY_SCHEMA = "dataset string, base_year int, rows bigint, path string"


def dataset_names(refresh: Refresh) -> dict[str, str]:
    t = refresh.target_year
    return {
        "accounts": f"omb.{refresh.budget_type}.FY{t}",
        "defense": f"fydp.defense.compilation.as.of.FY{t}",
        "deflators": f"omb.tbl.10.1.deflators.{t}",
        "gdp": f"GDP.as.of.FY{t}",
    }


def publish_release(
    spark: SparkSession,
    tables: BudgetTables,
    folder: str,
    refresh: Refresh = Refresh(),
    export: bool = True,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Write the current accounts, the defense compilation, the current
    deflators and real GDP as dated CSV snapshots under ``folder``; return
    one row per dataset written (dataset, rows, path). With ``export``
    off nothing is computed or written and no rows are returned."""
    if not export:
        return spark.createDataFrame([], PUBLISH_SCHEMA)
    now = now or _dt.datetime.now()
    deflators = deflator_history(tables.price_sheets, tables.index_base_map)
    check_anchor(deflators, refresh.target_year)
    ensure_checkpoint_dir(spark)
    history = account_history(tables, refresh)
    # Only rows that one of the two account outputs needs are kept.
    history = history.where((F.col("base_year") == refresh.target_year) | is_defense_projection()).checkpoint(eager=True)
    names = dataset_names(refresh)
    outputs = [
        (names["accounts"], current_accounts(history, refresh)),
        (names["defense"], defense_compilation(history)),
        (names["deflators"], current_deflators(deflators, refresh.target_year)),
        (names["gdp"], real_gdp(deflators, refresh.target_year, refresh.index_base_year)),
    ]
    written = []
    for name, df in outputs:
        path, rows = write_counted(df, folder, name, now)
        written.append((name, rows, path))
    return spark.createDataFrame(written, PUBLISH_SCHEMA)


def publish_full_history(spark: SparkSession, tables: BudgetTables, folder: str, refresh: Refresh = Refresh(), now: _dt.datetime | None = None) -> DataFrame:
    """Write the history of all releases, for outlays and for budget
    authority, and the historical deflators as dated, compressed CSV snapshots;
    return the number of rows of every dataset and release (dataset, base_year,
    rows, path)."""
    now = now or _dt.datetime.now()
    deflators = deflator_history(tables.price_sheets, tables.index_base_map)
    check_anchor(deflators, refresh.target_year)
    tabled = sorted(r[0] for r in deflators.select("table_base_year").distinct().collect())
    landed = [r[0] for r in tables.load_batches.select(release_year("source_file")).distinct().collect()]
    datasets = [
        ("outlays", "base_year", landed, f"omb.{OUTLAYS}.all.releases", account_history(tables, replace(refresh, budget_type=OUTLAYS))),
        ("budget.authority", "base_year", landed, "omb.budget.authority.all.releases", account_history(tables, replace(refresh, budget_type=BUDGET_AUTHORITY))),
        ("historical.deflators", "table_base_year", tabled, f"omb.tbl.10.1.historical.deflators_FY{tabled[0]}.to.{tabled[-1]}", historical_deflators(deflators)),
    ]
    written = []
    for dataset, release, releases, name, df in datasets:
        path, counts = write_counted_by(df, release, releases, folder, name, now)
        written += [(dataset, year, rows, path) for year, rows in counts]
    return spark.createDataFrame(written, FULL_HISTORY_SCHEMA)
