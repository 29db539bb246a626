"""Sources and sinks: landed budget tables, header-first text CSV files,
spreadsheet workbooks and dated CSV snapshots."""

from fiscalflow.sources.tables import BudgetTables, load_budget_tables

__all__ = ["BudgetTables", "load_budget_tables"]
