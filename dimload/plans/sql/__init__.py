"""DuckDB SQL that states what several jobs return, used by the tests as an independent check.

The SQL reads the landing tables registered as views under their names (``sales_feed``,
``geography_feed`` ...). Shared common table expressions live in files starting with ``_``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# For each statement, the shared parts it builds on, in order.
_PARTS = {
    "ods_sales": ["_sales_checked"],
    "ods_sales_rejects": ["_sales_checked"],
    "revenue_by_customer": ["_sales_checked"],
    "ods_customers": ["_sales_checked", "_geography_lookup", "_ods_customers"],
    "revenue_by_continent_year": ["_sales_checked", "_geography_lookup", "_ods_customers"],
    "customer_conflicts": ["_sales_checked", "_geography_lookup", "_ods_customers"],
    "reconciled_customers": ["_sales_checked", "_geography_lookup", "_ods_customers"],
    "ods_employees": ["_sales_checked", "_geography_lookup", "_employees_checked"],
    "ods_employee_rejects": ["_sales_checked", "_geography_lookup", "_employees_checked", "_employee_rejects"],
    "technical_rejects_log": ["_sales_checked", "_geography_lookup", "_employees_checked", "_employee_rejects"],
    "reject_summary": ["_sales_checked", "_geography_lookup", "_employees_checked", "_employee_rejects"],
    "ods_sales_by_order": ["_sales_checked"],
    "mapping_issues": ["_mapping_findings"],
    "mapping_warnings": ["_mapping_findings"],
    "audited_mappings": ["_mapping_findings"],
    "mapping_audit_summary": ["_mapping_findings"],
    "employee_dimension_as_of": ["_sales_checked", "_employee_versions"],
    "sales_by_employee_country_year": ["_sales_checked", "_employee_versions"],
    "fact_unknown_members": ["_sales_checked", "_employee_versions"],
    "warehouse_counts": ["_sales_checked", "_employee_versions"],
    "gold_fact_sales": ["_sales_checked"],
    "rejects_by_file": ["_sales_checked"],
    "employee_salary_history": ["_sales_checked", "_employee_versions"],
}


def reference_sql(name: str) -> str:
    """The full DuckDB statement ``name`` (file stem under this folder), shared parts included."""
    parts = [*_PARTS.get(name, []), name]
    return "\n".join((_HERE / f"{p}.sql").read_text() for p in parts)


def statements() -> list[str]:
    """Names of the complete statements in this folder."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
