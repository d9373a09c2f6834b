"""Jobs over the column-mapping catalogue: audits, summary, lineage and mapping-file validation."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimload.operators.load_order import load_order
from dimload.operators.mappings import audit_mappings, audit_summary, issues, trace_lineage, warnings
from dimload.plans.inputs import read_input
from dimload.sources.tables import reload_table

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("mapping_id", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("transformation_rule", T.StringType()),
        T.StructField("validation_name", T.StringType()),
        T.StructField("transformation_name", T.StringType()),
        T.StructField("is_derived", T.BooleanType()),
    ]
)
AUDIT_COLUMNS = ["mapping_id", "source_table", "source_column", "target_table", "target_column"]

Validation = namedtuple("Validation", ["rows_with_issues", "summary"])


def audit_mapping_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking issues of every mapping: missing parts and implausible types for the column name."""
    return read_input(spark, folder, "column_mappings").select("mapping_id", issues().alias("issues"))


def audit_mapping_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Review warnings of every mapping: complex rules, database-only functions, awkward target names,
    derived columns without a rule."""
    return read_input(spark, folder, "column_mappings").select("mapping_id", warnings().alias("warnings"))


def audit_column_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Every mapping with its issues, warnings and review flag; no row is dropped."""
    audited = audit_mappings(read_input(spark, folder, "column_mappings"))
    return audited.select(*AUDIT_COLUMNS, "issues", "warnings", "requires_review")


def audit_mapping_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the catalogue audit: mappings with findings, issues, warnings and reviews needed."""
    return audit_summary(audit_mappings(read_input(spark, folder, "column_mappings")))


def trace_column_lineage(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    """Every mapped column traced upstream to its origin along every branch, with the rules met."""
    return trace_lineage(read_input(spark, folder, "column_mappings"), max_depth)


def read_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated mapping file with a header naming the 11 catalogue columns (in any case of
    quoting); the header is checked against the fixed schema, so a missing column fails the job."""
    return spark.read.csv(
        path, schema=MAPPING_SCHEMA, header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST"
    )


def validate_mappings(mappings: DataFrame) -> Validation:
    """Rows with at least one issue (with their warnings and review flag) and the audit counts."""
    rows = audit_mappings(mappings, issues_only=True).select("mapping_id", "issues", "warnings", "requires_review")
    return Validation(rows, audit_summary(audit_mappings(mappings)))


def validate_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """Validate a mapping file as a command would: read it with the fixed schema, audit every row,
    publish the audit counts as ``mapping_file_audit`` and return the rows with issues."""
    result = validate_mappings(read_mapping_file(spark, path))
    reload_table(result.summary, "mapping_file_audit")
    return result.rows_with_issues


def table_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Waves in which the tables of the mapping catalogue can be loaded, with the tables caught in loops."""
    return load_order(read_input(spark, folder, "column_mappings"))
