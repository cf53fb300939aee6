"""Harmonize the modules' person tables to a common schema."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.relational import greatest_by, union_all
from hearthlink.settings import KEY_PARTS, Module, Variable

COMMON_COLUMNS = {
    "cluster_no": "bigint",
    "household_no": "bigint",
    "line_no": "bigint",
    "case_id": "string",
    "weight": "bigint",
    "region": "int",
    "residence": "int",
    "sex": "int",
    "age": "int",
    "schooling": "int",
    "mother_line": "bigint",
    "claim": "int",
    "test": "int",
    "course": "int",
}
RECORD_KEY = ["survey_id", "module", *KEY_PARTS]
LITERACY_RECORD_COLUMNS = [*RECORD_KEY, "case_id", "weight", "claim", "test", "course"]


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any differ only in case."""
    lowercased = [name.lower() for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(lowercased).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"columns differ only in case: {', '.join(duplicates)}")
    return df if lowercased == df.columns else df.toDF(*lowercased)


def project_variables(
    df: DataFrame, variables: Sequence[Variable], *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns`` and cast ``variables``, ignoring case; absent variables are null."""
    df = lowercase_column_names(df)
    available_columns = {name: F.col(name) for name in df.columns}
    columns = [
        available_columns.get(variable.name.lower(), F.lit(None))
        .cast(variable.dtype)
        .alias(variable.name)
        for variable in variables
    ]
    return df.select(*extra_columns, *columns)


def standardize_module_keys(df: DataFrame, module: Module) -> DataFrame:
    """Select a module's ingested variables, renaming its key columns to the common names."""
    projected = project_variables(df, module.variables, "survey_id")
    keys = [F.col(module.names[part]).alias(part) for part in KEY_PARTS]
    return projected.select(
        "survey_id", *keys, *(variable.name for variable in module.payload)
    )


def harmonize(df: DataFrame, module: Module, survey: str = "survey_id") -> DataFrame:
    """Conform a module's rows to the common schema, filling missing columns with null."""
    df = lowercase_column_names(df)
    available_columns = set(df.columns)
    sources = {
        name: f"`{source}`"
        for name, source in module.names.items()
        if source.lower() in available_columns
    }
    return df.withColumn("module", F.lit(module.code)).selectExpr(
        survey,
        "module",
        *(
            f"CAST({sources.get(n, 'NULL')} AS {t}) AS {n}"
            for n, t in COMMON_COLUMNS.items()
        ),
        (
            "loaded_at"
            if "loaded_at" in available_columns
            else "CAST(NULL AS timestamp) AS loaded_at"
        ),
    )


def union_modules(
    tables: Mapping[str, DataFrame], modules: Sequence[Module]
) -> DataFrame:
    """Harmonize and union the given modules. ``tables`` is keyed by module code."""
    return union_all(harmonize(tables[module.code], module) for module in modules)


def count_modules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and codes of the modules that have rows for each survey."""
    tagged = [
        t.select("survey_id", F.lit(code).alias("module")) for code, t in tables.items()
    ]
    present_modules = F.array_compact(
        F.array(*(F.when(F.bool_or(F.col("module") == code), code) for code in tables))
    )
    return (
        union_all(tagged)
        .groupBy("survey_id")
        .agg(
            F.size(present_modules).alias("n_modules"),
            F.array_join(present_modules, " ").alias("modules"),
        )
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest loaded record per person and module, breaking ties by column values."""
    order_by = ["loaded_at", "weight", "test", "claim", "course", "case_id"]
    return greatest_by(records, RECORD_KEY, order_by)
