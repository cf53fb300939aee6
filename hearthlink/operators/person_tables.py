"""Convert decoded data files to the person and codebook tables used for estimation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlink.functions.persons import in_module
from hearthlink.operators.modules import COMMON_COLUMNS
from hearthlink.settings import MODULES, STATA, Module, Variable
from hearthlink.sources.decoding import WideLayout
from hearthlink.sources.tables import SCHEMAS

PERSON_VARIABLES = WideLayout(
    [
        Variable(source, COMMON_COLUMNS[name])
        for m in MODULES
        for name, source in m.names.items()
    ],
    "codes",
    whole_header=True,
)


def build_person_table(records: DataFrame, module: Module) -> DataFrame:
    """Build a module's person table, right-trimming case IDs and converting blank ones to null."""
    case_id = module.names["case_id"]
    derived = {
        case_id: F.nullif(F.rtrim(case_id), F.lit("")),
        "loaded_at": F.col("landed_at"),
    }
    module_records = records.filter(in_module(module)).withColumns(derived)
    return module_records.select(StructType.fromDDL(SCHEMAS[module.table]).names)


def build_codebook_table(status: DataFrame) -> DataFrame:
    """Explode file headers into one row per variable. Only Stata files have value labels."""
    variables = status.select("*", F.inline("variables"))
    value_labels = F.when(F.col("file_format") == STATA.name, F.col("value_labels"))
    derived = {"value_labels": value_labels, "loaded_at": F.col("landed_at")}
    return variables.withColumns(derived).select(
        StructType.fromDDL(SCHEMAS["codebooks"]).names
    )
