"""Data quality checks on the person key across modules. All inputs must be harmonized."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.bits import fingerprint
from hearthlink.functions.persons import (
    has_complete_key,
    in_module,
    interviewed_sex,
    is_eligible,
    known_age,
    known_schooling,
    known_sex,
    line_bit_mask,
    line_word,
    line_bitmap_where,
)
from hearthlink.operators.modules import COMMON_COLUMNS, RECORD_KEY
from hearthlink.relational import any_of, lookup_join
from hearthlink.session import small_tasks
from hearthlink.settings import (
    AGE_TOLERANCE,
    CLUSTER_KEY,
    HOUSEHOLD_KEY,
    INTERVIEW_MODULES,
    KEY_PARTS,
    MEMBERS,
    MODULES,
    PERSON_KEY,
)
from hearthlink.storage.scratch import materialize

ROW_COUNT_COLUMNS = [f"n_{module.code}" for module in MODULES]

# The right-aligned fields of a case id, as (key column, parsed column, start position, width).
# Member ids end after the household field.
CASE_ID_FIELDS = (
    ("cluster_no", "id_cluster", 1, 8),
    ("household_no", "id_household", 9, 4),
    ("line_no", "id_line", 13, 3),
)
MEMBER_ID_WIDTH, INTERVIEW_ID_WIDTH = 12, 15


def row_count_aggs() -> list[Column]:
    """Return one row count aggregate per module."""
    return [
        F.count_if(in_module(module)).alias(name)
        for module, name in zip(MODULES, ROW_COUNT_COLUMNS)
    ]


def _n_linked_rows() -> Column:
    return math.prod(F.greatest(name, F.lit(1)) for name in ROW_COUNT_COLUMNS)


def count_module_combinations(persons: DataFrame) -> DataFrame:
    """Count each survey's persons by the combination of modules they appear in."""
    present_modules = [
        F.when(F.col(name) > 0, module.code)
        for module, name in zip(MODULES, ROW_COUNT_COLUMNS)
    ]
    survey_total = F.sum("n_persons").over(Window.partitionBy("survey_id"))
    patterns = (
        persons.groupBy(PERSON_KEY)
        .agg(*row_count_aggs())
        .groupBy("survey_id", F.concat_ws("+", *present_modules).alias("pattern"))
        .agg(
            F.count("*").alias("n_persons"),
            F.sum(_n_linked_rows()).alias("n_linked_rows"),
        )
        .withColumn("person_share", F.col("n_persons") / survey_total)
    )
    with small_tasks(persons.sparkSession, persons):
        return materialize(patterns, "patterns")


def repeated_keys(persons: DataFrame) -> DataFrame:
    """Find keys duplicated within a module and flag duplicates with conflicting values.

    Rows are compared by a 64-bit hash of their values, so the values themselves aren't shuffled.
    """
    row_hash = fingerprint(*(name for name in COMMON_COLUMNS if name not in KEY_PARTS))
    module_hashes = [F.when(in_module(module), F.col("content")) for module in MODULES]
    has_conflict = any_of(
        ~F.min(hash_col).eqNullSafe(F.max(hash_col)) for hash_col in module_hashes
    )
    duplicates = (
        persons.withColumn("content", row_hash)
        .groupBy(PERSON_KEY)
        .agg(*row_count_aggs(), has_conflict.alias("conflicting"))
        .filter(F.greatest(*ROW_COUNT_COLUMNS) > 1)
        .select(
            *PERSON_KEY,
            *ROW_COUNT_COLUMNS,
            _n_linked_rows().alias("n_linked_rows"),
            "conflicting",
        )
    )
    with small_tasks(persons.sparkSession, persons):
        return materialize(duplicates, "repeated-keys")


def find_unmatched_rows(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the rows whose person key is incomplete or has no match in ``reference``."""
    bitmaps = reference.groupBy(*HOUSEHOLD_KEY, line_word()).agg(
        F.bit_or(line_bit_mask()).alias("lines")
    )
    joined = lookup_join(
        df.select("*", line_word()),
        bitmaps.hint("merge"),
        [*HOUSEHOLD_KEY, "line_word"],
        "left",
    )
    matched_bit = F.coalesce(F.col("lines").bitwiseAND(line_bit_mask()), F.lit(0))
    return joined.filter(matched_bit == 0).select(df.columns)


def orphans(interviews: DataFrame, members: DataFrame) -> DataFrame:
    """Return interview keys with no matching member, and the key level where each match fails."""
    orphan_keys = (
        find_unmatched_rows(interviews, members)
        .groupBy(RECORD_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    key_levels = {
        "no_survey": members.select("survey_id").distinct(),
        "no_cluster": members.select(CLUSTER_KEY).distinct(),
        "no_household": members.select(HOUSEHOLD_KEY).distinct().hint("merge"),
    }
    reason = F.when(~has_complete_key(), "incomplete_key")
    for name, member_keys in key_levels.items():
        orphan_keys = lookup_join(
            orphan_keys,
            member_keys.withColumn(name, F.lit(False)),
            member_keys.columns,
            "left",
        )
        reason = reason.when(F.col(name).isNull(), name)
    return orphan_keys.select(
        *RECORD_KEY, "n_rows", reason.otherwise("no_line").alias("reason")
    )


def parse_case_id() -> dict[str, Column]:
    """Parse ``case_id`` into its key parts, which are all null if the id is malformed."""
    width = F.when(in_module(MEMBERS), MEMBER_ID_WIDTH).otherwise(INTERVIEW_ID_WIDTH)
    padded = F.lpad("case_id", width, F.lit(" "))
    parts, is_valid = {}, F.length("case_id") <= width
    for key, _, start, length in CASE_ID_FIELDS:
        field = F.substring(padded, start, length)
        parts[key] = F.when(width > start, field.try_cast("bigint"))
        is_valid &= (width < start) | field.rlike(r"^ *[0-9]+\z")
    return {key: F.when(is_valid, part) for key, part in parts.items()}


def find_case_id_discrepancies(persons: DataFrame) -> DataFrame:
    """Find rows whose case id supplies a missing key part or conflicts with the key columns."""
    parsed_names = {key: name for key, name, *_ in CASE_ID_FIELDS}
    parsed = {parsed_names[key]: part for key, part in parse_case_id().items()}
    mismatched = (F.col(key) != F.col(name) for key, name in parsed_names.items())
    fillable = (
        F.col(key).isNull() & F.col(name).isNotNull()
        for key, name in parsed_names.items()
    )
    finding = F.when(any_of(mismatched), "conflict").when(any_of(fillable), "filled")
    # Use a generator instead of a projection so that filter pushdown doesn't re-parse the case id.
    parsed_columns = F.inline(
        F.array(F.struct(*(part.alias(name) for name, part in parsed.items())))
    )
    findings = persons.select(*RECORD_KEY, parsed_columns).withColumn(
        "finding", finding
    )
    return findings.dropna(subset="finding")


def find_attribute_conflicts(interviews: DataFrame, members: DataFrame) -> DataFrame:
    """Find distinct sex, age and schooling conflicts between interview and member records."""

    def select_attributes(
        df: DataFrame, prefix: str, sex: Column, *extra_columns: str
    ) -> DataFrame:
        attributes = {"sex": sex, "age": known_age(), "schooling": known_schooling()}
        values = [value.alias(f"{prefix}_{name}") for name, value in attributes.items()]
        return (
            df.filter(has_complete_key())
            .select(*PERSON_KEY, *extra_columns, *values)
            .distinct()
        )

    tolerances = {"sex": 0, "age": AGE_TOLERANCE, "schooling": 0}
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"member_{name}").alias("member_value"),
            F.col(f"interview_{name}").alias("interview_value"),
            F.lit(tolerance).alias("tolerance"),
        )
        for name, tolerance in tolerances.items()
    ]
    abs_diff = F.abs(F.col("member_value").cast("bigint") - F.col("interview_value"))
    conflicts = (
        select_attributes(interviews, "interview", interviewed_sex(), "module")
        .join(
            select_attributes(members, "member", known_sex()).hint("merge"), PERSON_KEY
        )
        .select(*RECORD_KEY, F.inline(F.array(*comparisons)))
        .filter(abs_diff > F.col("tolerance"))
        .drop("tolerance")
        .distinct()
    )
    with small_tasks(members.sparkSession, interviews, members):
        return materialize(conflicts, "conflicts")


def compute_response_rates(persons: DataFrame) -> DataFrame:
    """Compute the share of eligible members interviewed, for each module present in a survey."""
    is_valid_member = in_module(MEMBERS) & has_complete_key()
    module_aggs = [
        F.struct(
            F.lit(module.code).alias("module"),
            line_bitmap_where(is_valid_member & is_eligible(module)).alias("eligible"),
            line_bitmap_where(in_module(module)).alias("seen"),
            F.bool_or(in_module(module)).alias("has_rows"),
        )
        for module in INTERVIEW_MODULES
    ]
    return (
        persons.groupBy(*HOUSEHOLD_KEY, line_word())
        .agg(F.array(*module_aggs).alias("modules"))
        .select("survey_id", F.inline("modules"))
        .groupBy("survey_id", "module")
        .agg(
            F.sum(F.bit_count("eligible")).alias("n_eligible"),
            F.sum(F.bit_count(F.col("eligible").bitwiseAND(F.col("seen")))).alias(
                "n_interviewed"
            ),
            F.bool_or("has_rows").alias("has_rows"),
        )
        .filter(F.col("has_rows") & (F.col("n_eligible") > 0))
        .drop("has_rows")
        .withColumn("response_rate", F.col("n_interviewed") / F.col("n_eligible"))
    )
