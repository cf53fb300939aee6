"""Map answer codes to the value labels in each survey's codebook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.text import lookup
from hearthlink.operators.survey_lookups import make_survey_lookup
from hearthlink.settings import INTERVIEW_MODULES, QUESTIONS
from hearthlink.storage.scratch import materialize

ANSWER_KEY = ["survey_id", "var_name", "code"]


def question_variable(question: str) -> Column:
    """Return the variable name for ``question`` in each row's interview module."""
    return lookup(
        F.col("module"), {m.code: m.names[question] for m in INTERVIEW_MODULES}
    )


def get_latest_labels(codebooks: DataFrame) -> DataFrame:
    """Return the minimum ``value_label`` per code from the latest load of each survey question."""
    file_types = {m.names[q]: m.file_type for m in INTERVIEW_MODULES for q in QUESTIONS}
    loads = codebooks.withColumn("var_name", F.lower("var_name"))
    loads = loads.filter(F.col("file_type") == lookup(F.col("var_name"), file_types))
    latest = loads.groupBy("survey_id", "var_name").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return (
        loads.join(latest, latest.columns, "left_semi")
        .select("survey_id", "var_name", F.inline("value_labels"))
        .dropna()
        .groupBy(ANSWER_KEY)
        .agg(F.min("label").alias("value_label"))
    )


def with_answer_labels(interviews: DataFrame, codebooks: DataFrame) -> DataFrame:
    """Add ``<question>_label`` columns from the codebook, falling back to the code as a string.

    Labels are aggregated into one row of maps per survey with interviews, so one join is enough.
    """
    used_codebooks = codebooks.join(
        interviews.select("survey_id").distinct(), "survey_id", "left_semi"
    )
    by_code = F.map_from_entries(F.collect_list(F.struct("code", "value_label"))).alias(
        "by_code"
    )
    by_variable = F.map_from_entries(F.collect_list(F.struct("var_name", "by_code")))
    labels = (
        get_latest_labels(used_codebooks).groupBy("survey_id", "var_name").agg(by_code)
    )
    labels = materialize(
        labels.groupBy("survey_id").agg(by_variable.alias("labels")), "labels"
    )

    def get_label(question: str) -> Column:
        question_labels = F.try_element_at("labels", question_variable(question))
        value_label = F.try_element_at(question_labels, F.col(question).cast("bigint"))
        return F.coalesce(value_label, F.col(question).cast("string"))

    labelled = make_survey_lookup(labels, ["survey_id"], "left")(interviews)
    return labelled.withColumns(
        {f"{name}_label": get_label(name) for name in QUESTIONS}
    ).drop("labels")


def _label_or_code() -> Column:
    return F.coalesce("value_label", F.col("code").cast("string"))


def _aggregate_answers(interviews: DataFrame, **measures: Column) -> DataFrame:
    """Sum ``measures`` by survey, variable and code, including null codes.

    Pre-aggregates to reduce the number of rows to unpivot.
    """
    answers = [
        F.struct(
            question_variable(question).alias("var_name"), F.col(question).alias("code")
        )
        for question in QUESTIONS
    ]
    return (
        interviews.groupBy("survey_id", "module", *QUESTIONS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("survey_id", F.inline(F.array(*answers)), *measures)
        .groupBy(ANSWER_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def compute_answer_frequencies(
    interviews: DataFrame, codebooks: DataFrame
) -> DataFrame:
    """Compute the count, total weight and weighted share of each labelled answer per survey."""
    weighted = interviews.filter(F.col("weight") > 0)
    counts = _aggregate_answers(
        weighted, n_rows=F.count("*"), weight_sum=F.sum("weight")
    )
    counts = materialize(counts.dropna(subset="code"), "answers")
    totals = counts.groupBy("survey_id", "var_name").agg(
        F.sum("weight_sum").alias("total")
    )
    return (
        counts.join(totals, ["survey_id", "var_name"])
        .join(get_latest_labels(codebooks), ANSWER_KEY, "left")
        .select(
            *ANSWER_KEY,
            _label_or_code().alias("value_label"),
            "n_rows",
            "weight_sum",
            (F.col("weight_sum") / F.col("total")).alias("weighted_share"),
        )
    )


def compute_question_availability(
    interviews: DataFrame, codebooks: DataFrame
) -> DataFrame:
    """Count answers per survey and question, and flag whether any codebook lists the question."""
    codebook_vars = codebooks.select("survey_id", F.lower("var_name").alias("var_name"))
    question_vars = [
        module.names[question] for module in INTERVIEW_MODULES for question in QUESTIONS
    ]
    codebook_vars = codebook_vars.filter(
        F.col("var_name").isin(question_vars)
    ).distinct()
    return (
        _aggregate_answers(interviews, n=F.count("*"))
        .groupBy("survey_id", "var_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("code").isNull(), 0).otherwise(F.col("n"))).alias(
                "n_filled"
            ),
            F.count("code").alias("n_codes"),
        )
        .join(
            codebook_vars.withColumn("in_codebook", F.lit(True)),
            codebook_vars.columns,
            "left",
        )
        .fillna({"in_codebook": False})
    )
