"""Detect value label drift across surveys and harmonize labels into common categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.text import normalize_nfc, lookup, normalize_whitespace
from hearthlink.relational import cube_within, lookup_join
from hearthlink.settings import MODULES
from hearthlink.storage.scratch import materialize


def _most_frequent(label_col: str, *count_cols: str) -> Column:
    return F.min(F.struct(*(-F.col(name) for name in count_cols), label_col))[label_col]


def _explode_value_labels(codebooks: DataFrame) -> DataFrame:
    var_name = F.lower("var_name").alias("var_name")
    return codebooks.select("survey_id", var_name, F.inline("value_labels")).dropna()


def detect_label_drift(codebooks: DataFrame) -> DataFrame:
    """For codes with multiple labels, count the surveys per label and flag the most common one."""
    usage = (
        _explode_value_labels(codebooks)
        .groupBy("var_name", "code", F.trim(F.lower("label")).alias("value_label"))
        .agg(F.count_distinct("survey_id").alias("n_surveys"))
    )
    drifted_codes = (
        usage.groupBy("var_name", "code")
        .agg(
            F.count("*").alias("n"),
            _most_frequent("value_label", "n_surveys").alias("commonest"),
        )
        .filter(F.col("n") > 1)
    )
    return lookup_join(usage, drifted_codes, ["var_name", "code"]).select(
        *usage.columns,
        (F.col("value_label") == F.col("commonest")).alias("is_commonest"),
    )


def build_answer_categories(codebooks: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Map each variable's raw value labels to categories shared across surveys.

    Labels are equivalent if surveys assign them to the same code of the same question, regardless
    of module or language. Each label is linked to its most frequent code and to any other code with
    at least ``min_share`` of that support. The threshold stops a few differently coded surveys from
    merging unrelated categories. A label such as "not tested" that regularly covers two codes does
    merge them, because labelled output can't distinguish them.

    ``category_code`` is the lowest code in the category. The category is named after the label that
    covers the most codes, with ties broken by frequency. ``own_code`` preserves the specific code
    of a label linked to only one code, and ``n_surveys`` counts the surveys that use the label.
    """
    usage = materialize(_get_label_usage(codebooks), "label-uses")
    label_key = ["question", "wording"]
    support = (
        usage.dropna()
        .groupBy(*label_key, "code")
        .agg(F.sum("n_surveys").alias("support"))
    )
    thresholds = support.groupBy(label_key).agg(
        (min_share * F.max("support")).alias("enough")
    )
    edges = support.join(thresholds, label_key).filter(
        F.col("support") >= F.col("enough")
    )
    labels = usage.filter(F.col("code").isNull())
    categorized = labels.join(
        _find_connected_components(edges.select(*label_key, "code")), label_key
    )

    category_key = ["question", "category_code"]
    category_names = (
        categorized.groupBy(*category_key, "wording", "n_codes")
        .agg(F.sum("n_surveys").alias("n"))
        .groupBy(category_key)
        .agg(_most_frequent("wording", "n_codes", "n").alias("category"))
    )
    return lookup_join(categorized, category_names, category_key).select(
        "var_name",
        F.col("label").alias("value_label"),
        *category_key,
        "category",
        "own_code",
        "n_surveys",
    )


def _get_label_usage(codebooks: DataFrame) -> DataFrame:
    """Count surveys per variable, label and code. A null code marks the count across all codes."""
    questions = {
        source: common for module in MODULES for common, source in module.names.items()
    }
    return (
        cube_within(_explode_value_labels(codebooks), ["var_name", "label"], ["code"])
        .agg(F.count_distinct("survey_id").alias("n_surveys"))
        .withColumn(
            "question", F.coalesce(lookup(F.col("var_name"), questions), "var_name")
        )
        .withColumn(
            "wording", F.lower(normalize_whitespace(normalize_nfc(F.col("label"))))
        )
        .filter(F.col("wording") != "")
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each label the lowest code in its connected component of the label-code graph."""

    def propagate_min(df: DataFrame, node_col: str) -> DataFrame:
        minima = df.groupBy("question", node_col).agg(
            F.min("category_code").alias("category_code")
        )
        return lookup_join(df.drop("category_code"), minima, ["question", node_col])

    components = materialize(edges.withColumn("category_code", F.col("code")), "ties")
    while True:
        bounds = components.groupBy("question", "wording").agg(
            F.min("category_code").alias("category_code"),
            F.max("category_code").alias("greatest"),
            F.count("*").alias("n_codes"),
            F.when(F.count("*") == 1, F.min("code")).alias("own_code"),
        )
        if bounds.filter(F.col("category_code") < F.col("greatest")).isEmpty():
            return bounds.drop("greatest")
        components = materialize(
            propagate_min(propagate_min(components, "wording"), "code"), "ties"
        )
