"""Individual steps of the larger jobs, for tracing row lineage and debugging dropped rows."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions import names
from hearthlink.functions.citations import resolve_country_alias
from hearthlink.functions.urls import sas_url
from hearthlink.operators import (
    attempts,
    catalog,
    citations,
    manifest,
    modules,
    reconcile,
)
from hearthlink.operators.archives import classified_members
from hearthlink.operators.ingest import compute_survey_states
from hearthlink.operators.linkage import join_modules
from hearthlink.operators.reading import read_files
from hearthlink.plans.codebooks import ENTRY
from hearthlink.plans.inputs import Inputs
from hearthlink.plans.persons import SECOND_QUARTER, load_batch_filters
from hearthlink.relational import lookup_join, union_all
from hearthlink.settings import (
    DEFAULTS,
    KEY_PARTS,
    MODULES,
    PERSON_KEY,
    SAS,
    STATA,
    Settings,
)
from hearthlink.sources.landing import land_archives, list_visible_files
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.url_list import parse_urls, read_url_list, write_url_list
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.dictionary import merge_entries
from hearthlink.storage.scratch import new_scratch_dir
from hearthlink.storage.survey_folders import SurveyFolders

# Building the catalog


def scan_url_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the download list to ``url_list`` as text and read back its non-blank lines."""
    path = f"{out_dir or new_scratch_dir(spark, 'step')}/url_list"
    write_url_list(Inputs(spark, data_dir).table("url_list"), path)
    return parse_urls(read_url_list(spark, path, line_end="\n")).select("url")


def extract_url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the survey number and file name from each URL that has both."""
    return Inputs(spark, data_dir).urls.filter("usable").drop("usable")


def normalize_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog entries and URLs per normalized (cast and upper-cased) join key."""
    inputs = Inputs(spark, data_dir)
    return (
        union_all([inputs.entries, inputs.urls])
        .groupBy(catalog.FILE_KEY)
        .agg(F.count("entry_no").alias("n_entries"), F.count("url").alias("n_lines"))
    )


def join_catalog_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalog entries to download URLs, returning one row per match."""
    inputs = Inputs(spark, data_dir)
    joined = catalog.join_urls(inputs.entries, inputs.urls)
    return joined.select("page_id", "entry_no", *catalog.FILE_KEY, "url")


def join_catalog_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that match the publisher's country list on code and name."""
    inputs = Inputs(spark, data_dir)
    joined = catalog.join_countries(inputs.entries, inputs.table("catalog_countries"))
    return joined.select("page_id", "entry_no", *catalog.COUNTRY_KEY, "iso3")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog projected to the eight columns used downstream and deduplicated."""
    return Inputs(spark, data_dir).catalog


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country and period pairs in the catalog."""
    return catalog.get_published_periods(Inputs(spark, data_dir).catalog)


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all catalog entries to ``catalog_entries`` as CSV and read them back."""
    path = f"{out_dir or new_scratch_dir(spark, 'step')}/catalog_entries"
    return publish_csv(Inputs(spark, data_dir).entries, path)


# Reading the submission


def scan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV copy to ``submission`` and read back ``row_no`` and ``note`` by column name."""
    path = f"{out_dir or new_scratch_dir(spark, 'step')}/submission"
    write_csv(Inputs(spark, data_dir).table("submissions"), path)
    return read_sheet(spark, path, "row_no bigint, note string")


def extract_citations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each cited country and period with the strict pattern, without resolving aliases."""
    notes = Inputs(spark, data_dir).table("submissions")
    raw_citations = citations.strict_citations(notes, settings.marker, aliases={})
    return raw_citations.select("row_no", *citations.CITATION_KEY)


def recode_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve country aliases and count the notes for each cited name."""
    official_name = resolve_country_alias(F.col("country_name"), settings.aliases)
    return (
        extract_citations(spark, data_dir, settings)
        .groupBy(
            F.col("country_name").alias("cited_name"),
            official_name.alias("country_name"),
        )
        .agg(F.count("*").alias("n_notes"))
    )


def lookup_country_code(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the country code to each strict citation, or null if it isn't in ``country_dim``."""
    inputs = Inputs(spark, data_dir, settings)
    enriched = citations.with_country_code(
        inputs.citations, inputs.table("country_dim")
    )
    return enriched.select("row_no", *citations.CITATION_KEY, "iso3")


# Finding coverage gaps


def reconcile_outer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the review sheet of cited and published periods without writing it."""
    inputs = Inputs(spark, data_dir, settings)
    return reconcile.review_sheet(
        inputs.held, catalog.get_published_periods(inputs.catalog)
    )


def filter_nulls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unreviewed sheet's gaps: rows with a code and a period but no cited label."""
    return reconcile.find_sheet_gaps(
        reconcile_outer(spark, data_dir, settings)
    ).dropna()


def coverage_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the published periods with no matching citation after applying overrides."""
    inputs = Inputs(spark, data_dir, settings)
    published = catalog.get_published_periods(inputs.catalog)
    return reconcile.uncovered(published, inputs.held, inputs.overrides)


def expand_gaps_to_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalog rows for coverage gaps that have a country code and a period."""
    gaps = coverage_gaps(spark, data_dir, settings)
    return manifest.get_gap_files(Inputs(spark, data_dir).catalog, gaps)


def classify_module(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each catalog row's file type to a module, or null if the type isn't ingested."""
    module = names.module_code(F.col("file_type"), settings.modules).alias("module")
    return Inputs(spark, data_dir).catalog.select(
        "survey_id", "file_name", "file_type", module
    )


def derive_storage_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the directory keys and extracted data file path for each required file."""
    survey_key = F.col("survey_key")
    module = F.col("module")
    data_file = names.data_file_name(F.col("file_name"), STATA)
    return Inputs(spark, data_dir, settings).needed_files.select(
        "file_name",
        survey_key,
        names.module_key(survey_key, module).alias("module_key"),
        names.tree_path(survey_key, module, data_file).alias("file_path"),
    )


def rewrite_format_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each catalog row's Stata and SAS data file names, and its SAS archive name and URL."""
    file_name = F.col("file_name")
    return Inputs(spark, data_dir).catalog.select(
        file_name,
        names.data_file_name(file_name, STATA).alias("stata_file"),
        names.archive_name(file_name, SAS).alias("sas_archive"),
        names.data_file_name(file_name, SAS).alias("sas_file"),
        sas_url(F.col("url")).alias("sas_url"),
    )


def select_retry_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all manifest rows for surveys with a failed Stata read, before renaming for SAS."""
    inputs = Inputs(spark, data_dir, settings)
    return manifest.filter_by_surveys(
        inputs.manifest, attempts.find_stata_failures(inputs.table("read_log"))
    )


# Inspecting the archives


def scan_file_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archives to ``landing`` and list each file's path and size."""
    landing_dir = f"{out_dir or new_scratch_dir(spark, 'step')}/landing"
    land_archives(Inputs(spark, data_dir).table("landed_archives"), landing_dir)
    return list_visible_files(spark, landing_dir).select("file_path", "n_bytes")


def classify_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members and bytes of each intact archive by file role and data format."""
    return (
        classified_members(Inputs(spark, data_dir).archives)
        .filter("intact")
        .groupBy("archive_id", "file_role", "data_format")
        .agg(F.count("*").alias("n_members"), F.sum("n_bytes").alias("n_bytes"))
    )


# Linking the modules


def select_variables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the configured variables and union all modules, with null for missing variables."""
    dfs = Inputs(spark, data_dir, settings).module_tables.values()
    return union_all(
        modules.project_variables(df, settings.variables, "survey_id") for df in dfs
    )


def harmonize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's module and person key with standardized column names."""
    return Inputs(spark, data_dir).persons.select("survey_id", "module", *KEY_PARTS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the linkage inputs by column name, allowing the module schemas to differ."""
    return union_all(_load_keyed_modules(Inputs(spark, data_dir)).values())


def linkable_surveys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the surveys in the manifest that have enough readable Stata files for linkage."""
    inputs = Inputs(spark, data_dir, settings)
    result = read_files(
        inputs.needed_files, inputs.archives, STATA, settings.variables, "none"
    )
    linkable = compute_survey_states(result.status, settings.min_modules).dropna(
        subset="source_format"
    )
    return linkable.select("survey_key", "n_files", "n_read")


def link_modules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Full outer join all modules, including single-module surveys, without writing output."""
    return join_modules(
        _load_keyed_modules(Inputs(spark, data_dir, settings)), PERSON_KEY
    )


def sink_per_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the interviews to ``interviews`` as CSV partitioned by survey and read them back."""
    interviews = Inputs(spark, data_dir).interviews.select(
        modules.LITERACY_RECORD_COLUMNS
    )
    path = f"{out_dir or new_scratch_dir(spark, 'step')}/interviews"
    folders = SurveyFolders(spark, path, interviews.schema, "survey_id")
    folders.replace(interviews)
    return folders.read()


def _load_keyed_modules(inputs: Inputs) -> dict[str, DataFrame]:
    tables = inputs.module_tables
    return {
        m.code: modules.standardize_module_keys(tables[m.code], m)
        for m in inputs.settings.modules
    }


# Maintaining the data dictionary


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads per survey and file type, pivoted to one column per literacy variable.

    Variable name casing differs between files. Each case variant is pivoted separately, and the
    column names are lower-cased so that the results can be unioned.
    """
    var_names = [variable.name for variable in DEFAULTS.variables]
    loads = (
        Inputs(spark, data_dir)
        .table("codebooks")
        .filter(F.lower("var_name").isin(var_names))
    )
    by_variable = loads.groupBy(F.lower("var_name")).agg(F.collect_set("var_name"))
    variants = {name: [name] for name in var_names} | dict(by_variable.collect())
    by_file = loads.groupBy("survey_id", "file_type")
    pivot_cols = (
        [*filter(None, cols)] for cols in zip_longest(*map(sorted, variants.values()))
    )
    dfs = [
        modules.lowercase_column_names(by_file.pivot("var_name", cols).count())
        for cols in pivot_cols
    ]
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in dfs[0].columns[2:]
    ]
    return union_all(dfs).groupBy("survey_id", "file_type").agg(*totals)


def tag_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag distinct codebook entries with their module and the catalog's country and period."""
    inputs = Inputs(spark, data_dir)
    entries = inputs.table("codebooks").select(ENTRY).distinct()
    entries = entries.withColumn(
        "module", names.module_code(F.col("file_type"), MODULES)
    )
    surveys = catalog.get_survey_periods(inputs.catalog).drop("start_year")
    return lookup_join(entries, surveys, ["survey_id"], "left")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate both codebook batches without writing to the dictionary."""
    codebooks = Inputs(spark, data_dir).table("codebooks")
    batches = (
        codebooks.filter(cond).select(ENTRY)
        for cond in load_batch_filters(SECOND_QUARTER)
    )
    return union_all(batches).distinct()


def sink_merge_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the first codebook batch into ``codebook_entries``, then merge all entries."""
    codebooks = Inputs(spark, data_dir).table("codebooks")
    path = f"{out_dir or new_scratch_dir(spark, 'step')}/codebook_entries"
    merge_entries(
        codebooks.filter(load_batch_filters(SECOND_QUARTER)[0]).select(ENTRY), path
    )
    return merge_entries(codebooks.select(ENTRY), path)
