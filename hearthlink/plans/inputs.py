"""Input tables and the lazy derived views shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthlink.operators.archives import with_source_file_hash
from hearthlink.operators.catalog import get_distinct_files
from hearthlink.operators.citations import (
    get_cited_periods,
    lenient_citations,
    strict_citations,
    with_country_code,
)
from hearthlink.operators.downloads import DownloadRegistry
from hearthlink.operators.manifest import needed_files, with_storage_keys
from hearthlink.operators.modules import harmonize, union_modules
from hearthlink.operators.periods import add_proposed_overrides
from hearthlink.operators.reconcile import uncovered
from hearthlink.relational import repartition_small_scan
from hearthlink.settings import DEFAULTS, INTERVIEW_MODULES, MEMBERS, Settings
from hearthlink.sources.catalog_pages import catalog_entries
from hearthlink.sources.tables import read_table
from hearthlink.sources.url_list import parse_urls


@dataclass
class Inputs:
    """Lazy input DataFrames. Each accessor builds a query plan without triggering a Spark job."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def pages(self) -> DataFrame:
        """The catalog pages, repartitioned for parallel parsing."""
        return repartition_small_scan(self.table("catalog_pages"), "page_id")

    @cached_property
    def entries(self) -> DataFrame:
        """The entries parsed from all valid catalog pages."""
        return catalog_entries(self.pages.select("page_id", "body"))

    @cached_property
    def urls(self) -> DataFrame:
        """The parsed URLs from the download list."""
        return parse_urls(self.table("url_list"))

    @cached_property
    def catalog(self) -> DataFrame:
        """The distinct downloadable files."""
        return get_distinct_files(
            self.entries, self.urls, self.table("catalog_countries")
        )

    @cached_property
    def citations(self) -> DataFrame:
        """The submission rows that cite a survey under strict parsing."""
        settings = self.settings
        return strict_citations(
            self.table("submissions"), settings.marker, settings.aliases
        )

    @cached_property
    def lenient_citations(self) -> DataFrame:
        """The submission rows that cite a survey under lenient parsing, with country codes."""
        settings = self.settings
        citations = lenient_citations(
            self.table("submissions"), settings.marker, settings.aliases
        )
        return with_country_code(citations, self.table("country_dim"))

    @cached_property
    def held(self) -> DataFrame:
        """The distinct cited (country, period) pairs."""
        return get_cited_periods(self.citations, self.table("country_dim"))

    @cached_property
    def overrides(self) -> DataFrame:
        """The label match overrides, including proposed matches if ``pair_overlaps`` is set."""
        manual_overrides = self.table("match_overrides")
        if self.settings.pair_overlaps:
            return add_proposed_overrides(manual_overrides, self.held, self.catalog)
        return manual_overrides

    @cached_property
    def uncovered_files(self) -> DataFrame:
        """The catalog rows with no matching citation."""
        return uncovered(self.catalog, self.held, self.overrides)

    @cached_property
    def manifest(self) -> DataFrame:
        """The files for all coverage gaps, with their storage keys."""
        return with_storage_keys(self.uncovered_files, self.settings.modules)

    @cached_property
    def needed_files(self) -> DataFrame:
        """The manifest files required for ingestion, one row per file."""
        return needed_files(self.manifest)

    @cached_property
    def archives(self) -> DataFrame:
        """The landed archives, read from the download registry if it exists."""
        registry = DownloadRegistry(self.spark, self.data_dir)
        if registry.exists():
            return registry.archives()
        return with_source_file_hash(self.table("landed_archives"))

    @cached_property
    def module_tables(self) -> dict[str, DataFrame]:
        """The person tables keyed by module code, with their source column names."""
        return {
            module.code: self.table(module.table) for module in self.settings.modules
        }

    @cached_property
    def persons(self) -> DataFrame:
        """The harmonized rows of all modules."""
        return union_modules(self.module_tables, self.settings.modules)

    @cached_property
    def members(self) -> DataFrame:
        """The harmonized rows of the household roster."""
        return harmonize(self.table(MEMBERS.table), MEMBERS)

    @cached_property
    def interviews(self) -> DataFrame:
        """The harmonized rows of the women's and men's modules."""
        tables = {module.code: self.table(module.table) for module in INTERVIEW_MODULES}
        return union_modules(tables, INTERVIEW_MODULES)
