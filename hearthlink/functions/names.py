"""Naming conventions for archives, archive members and storage directories."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.functions.text import lookup
from hearthlink.settings import DATA_FORMATS, STATA, DataFormat, Module

# Suffixes of documentation files. They are matched without a dot, and "docx" is not included.
DOCUMENT_EXTENSIONS = ("doc", "pdf")


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def join_path(base: Column, *segments: Column) -> Column:
    """Join path segments with slashes, returning null if any segment is null."""
    return F.concat(base, *(F.concat(F.lit("/"), segment) for segment in segments))


def file_role(file_name: Column) -> Column:
    """Classify a file as ``documentation`` or ``microdata`` by its suffix, ignoring case."""
    is_document = F.lower(file_name).rlike(rf"(?:{'|'.join(DOCUMENT_EXTENSIONS)})\z")
    return F.when(is_document, "documentation").when(~is_document, "microdata")


def data_format(file_name: Column) -> Column:
    """Infer a data file's format from its extension, ignoring case; null for other files."""
    return F.coalesce(
        *(
            F.when(F.lower(file_name).endswith(f.extension), f.name)
            for f in DATA_FORMATS
        )
    )


def module_code(file_type: Column, modules: Sequence[Module]) -> Column:
    """Return the code of the module whose file type matches exactly, or null."""
    return lookup(file_type, {module.file_type: module.code for module in modules})


def survey_key(iso3: Column, period_label: Column) -> Column:
    """Build the country-period key that names a survey's directory and its resume/retry unit."""
    return F.concat(iso3, F.lit("_"), period_label)


def module_key(survey: Column, module: Column) -> Column:
    """Build the name of a module's subdirectory within its survey directory."""
    return F.concat(survey, F.lit("_"), module)


def archive_name(file_name: Column, file_format: DataFormat) -> Column:
    """Return the archive name for a catalog file in the given format."""
    return F.replace(
        file_name, F.lit(STATA.archive_ending), F.lit(file_format.archive_ending)
    )


def data_file_name(file_name: Column, file_format: DataFormat) -> Column:
    """Return the name of the archived data file for a catalog file in the given format."""
    return F.replace(
        file_name, F.lit(STATA.archive_ending), F.lit(file_format.file_ending)
    )


def expected_data_file_name(archive: Column, file_format: DataFormat) -> Column:
    """Return the name of the data file expected in an archive of the given format."""
    return F.replace(
        archive, F.lit(file_format.archive_ending), F.lit(file_format.file_ending)
    )


def catalog_file_name(member_path: Column) -> Column:
    """Return the catalog file name for a data file in either format."""
    suffix_pattern = "|".join(re.escape(f.file_ending) for f in DATA_FORMATS)
    file_name = F.upper(base_name(member_path))
    return F.regexp_replace(file_name, rf"(?:{suffix_pattern})\z", STATA.archive_ending)


def tree_path(survey: Column, module: Column, file_name: Column) -> Column:
    """Build the path of an extracted file: ``<survey>/<survey>_<module>/<role>/<file_name>``."""
    return join_path(
        survey, module_key(survey, module), file_role(file_name), file_name
    )
