"""Test data for one fictional country, where survey n covers year 2000 + n and has one household."""

from collections.abc import Iterable
from pathlib import Path

from hearthlink.settings import KEY_PARTS, MODULES
from tests.support.builders import (
    day,
    page,
    sas_file,
    stata_file,
    write_tables,
    make_zip,
)

COUNTRIES = [("NA", "Arland", "XAA", "North"), ("PR", "Province", None, "North")]
MODULE_BY_CODE = {module.code: module for module in MODULES}


def entry(survey_no: int, module: str, country: str = "NA", **overrides) -> dict:
    """Build the catalog entry for one survey module."""
    return {
        "SurveyNum": survey_no,
        "SurveyId": f"S{survey_no}",
        "FileName": f"F{survey_no}{module}DT.zip",
        "FileType": MODULE_BY_CODE[module].file_type,
        "SurveyYearLabel": str(2000 + survey_no),
        "CountryCode": country,
        "CountryName": next(name for code, name, *_ in COUNTRIES if code == country),
        **overrides,
    }


def url_line(listed: dict) -> tuple[str]:
    """Build the ``url_list`` row holding a catalog entry's download URL."""
    return (
        f"https://x.example/?Filename={listed['FileName']}&surv_id={listed['SurveyNum']}",
    )


def make_download(
    survey_no: int, module: str, sas: bool = False, weight: int = 1
) -> tuple[str, bytes]:
    """Return an archive's name and bytes. The man (line 1) and woman (line 2) pass the reading test."""
    source_names = MODULE_BY_CODE[module].names
    line_numbers = {"hhm": [1, 2], "men": [1], "wo": [2]}[module]
    values = dict(zip(KEY_PARTS, (1, 1, line_numbers)), weight=weight, test=2)
    columns = {
        source_names[name]: value
        for name, value in values.items()
        if name in source_names
    }
    stem = f"F{survey_no}{module}".upper()
    if sas:
        return f"{stem}SD.zip", make_zip({f"{stem}FL.SAS7BDAT": sas_file(columns)})
    labels = {source_names["test"]: {2: "reads"}} if "test" in source_names else {}
    content = stata_file(columns, value_labels=labels)
    return f"{stem}DT.zip", make_zip(
        {f"{stem}FL.DTA": content, "guide.pdf": stem.encode()}
    )


def broken(survey_no: int, module: str) -> tuple[str, bytes]:
    """Return a corrupt download: an HTML error page saved under an archive's name."""
    return f"F{survey_no}{module}DT.zip", b"<html>"


def make_landed_rows(
    downloads: Iterable[tuple[str, bytes]], first_id: int = 1
) -> list[tuple]:
    """Build ``landed_archives`` rows with sequential IDs and timestamps one day apart."""
    return [
        (n, name, day(n), content)
        for n, (name, content) in enumerate(downloads, first_id)
    ]


def write_survey_tables(
    folder: Path, n_surveys: int, downloads: Iterable, **tables
) -> str:
    """Write input tables whose catalog lists all three modules for surveys 1 to ``n_surveys``."""
    entries = [
        entry(n, module) for n in range(1, n_surveys + 1) for module in MODULE_BY_CODE
    ]
    return write_tables(
        folder,
        country_dim=[("XAA", "Arland")],
        catalog_countries=COUNTRIES,
        catalog_pages=[(1, day(0), page(*entries))],
        url_list=map(url_line, entries),
        landed_archives=make_landed_rows(downloads),
        **tables,
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for detecting changes to a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
