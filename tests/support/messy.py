"""Random input tables with low-cardinality values, so that every edge case occurs many times.

All content is synthetic test data, including the deliberately corrupted pages and files.
"""

import csv
import io
import random
from pathlib import Path

import numpy as np

from hearthlink.settings import KEY_PARTS, MEMBERS, MODULES, Module
from tests.support.builders import (
    day,
    page,
    sas_file,
    stata_file,
    write_tables,
    make_zip,
)

COUNTRY_DIM = [
    ("XAA", "Arland"),
    ("XAB", "Arlund"),
    ("XBB", "Bélmark"),
    ("XCC", "Upper Coria"),
    ("XEZ", "Ezaruli"),
    ("XNO", "Norvessa (Joined Provinces of)"),
    ("XTA", "Twinia"),
    ("XTB", "Twinia"),
]
CATALOG_COUNTRIES = [
    ("AA", "Arland", "XAA", "North"),
    ("A2", "Arland Isles", "XAA", "Isles"),
    ("NA", "Bélmark", "XBB", None),
    ("CC", "Upper Coria", "XCC", "North"),
    ("EZ", "Ezaruli", "XEZ", "South"),
    ("NO", "Norvessa", "XNO", "South"),
    ("PR", "Arland (Province)", None, "North"),
]
CATALOG_LABELS = [
    "1999-00",
    "2000",
    2003,
    "2003-04",
    "2004-06",
    "2006",
    "2010",
    "2012/13",
    "n.d.",
]
CITED_NAMES = [name for _, name in COUNTRY_DIM] + [
    "Zarulia",
    "Norvessa",
    "ARLAND",
    "Arlend",
    "Be\u0301lmark",
    "Belmrk",
    "Nowhere",
    " Arland",
]
CITED_LABELS = [
    "1999",
    "2000",
    "2003",
    "2003-04",
    "2003-2005",
    "2004–06",
    "2012/13",
    "2009-2008",
]
ANSWER_LABELS = ["reads", "Reads ", "lit à peine", "no answer", None]


class NullableRandom(random.Random):
    """Random value generator with helpers for injecting nulls."""

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def time(self):
        return day(self.randrange(0, 180, 15))


def write_messy_tables(folder: Path, seed: int) -> str:
    """Write all input tables with seeded random data and return their directory."""
    rng = NullableRandom(seed)
    entries = [
        entry
        for survey_no in range(1, 41)
        for entry in _generate_survey_entries(rng, survey_no)
    ]
    return write_tables(
        folder,
        country_dim=COUNTRY_DIM,
        catalog_countries=CATALOG_COUNTRIES,
        catalog_pages=_generate_catalog_pages(rng, entries),
        url_list=_generate_url_lines(rng, entries),
        submissions=[_generate_submission(rng, row_no) for row_no in range(1, 161)],
        match_overrides=[
            _generate_override(rng, override_id) for override_id in range(60)
        ],
        landed_archives=_generate_landed_archives(rng, entries),
        read_log=_generate_read_log(rng, entries),
        codebooks=[_generate_codebook_row(rng) for _ in range(400)],
        **{module.table: _generate_person_rows(rng, module) for module in MODULES},
        country_pages=_generate_country_pages(rng),
        raw_files=[(file_id, *_generate_raw_file(rng)) for file_id in range(60)],
    )


def _generate_survey_entries(rng: NullableRandom, survey_no: int) -> list[dict]:
    code, name, *_ = rng.choice(CATALOG_COUNTRIES)
    label = rng.maybe(rng.choice(CATALOG_LABELS), 0.03)
    return [
        {
            "SurveyNum": rng.choice(
                [survey_no] * 30 + [f"0{survey_no}", f"-{survey_no}", None]
            ),
            "SurveyId": rng.choice([f"S{survey_no}"] * 20 + [f"S{survey_no}b", None]),
            "FileName": rng.choice([str.upper, str.lower])(
                f"F{survey_no}{module.code}DT.zip"
            ),
            "FileType": rng.choice([module.file_type] * 20 + ["Dwelling Recode", None]),
            "SurveyYearLabel": label,
            "CountryCode": rng.choice([code] * 40 + ["??", None]),
            "CountryName": rng.choice([name] * 40 + [f"{name} ", None]),
            "FileSize": rng.pick(10, "20", -3, "x", 2**70),
            "Module": module.code,
        }
        for module in MODULES
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]


def _generate_catalog_pages(rng: NullableRandom, entries: list[dict]) -> list[tuple]:
    bodies = [page(*entries[start : start + 7]) for start in range(0, len(entries), 7)]
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"Error": "busy"}',
        bodies[0][:-9],
        f"{bodies[1]} x",
    ]
    return [
        (n, rng.time(), body)
        for n, body in enumerate([*bodies, *bodies[:4], *invalid_bodies])
    ]


def _generate_country_pages(rng: NullableRandom) -> list[tuple]:
    def generate_country() -> dict:
        fields = {
            "CountryCode": rng.pick("NA", "AA", "aa", "", 7),
            "CountryName": rng.pick(" Bélmark", "Arland", ""),
            rng.choice(["ISO3_CountryCode", "iso3_countrycode"]): rng.pick("XAA", ""),
            "RegionName": rng.pick("North", 3),
        }
        return dict(rng.sample(sorted(fields.items()), rng.choice([3, 4, 4])))

    bodies = [
        page(*(generate_country() for _ in range(rng.randrange(9)))) for _ in range(20)
    ]
    invalid_bodies = [None, "", "<html>", '{"Data": 1}', bodies[0][:-2]]
    return [
        (n, day(rng.randrange(3)), body)
        for n, body in enumerate([*invalid_bodies, *bodies])
    ]


def _generate_raw_file(rng: NullableRandom) -> tuple:
    strings = ["NA", "", " x ", 'a,"b"', "one\r\ntwo\n", "C:\\", '"', "é"]
    timestamps = [
        "2025-03-01T08:30:00",
        "2025-03-01T08:30:00Z",
        "2025-03-01T08:30+05:30",
        "2025-03-02",
    ]
    domains = {
        "countries": {
            "COUNTRY_ID": ["XAA", "XBB", "NA", ""],
            "COUNTRY_NAME_EN": strings,
        },
        "submission": {
            **dict.fromkeys(["row_no", "ref_year"], ["1", "2001", "", "..", "1.5"]),
            **dict.fromkeys(["indicator_code", "note"], strings),
            "obs_value": ["0.5", "1e3", "", "n/a"],
            "submitted_at": [*timestamps, "", "today", "2025-02-30T00:00:00"],
        },
    }
    file_kind = rng.choice([*domains, "urls"])
    line_end = rng.choice(["\n", "\r\n"])
    lines = rng.choices(["?surv_id=1", '# "open', "", "  ", "\t", " é"], k=8)
    if file_kind in domains:
        columns = domains[file_kind] | {"": ["0"], "checked": strings}
        names = rng.sample(sorted(columns), len(columns) - rng.choice([0, 0, 1]))
        records = [
            [rng.choice(columns[name]) for name in names] + ["more"] for _ in range(12)
        ]
        records = [
            record[: len(names) + rng.choice([0] * 6 + [1, -1, -99])]
            for record in records
        ]
        header = list(map(rng.choice([str.upper, str.lower]), names))
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        lines = [_format_csv_line(fields, quoting) for fields in [header, *records]]
    text = line_end.join(lines[: rng.choice([0, 1] + [99] * 9)]) + rng.choice(
        ["", line_end]
    )
    encoding = rng.choice(["utf-8", "utf-8-sig"] * 5 + ["latin-1", "utf-16"])
    return file_kind, day(rng.randrange(4)), text.encode(encoding)


def _format_csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_url_lines(rng: NullableRandom, entries: list[dict]) -> list[tuple]:
    lines = [
        "",
        "  ",
        "# next",
        "?surv_id=99999999999999999999&Filename=F1woDT.zip",
        "?surv_id=3",
    ]
    for stem in sorted({entry["FileName"][:-4].upper() for entry in entries}):
        survey_no = "".join(filter(str.isdigit, stem))
        for _ in range(rng.choice([0] + [1] * 12 + [2, 3])):
            host = rng.choice("ab")
            name = rng.choice([stem, stem.lower()])
            lines.append(
                f"https://{host}.example/get?Filename={name}.zip&surv_id=0{survey_no}"
            )
    return [(line,) for line in lines]


def _generate_submission(rng: NullableRandom, row_no: int) -> tuple:
    whitespace = rng.choice([" "] * 8 + ["  ", "   ", "\t", "\xa0"])
    suffix = rng.choice(
        [". Table 1", ". 15 years", ', "draft"\r\nC:\\', "; x\n", " ", "", "1"]
    )
    note = (
        f"{rng.choice(CITED_NAMES)}{whitespace}HWS {rng.choice(CITED_LABELS)}{suffix}"
    )
    note = rng.choice([note] * 12 + ["", "NA", None, " Census 2001, table 4 "])
    value = rng.pick(0.1, -0.0, 1e300, float("inf"), float("nan"))
    indicator_code = rng.pick("READ", "", "NA")
    ref_year = rng.pick(2001)
    return row_no, indicator_code, ref_year, value, note, day(rng.random() * 180)


def _generate_override(rng: NullableRandom, override_id: int) -> tuple:
    iso3 = rng.pick("XAA", "XBB", "XEZ", "XNO")
    labels = rng.pick(*CITED_LABELS, "", "HWS"), rng.pick(*map(str, CATALOG_LABELS))
    return override_id, iso3, *labels, day(rng.randrange(3))


def _generate_landed_archives(rng: NullableRandom, entries: list[dict]) -> list[tuple]:
    modules = {module.code: module for module in MODULES}
    downloads = []
    for stem, code in sorted(
        {(e["FileName"][:-6].upper(), e["Module"]) for e in entries}
    ):
        columns = _generate_file_columns(rng, modules[code])
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
            columns = rng.choice(
                [columns] * 2 + [_generate_file_columns(rng, modules[code])]
            )
            archive = _generate_archive(
                rng, f"{stem}FL.DTA", _generate_stata_file(rng, columns)
            )
            downloads += [(f"{stem}DT.zip", archive)] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.8:
            columns = rng.choice(
                [columns] * 3 + [_generate_file_columns(rng, modules[code])]
            )
            content = sas_file(columns, dict.fromkeys(list(columns)[:2], "Âge"))
            downloads.append(
                (f"{stem}SD.zip", _generate_archive(rng, f"{stem}FL.SAS7BDAT", content))
            )
    rng.shuffle(downloads)
    return [
        (archive_id, rng.choice([name, name.lower()]), rng.time(), content)
        for archive_id, (name, content) in enumerate(downloads)
    ]


def _generate_file_columns(
    rng: NullableRandom, module: Module
) -> dict[str, np.ndarray]:
    n_rows = rng.choice([0, 3, 4, 5, 6, 7])
    apply_case = rng.choice([str.upper, str.lower])
    columns = {apply_case("s901"): np.arange(n_rows, dtype=np.int16)}
    for variable in rng.sample(
        module.variables, len(module.variables) - rng.choice([0, 0, 1])
    ):
        if variable.dtype != "string":
            codes = rng.choices([0, 1, 1, 2, 2, np.nan], k=n_rows)
            columns[apply_case(variable.name)] = np.array(
                codes, rng.choice([np.float32, np.float64])
            )
        elif n_rows:
            ids = ["  1 a", *rng.choices(["  1 2", "", 'é,"', " 3 "], k=n_rows - 1)]
            columns[apply_case(variable.name)] = np.array(ids, object)
    return columns


def _generate_stata_file(rng: NullableRandom, columns: dict[str, np.ndarray]) -> bytes:
    numeric_columns = [
        name for name, values in columns.items() if values.dtype != object
    ]
    return stata_file(
        columns,
        version=rng.choice([114, 118]),
        variable_labels={name: rng.choice(["", "Durée"]) for name in columns},
        value_labels={
            n: {1: rng.choice(ANSWER_LABELS[:3]), 9: "no"}
            for n in numeric_columns[1::2]
        },
    )


def _generate_archive(rng: NullableRandom, name: str, content: bytes) -> bytes:
    members = {
        name: content,
        "read me.PDF": bytes(rng.randrange(9)),
        "docs/": b"",
        "a.docx": b"",
    }
    edge_cases = [
        b"",
        b"<html>",
        make_zip(members)[:-30],
        make_zip({**members, name: content[: len(content) // 2]}),
        make_zip({**members, name: b"garbled" * 99}),
        make_zip({f"X{name}": content}),
        make_zip(
            {name: b"outranked", f"z/{name.lower()}": content, "z/_notes é.doc": b"x"}
        ),
    ]
    return rng.choice(edge_cases + [make_zip(members)] * 24)


def _generate_read_log(rng: NullableRandom, entries: list[dict]) -> list[tuple]:
    iso3_by_code = {code: iso3 for code, _, iso3, _ in CATALOG_COUNTRIES}
    attempts = []
    for entry in entries * 3:
        survey_key = (
            f"{iso3_by_code.get(entry['CountryCode'])}_{entry['SurveyYearLabel']}"
        )
        file_format = rng.choice(["stata", "stata", "sas"])
        file_key = survey_key, entry["SurveyId"], entry["Module"], file_format
        outcome = rng.pick(0, 7), rng.choice(
            [None] * 9 + ["", "timed out", "bad\nblock"]
        )
        attempts.append(
            (len(attempts), *file_key, entry["FileName"], *outcome, rng.time())
        )
    return rng.choices(attempts, k=len(attempts))


def _generate_codebook_row(rng: NullableRandom) -> tuple:
    module = rng.choice(MODULES)
    var_name = rng.choice([str.upper, str.lower])(
        rng.choice(list(module.names.values())[-4:])
    )
    file_type = rng.choice([module] * 6 + list(MODULES)).file_type
    label_pairs = [
        rng.maybe((rng.pick(0, 1, 2), rng.choice(ANSWER_LABELS))) for _ in range(4)
    ]
    value_labels = rng.pick(label_pairs, label_pairs[:2], [])
    survey_id = rng.choice(["S1", "S2", "S3", "S4", "only a codebook"])
    var_label = rng.pick("Age", "Age ", "")
    return (
        survey_id,
        file_type,
        var_name,
        var_label,
        value_labels,
        day(rng.choice([9, 120])),
    )


def _generate_person_rows(rng: NullableRandom, module: Module) -> list[dict]:
    survey_ids = ["S1"] * 4 + [
        "S2",
        "S3",
        "S5",
        "S6",
        "",
        "a/b=c é",
        f"only {module.code}",
    ]
    rows = []
    for _ in range(900 if module is MEMBERS else 700):
        key = [
            rng.randint(1, 7),
            rng.randint(1, 3),
            rng.choice([1, 2, 3, 4, 5, 64, 130, 300]),
        ]
        case_id = f"{key[0]:8}{key[1]:4}{key[2]:3}"[: 12 if module is MEMBERS else 15]
        malformed_ids = [case_id.strip(), f"9{case_id[1:]}", f"{case_id} ", ""]
        values = {
            **{part: rng.maybe(value, 0.04) for part, value in zip(KEY_PARTS, key)},
            "case_id": rng.pick(*[case_id] * 6, *malformed_ids),
            "weight": rng.pick(
                0, -5, 1, *range(70_000, 700_000, 30_000), 1_900_000, 9_000_000
            ),
            "region": rng.pick(1, 2),
            "residence": rng.pick(1, 1, 2, 2, 2, 7),
            "sex": rng.pick(1, 1, 2, 2, 2, 9),
            "age": rng.pick(14, 15, 16, 17, 24, 25, 49, 50, 59, 60, 97, 98),
            "schooling": rng.pick(0, 1, 2, 3, 8),
            "mother_line": rng.pick(0, 0, 0, 0, -1, 1, 2, 3, 130, 300),
            "claim": rng.pick(1, 2, 3, 9),
            "test": rng.pick(0, 0, 0, 1, 2, 2, 3, None),
            "course": rng.pick(0, 1, 9, None),
        }
        row = {
            module.names[name]: value
            for name, value in values.items()
            if name in module.names
        }
        row["survey_id"] = rng.choice(survey_ids)
        for _ in range(rng.choice([1] * 9 + [2])):
            is_late = row["survey_id"] == "S2" and module is not MEMBERS
            loaded_at = (
                day(1)
                if row["survey_id"] == "S3"
                else day(100) if is_late else rng.time()
            )
            rows.append({**row, "loaded_at": loaded_at})
    return rows
