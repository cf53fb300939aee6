"""Single-machine reference implementations of the archive jobs, using loops and public pandas readers."""

import csv
import hashlib
import io
import json
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, cached_property
from itertools import product

import pandas as pd

from hearthlink.plans.gaps_sql import GAP_MANIFEST
from hearthlink.plans.progress_sql import PENDING_SURVEYS
from tests.support.compare import run_sql

JOIN_KEYS = {
    "hhm": ["hv001", "hv002", "hvidx"],
    "wo": ["v001", "v002", "v003"],
    "men": ["mv001", "mv002", "mv003"],
}
PAYLOAD_COLUMNS = {
    "hhm": ["hhid", "hv005"],
    "wo": ["caseid", "v005", "v108", "v155", "v156"],
    "men": ["mcaseid", "mv005", "mv108", "mv155", "mv156"],
}
ANSWER_COLUMNS = PAYLOAD_COLUMNS["wo"][2:] + PAYLOAD_COLUMNS["men"][2:]
LITERACY_COLUMNS = [
    name
    for m in JOIN_KEYS
    for name in (PAYLOAD_COLUMNS[m][0], *JOIN_KEYS[m], *PAYLOAD_COLUMNS[m][1:])
]
PREVIEW_COLUMNS = "hhid hv001 hv104 hv105 caseid v012 v155 mv012 mv155 s901".split()
FILE_SUFFIXES = {"stata": ("DT.ZIP", "FL.DTA"), "sas": ("SD.ZIP", "FL.SAS7BDAT")}
PERSON_COLUMNS = {
    "hhm": "hhid hv001 hv002 hvidx hv005 hv024 hv025 hv104 hv105 hv106 hv112 - - -",
    "wo": "caseid v001 v002 v003 v005 v024 v025 - v012 v106 - v108 v155 v156",
    "men": "mcaseid mv001 mv002 mv003 mv005 mv024 mv025 - mv012 mv106 - mv108 mv155 mv156",
}
CLAIM_SCORES = {1: 1, 2: 1, 3: 0}
TEST_SCORES = {0: 0, 1: 1, 2: 1}


@dataclass
class DataFile:
    outcome: str
    file_format: str
    archive_id: int | None = None
    records: list[dict] = field(default_factory=list)
    labels: dict = field(default_factory=dict)
    codes: dict = field(default_factory=dict)
    table: pd.DataFrame = field(default_factory=pd.DataFrame)

    @property
    def is_read(self) -> bool:
        return self.outcome == "read"

    def values(self, record: dict, names: list[str]) -> tuple:
        value_labels = {name.lower(): labels for name, labels in self.codes.items()}
        return tuple(
            (
                value_labels.get(name, {}).get(value, str(value))
                if (value := record.get(name)) is not None and name in ANSWER_COLUMNS
                else value
            )
            for name in names
        )


@cache
def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except Exception:
        return None


@cache
def decode(content: bytes, file_format: str, archive_id: int) -> DataFile:
    labels, codes = {}, {}
    if content.startswith(b"<stata_dta>") and not content.endswith(b"</stata_dta>"):
        return DataFile("unreadable", file_format, archive_id)
    try:
        if file_format == "sas":
            options = {"format": "sas7bdat", "encoding": "utf-8", "iterator": True}
            with pd.read_sas(io.BytesIO(content), **options) as reader:
                table, labels = reader.read(), {
                    col.name: col.label for col in reader.columns
                }
        else:
            with pd.read_stata(io.BytesIO(content), iterator=True) as reader:
                table = reader.read(convert_categoricals=False)
                labels, label_sets = reader.variable_labels(), reader.value_labels()
                codes = {
                    name: label_sets.get(key, {})
                    for name, key in zip(labels, reader._lbllist)
                }
    except Exception:
        return DataFile("unreadable", file_format, archive_id)
    records = [
        {
            name.lower(): value if isinstance(value, str) else int(value)
            for name, value in record.items()
            if not pd.isna(value) and value != ""
        }
        for record in table.to_dict("records")
    ]
    return DataFile("read", file_format, archive_id, records, labels, codes, table)


def get_basename(path: str) -> str:
    return path.split("/")[-1]


def get_file_role(path: str) -> str:
    return "documentation" if path.lower().endswith(("doc", "pdf")) else "microdata"


def format_of(path: str) -> str | None:
    return {"dta": "stata", "sas7bdat": "sas"}.get(path.lower().rpartition(".")[2])


def trimmed(value):
    return value.rstrip(" ") or None if isinstance(value, str) else value


def decode_text(file: dict) -> str:
    try:
        return file["content"].decode("utf-8-sig")
    except UnicodeDecodeError:
        return ""


def parse_csv_records(file: dict, *required_columns: str) -> list[dict]:
    header, *rows = [
        *filter(None, csv.reader(io.StringIO(decode_text(file), newline="")))
    ] or [[]]
    names = [name.lower() for name in header]
    records = [{name: text for name, text in zip(names, row) if text} for row in rows]
    return records if {*required_columns} <= {*names} else []


def try_convert(converter, text: str | None):
    try:
        return text and converter(text)
    except ValueError:
        return None


def iso_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


class BruteForce:
    """Each public method returns the expected rows for the job of the same name."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.archives = run_sql("FROM landed_archives", data_dir).to_pylist()
        self.manifest = run_sql(
            f"FROM ({GAP_MANIFEST}) WHERE module NOTNULL", data_dir
        ).to_pylist()
        oldest_first = sorted(
            self.archives, key=lambda row: (row["landed_at"], row["archive_id"])
        )
        self.latest = {row["archive_name"].upper(): row for row in oldest_first}

    @cached_property
    def files(self) -> dict[str, dict]:
        def sort_key(row):
            return (
                row["survey_key"],
                row["survey_id"] is None,
                row["survey_id"],
                row["module"],
            )

        return {
            row["file_name"]: row
            for row in sorted(self.manifest, key=sort_key, reverse=True)
        }

    @cached_property
    def surveys(self) -> dict[str, list[str]]:
        files_by_survey = defaultdict(list)
        for name, row in self.files.items():
            files_by_survey[row["survey_key"]].append(name)
        return files_by_survey

    def _read(self, file_name: str, file_format: str = "stata") -> DataFile:
        archive_name, member_name = (
            file_name.replace("DT.ZIP", suffix) for suffix in FILE_SUFFIXES[file_format]
        )
        if archive_name not in self.latest:
            return DataFile("not_landed", file_format)
        archive = self.latest[archive_name]
        members = unzip(archive["zip_bytes"])
        if members is None:
            return DataFile("bad_archive", file_format, archive["archive_id"])
        paths = [path for path in members if get_basename(path).upper() == member_name]
        if not paths:
            return DataFile("no_data_file", file_format, archive["archive_id"])
        return decode(members[max(paths)], file_format, archive["archive_id"])

    def _taken(self, survey_key: str, *formats: str) -> dict[str, DataFile]:
        attempts = [
            (n, self._read(n, f))
            for f in reversed(formats)
            for n in self.surveys[survey_key]
        ]
        return {name: file for name, file in attempts if file.is_read}

    def _taken_with_fallback(self, survey_key: str) -> dict[str, DataFile]:
        stata = self._taken(survey_key, "stata")
        sas = self._taken(survey_key, "sas")
        return (
            sas
            if len(stata) < len(self.surveys[survey_key]) and len(sas) >= 2
            else stata
        )

    def _link(self, loaded_files: dict[str, DataFile]) -> list[tuple]:
        """Full outer join the three modules on the person key and append their file formats."""
        persons = defaultdict(lambda: defaultdict(list))
        for name, file in loaded_files.items() if len(loaded_files) >= 2 else ():
            survey_key, survey_id, module = self._owner(name)
            for record in file.records:
                join_key = (
                    survey_key,
                    survey_id,
                    *file.values(record, JOIN_KEYS[module]),
                )
                values = file.values(record, PAYLOAD_COLUMNS[module])
                persons[join_key][module].append((values, file.file_format))
        null_rows = {
            module: [((None,) * len(names), None)]
            for module, names in PAYLOAD_COLUMNS.items()
        }
        return [
            (
                *join_key,
                *(value for values, _ in rows for value in values),
                *(fmt for _, fmt in rows),
            )
            for join_key, rows_by_module in persons.items()
            for rows in product(*(null_rows | rows_by_module).values())
        ]

    def _owner(self, file_name: str) -> tuple:
        return tuple(
            self.files[file_name][name]
            for name in ("survey_key", "survey_id", "module")
        )

    def _members(self):
        for archive in self.archives:
            for path, content in (unzip(archive["zip_bytes"]) or {}).items():
                yield archive["archive_id"], path, content

    def _scan(self, file_format: str, columns: list[str]):
        for archive_id, path, content in self._members():
            if format_of(path) == file_format:
                for index, record in enumerate(
                    decode(content, file_format, archive_id).records
                ):
                    yield archive_id, path, index + 1, *map(record.get, columns)

    def scan_stata(self):
        return self._scan("stata", PREVIEW_COLUMNS)

    def scan_sas(self):
        return self._scan("sas", LITERACY_COLUMNS)

    def scan_file_inventory(self):
        for archive in self.archives:
            archive_id = archive["archive_id"]
            name = archive["archive_name"]
            yield f"{archive_id % 100}/{archive_id}_{name}", len(archive["zip_bytes"])

    def expand_archives(self):
        for archive in self.archives:
            archive_key = archive["archive_id"], archive["archive_name"].upper()
            members = unzip(archive["zip_bytes"])
            if members is None:
                yield *archive_key, False, *[None] * 5
            for path, content in (members or {}).items():
                digest = hashlib.sha256(content).hexdigest()
                yield *archive_key, True, path, len(content), digest, get_file_role(
                    path
                ), format_of(path)

    def classify_members(self):
        sizes = defaultdict(list)
        for archive_id, path, content in self._members():
            sizes[archive_id, get_file_role(path), format_of(path)].append(len(content))
        return [(*key, len(values), sum(values)) for key, values in sizes.items()]

    def lookup_file_metadata(self):
        columns = ["survey_key", "survey_id", "module", "iso3", "period_label"]
        for archive_id, path, _ in self._members():
            if format_of(path):
                name = (
                    get_basename(path)
                    .upper()
                    .replace(FILE_SUFFIXES[format_of(path)][1], "DT.ZIP")
                )
                manifest_row = self.files.get(name, {})
                yield archive_id, path, bool(manifest_row), *map(
                    manifest_row.get, columns
                )

    def pending_archives(self):
        for name in self.files:
            outcome = self._read(name).outcome
            if outcome in ("not_landed", "bad_archive"):
                url = min(
                    row["url"] for row in self.manifest if row["file_name"] == name
                )
                n_copies = sum(
                    row["archive_name"].upper() == name for row in self.archives
                )
                yield name, self.files[name]["survey_key"], url, outcome, n_copies

    def _tree(self, file_format: str) -> dict[str, tuple]:
        manifest_names = {
            name.replace("DT.ZIP", FILE_SUFFIXES[file_format][0]): name
            for name in self.files
        }
        tree = {}
        for name in sorted(
            manifest_names.keys() & self.latest,
            key=lambda n: self.latest[n]["archive_id"],
        ):
            key, _, module = self._owner(manifest_names[name])
            for path, content in sorted(
                (unzip(self.latest[name]["zip_bytes"]) or {}).items()
            ):
                metadata = key, module, get_file_role(path), get_basename(path)
                tree[
                    f"{key}/{key}_{module}/{get_file_role(path)}/{get_basename(path)}"
                ] = (metadata, content)
        return tree

    def unpack_archives(self):
        return [
            (path, *metadata, len(data))
            for path, (metadata, data) in self._tree("stata").items()
        ]

    def load_survey_tree(self):
        payload_columns = [name for names in PAYLOAD_COLUMNS.values() for name in names]
        files = {
            f"{f}_files/{p}": data
            for f in FILE_SUFFIXES
            for p, (_, data) in self._tree(f).items()
        }
        for path in filter(format_of, files):
            name = (
                get_basename(path)
                .upper()
                .replace(FILE_SUFFIXES[format_of(path)][1], "DT.ZIP")
            )
            file = decode(files[path], format_of(path), 0)
            for row_no, record in enumerate(
                file.records if name in self.files else (), start=1
            ):
                values = file.values(
                    record, JOIN_KEYS[self.files[name]["module"]] + payload_columns
                )
                yield path, row_no, *self._owner(name), *values

    def convert_data_files(self):
        latest_ids = {archive["archive_id"] for archive in self.latest.values()}
        for archive_id, path, content in self._members():
            if archive_id in latest_ids and format_of(path):
                file = decode(content, format_of(path), archive_id)
                for position, (name, column) in enumerate(file.table.items(), start=1):
                    data_type = "text" if column.dtype == object else "number"
                    values = [v for v in map(trimmed, column.dropna()) if v is not None]
                    counts = (len(column), len(values), len({*values}))
                    stats = [None] * 3
                    if values and data_type == "number":
                        stats = map(
                            float, (min(values), max(values), sum(values) / len(values))
                        )
                    label = file.labels[name] or None
                    yield archive_id, path, position, name, label, data_type, *counts, *stats

    def ingest_person_tables(self):
        landed_at = {
            archive["archive_id"]: archive["landed_at"] for archive in self.archives
        }
        for key in self.surveys:
            for name, file in self._taken(key, "stata", "sas").items():
                _, survey_id, module = self._owner(name)
                for record in file.records if survey_id is not None else ():
                    values = (
                        trimmed(record.get(v)) for v in PERSON_COLUMNS[module].split()
                    )
                    yield survey_id, module, *values, landed_at[file.archive_id]

    def linkable_surveys(self):
        counts = [
            (k, len(names), len(self._taken(k, "stata")))
            for k, names in self.surveys.items()
        ]
        return [row for row in counts if row[2] >= 2]

    def import_new_downloads(self):
        for archive in self.archives:
            name = archive["archive_name"].upper()
            content = archive["zip_bytes"]
            run_no = 1 if archive["landed_at"] < datetime(2025, 4, 1, tzinfo=UTC) else 2
            integrity_info = (
                len(content),
                hashlib.sha256(content).hexdigest(),
                unzip(content) is not None,
            )
            yield archive["archive_id"], name, run_no, *integrity_info, self.latest[
                name
            ] is archive

    def _rows(self, sql: str) -> list[dict]:
        return run_sql(sql, self.data_dir).to_pylist()

    def scan_country_json(self):
        rows = []
        fields = ["CountryCode", "CountryName", "ISO3_CountryCode", "RegionName"]
        for page in self._rows("FROM country_pages ORDER BY fetched_at, page_id"):
            entries = (try_convert(json.loads, page["body"]) or {}).get("Data")
            for entry_no, entry in enumerate(
                entries if isinstance(entries, list) else (), start=1
            ):
                values = (
                    None if v in (None, "") else str(v) for v in map(entry.get, fields)
                )
                rows.append((page["page_id"], entry_no, *values))
        latest_by_code = {row[2]: row for row in rows if row[2] and row[3]}
        return [(*row, latest_by_code.get(row[2]) == row) for row in rows]

    def scan_country_csv(self):
        versions_by_iso3 = defaultdict(list)
        for file in self._rows(
            "FROM raw_files WHERE file_kind = 'countries' ORDER BY 3, 1"
        ):
            for record in parse_csv_records(file, "country_id", "country_name_en"):
                if (iso3 := record.get("country_id")) and (
                    name := record.get("country_name_en")
                ):
                    versions_by_iso3[iso3].append((name, file["file_id"]))
        for iso3, versions in versions_by_iso3.items():
            yield iso3, *min(v for v in versions if v[1] == versions[-1][1]), len(
                versions
            )

    def import_raw_files(self):
        columns = """row_no indicator_code ref_year obs_value note submitted_at url country_code
            country_name iso3 region_name archive_name sha256""".split()
        return [
            (table, source_id, *map(row.get, columns))
            for table, source_id, row in self._imported(columns)
        ]

    def _imported(self, columns: list[str]):
        converters = dict(zip(columns, [int, str, int, float, str, iso_time]))
        for file in self._rows("FROM raw_files WHERE file_kind = 'submission'"):
            for record in parse_csv_records(file, "note"):
                typed_record = {
                    name: try_convert(func, record.get(name))
                    for name, func in converters.items()
                }
                yield "submissions", file["file_id"], typed_record
        for file in self._rows("FROM raw_files WHERE file_kind = 'urls'"):
            for line in decode_text(file).replace("\r\n", "\n").split("\n"):
                if line.strip(" "):
                    yield "url_list", file["file_id"], {"url": line}
        for iso3, name, file_id, _ in self.scan_country_csv():
            yield "country_dim", file_id, {"iso3": iso3, "country_name": name}
        for page_id, _, *values, is_current in self.scan_country_json():
            if is_current:
                yield "catalog_countries", page_id, dict(zip(columns[7:], values))
        pages_sql = "SELECT page_id, sha256(body) AS sha256 FROM catalog_pages WHERE body NOTNULL"
        for row in self._rows(pages_sql):
            yield "catalog_pages", row["page_id"], row
        for archive_id, name, _, _, digest, *_ in self.import_new_downloads():
            yield "landed_archives", archive_id, {
                "archive_name": name,
                "sha256": digest,
            }

    def data_file_status(self):
        for name in self.files:
            file = self._read(name)
            n_rows = len(file.records) if file.is_read else None
            yield name, *self._owner(name), file.archive_id, file.outcome, n_rows

    def load_modules(self):
        payload_columns = [name for names in PAYLOAD_COLUMNS.values() for name in names]
        for name, row in self.files.items():
            file = self._read(name)
            for record in file.records:
                yield *self._owner(name), *file.values(
                    record, JOIN_KEYS[row["module"]] + payload_columns
                )

    def variable_dictionary(self):
        return {
            (
                *map(row.get, ["survey_id", "file_type", "iso3", "period_label"]),
                var,
                label or None,
            )
            for name, row in self.files.items()
            for var, label in self._read(name).labels.items()
            if var.lower() in LITERACY_COLUMNS
        }

    def value_dictionary(self):
        return {
            (row["survey_id"], row["module"], var, int(code), label)
            for name, row in self.files.items()
            for var, value_labels in self._read(name).codes.items()
            for code, label in value_labels.items()
            if var.lower() in ANSWER_COLUMNS
        }

    def format_agreement(self):
        def to_multiset(file: DataFile) -> Counter:
            return Counter(
                tuple(trimmed(r.get(name)) for name in LITERACY_COLUMNS)
                for r in file.records
            )

        for name in self.latest:
            stata = self._read(name)
            sas = self._read(name, "sas")
            if name.endswith("DT.ZIP") and stata.is_read and sas.is_read:
                unmatched_counts = (to_multiset(stata) - to_multiset(sas)).total(), (
                    to_multiset(sas) - to_multiset(stata)
                ).total()
                yield name[:-6], len(stata.records), len(sas.records), *unmatched_counts

    def ingest_primary(self):
        return [
            row[:-3]
            for key in self.surveys
            for row in self._link(self._taken(key, "stata"))
        ]

    def incremental_ingest(self):
        return self.ingest_primary()

    def ingest_with_fallback(self):
        for key in self.surveys:
            for row in self._link(self._taken_with_fallback(key)):
                yield *row[:-3], next(filter(None, row[-3:]))

    def ingest_best_format(self):
        return [
            row
            for key in self.surveys
            for row in self._link(self._taken(key, "stata", "sas"))
        ]

    def close_coverage_gaps(self):
        for key, names in self.surveys.items():
            loaded_files = self._taken_with_fallback(key)
            source_format = (
                next(iter(loaded_files.values())).file_format
                if len(loaded_files) >= 2
                else None
            )
            if source_format:
                status = "complete" if len(loaded_files) == len(names) else "partial"
            elif len(loaded_files) == len(names):
                status = "too_few_modules"
            else:
                status = (
                    "failed"
                    if any(name in self.latest for name in names)
                    else "pending"
                )
            yield key, len(names), len(loaded_files), source_format, len(
                self._link(loaded_files)
            ), status

    def resume_ingest(self):
        pending_keys = run_sql(PENDING_SURVEYS, self.data_dir)["survey_key"].to_pylist()
        for key in self.surveys:
            loaded_files = self._taken(key, "stata")
            if key in pending_keys:
                action = "linked" if len(loaded_files) >= 2 else "not_linked"
                yield key, action, len(loaded_files), len(self._link(loaded_files))
            else:
                yield key, "skipped", None, None

    def gap_literacy_rates(self):
        for key, (module, prefix) in product(
            self.surveys, [("wo", "v"), ("men", "mv")]
        ):
            loaded_files = self._taken(key, "stata", "sas")
            files = [
                file
                for name, file in loaded_files.items()
                if self.files[name]["module"] == module
            ]
            scored_rows = []
            for record in (record for file in files for record in file.records):
                test, claim, weight = (
                    record.get(prefix + suffix) for suffix in ("155", "108", "005")
                )
                score = (
                    CLAIM_SCORES.get(claim) if test is None else TEST_SCORES.get(test)
                )
                if score is not None and (weight or 0) > 0:
                    scored_rows.append((weight, score))
            if scored_rows:
                rate = sum(w * score for w, score in scored_rows) / sum(
                    w for w, _ in scored_rows
                )
                yield key, module, len(files), len(scored_rows), rate
