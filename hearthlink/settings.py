"""Survey metadata and job settings: modules, variables, file formats and citation rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

KEY_PARTS = ["cluster_no", "household_no", "line_no"]
CLUSTER_KEY = ["survey_id", "cluster_no"]
HOUSEHOLD_KEY = [*CLUSTER_KEY, "household_no"]
PERSON_KEY = [*HOUSEHOLD_KEY, "line_no"]

# Response codes shared by all modules.
MALE, FEMALE = 1, 2
TOWN, COUNTRYSIDE = 1, 2
SCHOOLING_LEVELS = (0, 1, 2, 3)
AGE_UNKNOWN = 98

# Maximum difference in years for two reported ages of the same person to count as a match.
AGE_TOLERANCE = 2


@dataclass(frozen=True)
class Variable:
    """A variable to read from data files.

    ``name`` is case-insensitive. ``dtype`` is ``string``, ``int``, ``bigint`` or ``double``, which
    can represent any stored number. Values that don't fit a narrower type are set to null and
    reported. A ``labelled`` variable contains response codes that may have value labels in a file.
    """

    name: str
    dtype: str = "double"
    labelled: bool = False


@dataclass(frozen=True)
class Module:
    """One questionnaire of a survey.

    ``names`` maps standardized column names to the module's source variables. ``variables`` lists
    those to ingest and link. Interview modules also define eligibility by ``sex`` and ``ages``.
    """

    code: str
    file_type: str
    table: str
    names: Mapping[str, str]
    variables: tuple[Variable, ...]
    sex: int | None = None
    ages: tuple[int, int] | None = None

    @property
    def payload(self) -> list[Variable]:
        """The ingested variables other than the person key."""
        keys = {self.names[part] for part in KEY_PARTS}
        return [variable for variable in self.variables if variable.name not in keys]


@dataclass(frozen=True)
class DataFormat:
    """A file format, with the suffixes of its upper-cased archive and data file names."""

    name: str
    archive_ending: str
    file_ending: str
    extension: str


STATA = DataFormat("stata", "DT.ZIP", "FL.DTA", ".dta")
SAS = DataFormat("sas", "SD.ZIP", "FL.SAS7BDAT", ".sas7bdat")
DATA_FORMATS = (STATA, SAS)

# The publisher's file types and variable names. Together, ``variables`` are the 21 literacy
# variables: case ids, person keys, sampling weights and three questions on reading.
MEMBERS = Module(
    code="hhm",
    file_type="Household Member Recode",
    table="member_rows",
    names={
        "cluster_no": "hv001",
        "household_no": "hv002",
        "line_no": "hvidx",
        "case_id": "hhid",
        "weight": "hv005",
        "region": "hv024",
        "residence": "hv025",
        "sex": "hv104",
        "age": "hv105",
        "schooling": "hv106",
        "mother_line": "hv112",
    },
    variables=(
        Variable("hhid", "string"),
        Variable("hv001", "bigint"),
        Variable("hv002", "bigint"),
        Variable("hvidx", "bigint"),
        Variable("hv005", "bigint"),
    ),
)
WOMEN = Module(
    code="wo",
    file_type="Individual Recode",
    table="women_rows",
    names={
        "cluster_no": "v001",
        "household_no": "v002",
        "line_no": "v003",
        "case_id": "caseid",
        "weight": "v005",
        "age": "v012",
        "region": "v024",
        "residence": "v025",
        "schooling": "v106",
        "claim": "v108",
        "test": "v155",
        "course": "v156",
    },
    variables=(
        Variable("caseid", "string"),
        Variable("v001", "bigint"),
        Variable("v002", "bigint"),
        Variable("v003", "bigint"),
        Variable("v005", "bigint"),
        Variable("v108", "int", labelled=True),
        Variable("v155", "int", labelled=True),
        Variable("v156", "int", labelled=True),
    ),
    sex=FEMALE,
    ages=(15, 49),
)
MEN = Module(
    code="men",
    file_type="Men's Recode",
    table="men_rows",
    names={
        "cluster_no": "mv001",
        "household_no": "mv002",
        "line_no": "mv003",
        "case_id": "mcaseid",
        "weight": "mv005",
        "age": "mv012",
        "region": "mv024",
        "residence": "mv025",
        "schooling": "mv106",
        "claim": "mv108",
        "test": "mv155",
        "course": "mv156",
    },
    variables=(
        Variable("mcaseid", "string"),
        Variable("mv001", "bigint"),
        Variable("mv002", "bigint"),
        Variable("mv003", "bigint"),
        Variable("mv005", "bigint"),
        Variable("mv108", "int", labelled=True),
        Variable("mv155", "int", labelled=True),
        Variable("mv156", "int", labelled=True),
    ),
    sex=MALE,
    ages=(15, 59),
)
MODULES = (MEMBERS, WOMEN, MEN)
INTERVIEW_MODULES = (WOMEN, MEN)
QUESTIONS = ["claim", "test", "course"]

# Maps former or short country names still used in notes to their official names.
COUNTRY_ALIASES = {
    "Norvessa": "Norvessa (Joined Provinces of)",
    "Zarulia": "Ezaruli",
}


@dataclass(frozen=True)
class Settings:
    """Options that an office can configure without changing the job code.

    ``marker`` is the token between country and period in a citation. A survey is linked once
    ``min_modules`` of its modules are available. With ``pair_overlaps``, a cited period without
    an override is matched to the published period that overlaps it best.
    """

    marker: str = "HWS"
    aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    modules: tuple[Module, ...] = MODULES
    min_modules: int = 2
    pair_overlaps: bool = False

    @property
    def variables(self) -> list[Variable]:
        """The distinct variables ingested across all modules."""
        return list(
            dict.fromkeys(v for module in self.modules for v in module.variables)
        )


DEFAULTS = Settings()
