"""Keyword lists and labels used to standardize and classify postings.

Keywords match as substrings, and their whitespace is significant. The first matching class takes
precedence, so the order of each mapping matters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

KeywordClasses = Mapping[str, Sequence[str]]

NOT_AVAILABLE = "N/A"

# The scraper's sentinel values, and the full set of placeholders treated as missing.
NO_VALUE = "-1"
UNKNOWN = "Unknown"
MISSING_PLACEHOLDERS = ("", NO_VALUE, UNKNOWN)

# In thousands per year.
MAX_PLAUSIBLE_SALARY = 1000.0

# Default country for headquarters that specify only a state. Downstream consumers expect this spelling.
HOME_COUNTRY = "United state"

# Word separators in a title, and the replacements applied afterwards, in order.
TITLE_PUNCTUATION = "-,./()–"
TITLE_REPLACEMENTS = (
    ("senior", "sr"),
    (" iii", " sr"),
    (" ii", " mid"),
    (" i ", " jr "),
    (" 1 ", " jr "),
    ("  ", " "),
    ("  ", " "),
)

# Seniority keywords in the normalized title.
LEVELS_BY_TITLE = {
    "Manager / Director": (
        "chief",
        "executive",
        "officer",
        "vp",
        "head",
        "director",
        "manager ",
    ),
    "Lead / Principal": (
        "lead ",
        "principal",
        "staff",
        "architect",
        "expert",
        "technical specialist",
    ),
    "Senior": ("senior", "sr", "iii", " iv"),
    "Entry / junior": (
        "intern ",
        "entry",
        "junior",
        "jr",
        "associate",
        "early career",
        "assistant",
    ),
}

# Seniority keywords in the description, used as a fallback when the title has none.
LEVELS_BY_DESCRIPTION = {
    "Manager / Director": (
        "chief ",
        "executive ",
        "officer ",
        "vp",
        "head ",
        "director ",
        "manager ",
    ),
    "Lead / Principal": (
        "lead ",
        "principal ",
        "staff ",
        "architect ",
        "expert ",
        "technical specialist",
    ),
    "Senior": ("senior", "sr ", "iii", " iv"),
    "Entry / junior": (
        "intern ",
        "entry ",
        "junior",
        " jr ",
        "associate ",
        "early career",
        "assistant",
    ),
}

DEFAULT_LEVEL = "Mid-Level"

# Role keywords in the normalized title.
ROLES_BY_TITLE = {
    "ML / AI Engineer or Scientist / Director": (
        "machine learning",
        "ml",
        "ai",
        "deep learning",
        "nlp",
        "computer vision",
    ),
    "Data Scientist / Applied Scientist": (
        "applied scientist",
        "data scientist",
        "data scienc",
        "predictive",
        "analytics practitioner",
        "decision scientist",
    ),
    "Data Engineer": (
        "data architect",
        "data integration",
        "data model",
        "data pipeline",
        "etl",
        "database",
        "engineer",
    ),
    "Data Analyst": (
        "data analyst",
        "analytics",
        " bi",
        "business intelligence",
        "reporting",
        "insights",
    ),
    "Research / Scientific": (
        "research",
        "scientist",
        "r&d",
        "investigator",
        "biomedical",
        "clinical",
        "molecular",
        "statistical",
    ),
    "Software / Engineering": ("software", "developer"),
    "Executive / Management": (
        "manager",
        "director",
        "vp",
        "chief",
        "head",
        "officer",
        "executive",
    ),
}

# Standard skills: maps each description keyword to its token in the requirements list.
SKILL_TOKENS = {
    "python": "python",
    "excel": "excel",
    "aws": "aws",
    "spark": "spark",
    "hadoop": "hadoop",
    "big data": "big-data",
    "tableau": "tableau ",
}


@dataclass(frozen=True)
class PostingRules:
    """Configurable rules for cleaning postings. Keywords must be lowercase."""

    title_punctuation: str = TITLE_PUNCTUATION
    title_replacements: Sequence[tuple[str, str]] = TITLE_REPLACEMENTS
    levels_by_title: KeywordClasses = field(default_factory=LEVELS_BY_TITLE.copy)
    levels_by_description: KeywordClasses = field(
        default_factory=LEVELS_BY_DESCRIPTION.copy
    )
    default_level: str = DEFAULT_LEVEL
    roles_by_title: KeywordClasses = field(default_factory=ROLES_BY_TITLE.copy)
    skill_tokens: Mapping[str, str] = field(default_factory=SKILL_TOKENS.copy)
    home_country: str = HOME_COUNTRY
    fallback_label: str = NOT_AVAILABLE


DEFAULT_RULES = PostingRules()
