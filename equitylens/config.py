"""Parameters of the audit and the cleaning rules.

Thresholds, label sets and message templates are data, held in frozen
dataclasses, so one job can audit many employers with the same rules and a team
can change a threshold without touching an operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Gender aliases, compared after stripping white space and ignoring case.
GENDER_ALIASES: dict[str, str] = {
    "m": "Male",
    "male": "Male",
    "f": "Female",
    "female": "Female",
    "nb": "Non-binary",
    "nonbinary": "Non-binary",
    "non-binary": "Non-binary",
}

# The three valid performance ratings; anything else becomes the middle one.
VALID_RATINGS: tuple[str, ...] = ("Exceeds Expectations", "Meets Expectations", "Below Expectations")
DEFAULT_RATING = "Meets Expectations"

# Marker written into missing feedback and recognised by the feedback triage.
NO_FEEDBACK = "No feedback provided."

# Fixed result for comments that need no language model.
TRIAGE_SENTIMENT = "Neutral"
TRIAGE_SUMMARY = "No feedback to analyze."
TRIAGE_SCORE = 50

# Result for a reply whose model call failed.
ERROR_SENTIMENT = "Error"
ERROR_SUMMARY = "Could not analyze."
ERROR_SCORE = 0

# Citation given when no keyword rule matches a search's passages.
DEFAULT_CITATION = "General DEI Mission (Section 1)"

# Numeric columns of the HR extract.
HR_NUMERIC = ("age", "salary", "tenure_years")

# Common English words left out of feedback term counts.
STOP_WORDS: tuple[str, ...] = (
    "a", "an", "the", "and", "or", "but", "is", "are", "was", "were", "be", "been",
    "i", "me", "my", "we", "our", "us", "you", "it", "its", "this", "that", "to",
    "of", "in", "on", "for", "with", "at", "by", "as", "from", "so", "not", "no", "very",
)


@dataclass(frozen=True)
class AuditThresholds:
    """Thresholds of the finding rules and the dashboard bands.

    Rules compare rounded percentages and gaps with strict inequalities.
    """

    dept_high_pct: float = 30.0
    dept_medium_pct: float = 40.0
    tenure_medium_gap: float = 3.0
    tenure_high_gap: float = 4.0
    leadership_high_pct: float = 30.0
    ladder_high_drop: float = 30.0
    parity_target_pct: float = 50.0
    leadership_target_pct: float = 40.0
    band_dept_red: float = 30.0
    band_dept_yellow: float = 40.0
    band_level_red: float = 20.0
    band_level_yellow: float = 35.0
    band_gap_red: float = 4.0
    band_gap_yellow: float = 2.0


@dataclass(frozen=True)
class FindingTemplates:
    """Sentence and search templates of the findings.

    ``{dept}``, ``{value}``, ``{women}``, ``{leaders}``, ``{entry}`` and
    ``{top}`` are filled per finding by a Spark ``concat`` of the template's
    parts and columns, never in Python per row.
    """

    representation_high: str = "Severe under-representation of women in {dept}: {value}% female"
    representation_medium: str = "Women are under-represented in {dept}: {value}% female"
    representation_query_high: str = "recruitment diversity targets and inclusive hiring for {dept}"
    representation_query_medium: str = "inclusive hiring and sourcing practices for {dept}"
    tenure: str = "Men in {dept} stay {value} years longer on average than women"
    tenure_query: str = "retention of women, flexible work and career support"
    leadership: str = "Only {value}% of leaders are women ({women}/{leaders})"
    leadership_query: str = "leadership representation targets and sponsorship of women"
    ladder: str = "Female share falls by {value} points from {entry} to {top}"
    ladder_query: str = "promotion pipeline, succession planning and fair advancement"


@dataclass(frozen=True)
class VerdictTemplates:
    """Plain-language verdicts by finding kind; ``{cites}`` names handbook sections."""

    representation: str = (
        "{dept} has {value}% women, short of the handbook's representation commitments ({cites})."
    )
    tenure: str = (
        "Men in {dept} stay {value} years longer than women, which points to a retention gap ({cites})."
    )
    leadership: str = (
        "Women hold {value}% of leadership roles, below the leadership commitment ({cites})."
    )
    ladder: str = (
        "The female share drops {value} points up the job ladder, a pipeline leak ({cites})."
    )
    fallback: str = "This finding conflicts with the handbook's stated commitments ({cites})."


@dataclass(frozen=True)
class ChunkSpec:
    """Recursive character splitting of handbook text."""

    size: int = 500
    overlap: int = 80
    separators: tuple[str, ...] = ("\n\n", "\n", ". ", " ", "")


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings shared by the attrition and promotion models."""

    num_trees: int = 100
    max_depth: int = 10
    feature_subset: str = "sqrt"
    seed: int = 42
    max_bins: int = 32


@dataclass(frozen=True)
class AuditConfig:
    thresholds: AuditThresholds = field(default_factory=AuditThresholds)
    templates: FindingTemplates = field(default_factory=FindingTemplates)
    verdicts: VerdictTemplates = field(default_factory=VerdictTemplates)
