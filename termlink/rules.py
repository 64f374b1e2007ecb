"""Word lists, patterns and score thresholds used for matching.

Rules are plain data. Pass ``dataclasses.replace(Rules(), ...)`` to a ``Dictionary`` to override them.
Patterns are Java regular expressions and are applied to lower-cased text.
"""

from dataclasses import dataclass

StringPairs = tuple[tuple[str, str], ...]

# Synonym patterns and their canonical replacements, applied in order.
SYNONYMS = (
    (
        r"(modified|sustained|extended|time|prolonged)[- ]release|\b[ms]/?\.?r\b",
        "modified-release",
    ),
    (r"\bsugar[- ]free\b|\bs\.?f\b", "sugar free"),
    (r" & ", " and "),
    (
        r"tablets? (sugar|film)\s?-?coated|(sugar|film)\s?-?coated tablets?",
        "oral tablet",
    ),
    (r"gastro-resistant|enteric coated|e/c|gastro-res", "gastro resistant"),
    (r"non-coated", "uncoated"),
)

# Replacements for dose-form abbreviations, bracketed qualifiers, plurals and leftover markup, applied in order.
DOSE_FORMS = (
    (r"topical", " "),
    (r"inh ", "dose"),
    (r"nebuliser solution", "nebuliser liquid"),
    (r"(capsule|tablet)\s?\(gastro-resistant\)", "gastro-resistant tablet"),
    (r"capsule\s?\(modified release\)", "modified-release capsule"),
    (r"tablet\s?\((chewable|soluble)\)", "$1 tablet"),
    (r"\bsf\b", "sugar free"),
    (r"\bgf\b", "gluten free"),
    (r"\btts\b", "transdermal patches"),
    (r"\bpreserv\b", "preservative"),
    (r"\bcfc-free\b", "cfc free"),
    (r"\bpatch\b", "patches"),
    (r"\btablet\b", "tablets"),
    (r"\bsuppository\b", "suppositories"),
    (r"\bcapsule\b", "capsules"),
    (r"([a-z]\s)in(\s(?!24\s?h)\d)", "$1/$2"),
    (r"  ", " "),
    (r"<!\[cdata\[", ""),
    (r"\]\]>", ""),
    (r"non adhesive", "non-adhesive"),
)

# Common unit spellings and their dictionary equivalents, applied in order.
UNITS = (
    (r"units/1ml", "unit/ml"),
    (r"mcg/hr", "microgram/hour"),
    (r"mcg", "microgram"),
    (r"1,?000\s*ml", "1litre"),
    (r"2,?000\s*ml", "2litre"),
)

# Texts that cannot be mapped to a single concept. The last pattern matches a vitamin without a quantity or type.
# The words before "electrolyte" are matched one character at a time, because Java recurses on a repeated
# variable-length group and one very long text would overflow an executor's stack.
BLOCKED_PATTERNS = (
    r"freetext medication",
    r"\+ neat",
    r"water .*\+",
    r"macrogol\s*\d*\s?(with|and|\+)(?=\s|electrolyte)(?:(?!\s\s)[\s\w])*?\s*electrolyte",
    r"\brequired\b",
    r"\bnot to be supplied\b",
    r"^(?=vitamin)(?!(?s:.*)vitamin\s[a-z]+\d*\s*(\s\d+\w+|oil|compound))",
)

# Similar terms that refer to different products. Each pair applies in both directions.
CONFUSABLE_PAIRS = (
    (r"\sag(\s|\z)", r"\sag\+(\s|\z)"),
    (r"\sone(\s|\z)", r"\sone\+(\s|\z)"),
    (r"hep(atitis)? b\b", r"hep(atitis)? a\b"),
    (r"opium", r"optium"),
    (r"immediate release", r"modified-release|gastro resistant"),
    (r"\sdispersible", r"\sorodispersible"),
    (r"cream", r"ointment|foam"),
    (r"caplet", r"chewable tablet"),
    (r"(^|\s)adhesive ", r"\bnon-adhesive"),
    (r"vial", r"ampoule"),
)

# Qualifiers that must appear in both the text and the product name, or in neither.
QUALIFIERS = (
    "sugar free",
    "gastro resistant",
    "cfc-free",
    "orodispersible",
    "preservative free",
    "chewable",
    "dispersible",
    "electrolyte",
)

# Former product names that now suggest a different product.
MISLEADING_NAMES = (
    "codeine phosphate",
    "citric acid monohydrate",
    "methadone hydrochloride",
    "peppermint oil",
    "balneum",
    "cosopt",
)

# Flavours that sometimes appear as the first ingredient in parsed product names.
FLAVOURS = ("blackcurrant", "orange", "peppermint", "raspberry", "syrup", "honey")

# Stop words that are never ingredients, in addition to forms, routes, units and flavours.
FILLER_WORDS = tuple("""
    actuated add adult advance and breath cart cfc chewable comment daily dose dosealation dry
    effervescent extra flavour fluid for formula free generic in infant inhaler injectable
    injection jelly kwikpen lemon level lubricating max mint modified non-adhesive normal only
    original patient pen penfill per plus pre-dose pre-filled release ribbon scalp shower solution
    strength strong sugar suppositories testing tube weight with
    """.split())

# Substances that are usually diluents rather than active ingredients.
DILUENTS = ("sodium chloride", "glucose", "phosphate")


@dataclass(frozen=True)
class Gates:
    """Minimum score thresholds (0 to 100) for each similarity step."""

    diluent: int = 98
    free_from: int = 95
    linked_substance: int = 95
    linked: int = 71
    dictionary: int = 91
    ingredient: int = 90

    @property
    def lowest_for_names(self) -> int:
        """The lowest threshold among the steps that match dictionary names, so they can share one join."""
        return min(self.diluent, self.free_from, self.linked_substance, self.dictionary)


@dataclass(frozen=True)
class Rules:
    """Matching configuration that does not come from a dictionary table.

    With ``normalise_terms``, parsed product names are lower-cased and their synonyms replaced before the
    veto rules run, so "gastro-resistant" in a name does not conflict with "gastro resistant" in a text.
    """

    synonyms: StringPairs = SYNONYMS
    dose_forms: StringPairs = DOSE_FORMS
    units: StringPairs = UNITS
    blocked: tuple[str, ...] = BLOCKED_PATTERNS
    confusable: StringPairs = CONFUSABLE_PAIRS
    qualifiers: tuple[str, ...] = QUALIFIERS
    misleading_names: tuple[str, ...] = MISLEADING_NAMES
    flavours: tuple[str, ...] = FLAVOURS
    filler_words: tuple[str, ...] = FILLER_WORDS
    diluents: tuple[str, ...] = DILUENTS
    gates: Gates = Gates()
    normalise_terms: bool = False
