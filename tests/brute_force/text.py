"""Pure-Python reference implementations of text normalization, parsing and comparison."""

import re
from functools import cache

from termlink import rules

QUANTITY_PATTERN = re.compile(
    r"((?:[^a-zA-Z]\d?\.?\d+)+)\s?([a-zA-Z]*/?\.?[a-zA-Z]*-?%?\.?)", re.ASCII
)
STRENGTH_COLUMNS = (
    "svn",
    "svu",
    "svd",
    "sdu",
    "svn_2",
    "svu_2",
    "svd_2",
    "sdu_2",
    "svn_3",
    "svu_3",
)


@cache
def pattern(source):
    return re.compile(source.replace(r"\b", r"(?u:\b)").replace(r"\z", r"\Z"), re.ASCII)


def lower(text):
    return None if text is None else text.lower()


def apply_rewrites(text, rewrites):
    for source, replacement in rewrites:
        text = pattern(source).sub(replacement.replace("$", "\\"), text)
    return text


def match_name(name):
    return apply_rewrites(name.lower(), rules.SYNONYMS)


def normalize_strength_separators(text):
    return apply_rewrites(
        text, [(r"(\d+\s*[\w%]+)\s*-+\s*(\d+\s*\.*[\w%]+)", "$1/$2")] * 2
    )


def rename_drugs(text, name_changes):
    for change in sorted(name_changes, key=lambda change: change.rule_no):
        old, new = change.old_name, change.new_name
        if not old or old not in text:
            continue
        new_name_starts = [
            start for start in range(len(text)) if text.startswith(new, start)
        ]
        result, pos = "", 0
        while pos < len(text):
            end = pos + len(old)
            adjacent_word_char = re.search(
                r"\w", text[max(pos - 1, 0) : pos] + text[end : end + 1]
            )
            inside_new_name = any(
                start <= pos and end <= start + len(new) for start in new_name_starts
            )
            if (
                text.startswith(old, pos)
                and not (change.whole_word and adjacent_word_char)
                and not inside_new_name
            ):
                result, pos = result + new, end
            else:
                result, pos = result + text[pos], pos + 1
        text = result
    return text


def prepare(description, form, name_changes):
    normalized = apply_rewrites(
        normalize_strength_separators(
            rename_drugs(
                apply_rewrites(description, rules.SYNONYMS + rules.DOSE_FORMS),
                name_changes,
            )
        ),
        rules.UNITS,
    )
    skip_form = (
        form in (None, "", " ") or form in normalized or "other (add comment)" in form
    )
    return normalized, normalized if skip_form else f"{normalized} {form}"


def blocked(text):
    blocklist_regex = (
        r"freetext medication|\+ neat|water .*\+|\brequired\b|\bnot to be supplied\b"
    )
    macrogol_regex = r"macrogol\s*\d*\s?(with|and|\+)(\s\w+)*\s*electrolyte"
    qualified_vitamin = pattern(r"vitamin\s[a-z]+\d*\s*(\s\d+\w+|oil|compound)").search(
        text
    )
    return (
        bool(pattern(f"{blocklist_regex}|{macrogol_regex}").search(text))
        or text.startswith("vitamin")
        and not qualified_vitamin
    )


def signature(text):
    spaced = re.sub(
        r"[0-9]+\.?,?[0-9]*",
        r" \g<0> ",
        re.sub(r"[][()+&/|-]| in | for | x ", " ", text),
    )
    return ",".join(sorted(set(spaced.split(" ")) - {""}))


def numbers(text):
    return [
        "0" + number if number[0] == "." else number
        for number in re.findall(r"\.?[0-9][0-9.]*", text)
    ]


def agree(left, right):
    return set(numbers(left)) == set(numbers(right))


def confusable(left, right):
    return any(
        pattern(x).search(s) and pattern(y).search(t)
        for x, y in rules.CONFUSABLE_PAIRS
        for s, t in ((left, right), (right, left))
    )


def qualifier_differs(left, right):
    return any(
        (qualifier in left) != (qualifier in right) for qualifier in rules.QUALIFIERS
    )


def phrase_tokens_in_text(phrase, text):
    if phrase.lower() not in text:
        return False
    tokens = set(re.findall("[a-z0-9-]+", phrase.lower()))
    return bool(tokens) and tokens <= set(re.findall("[a-z0-9-]+", text))


def maximal(phrases):
    return {
        phrase
        for phrase in phrases
        if not any(phrase != other and phrase in other for other in phrases)
    }


def remove_bracketed_text(text):
    return re.sub(r"\([^\r\n]*\)", "", text)


def remove_stop_words(text, stop_words):
    return " ".join(
        dict.fromkeys(
            token
            for token in remove_bracketed_text(text).split(" ")
            if token not in stop_words
        )
    )


def strengths(text, forms):
    segments = {0: text}
    if not re.search("/|[a-z]{2}-+[a-z]{3}", text):
        if "+" in text:
            segments = dict(enumerate(text.split("+")))
        elif not any(form in text for form in forms):
            segments = {
                2 * n: segment
                for n, segment in enumerate(pattern(r"\sin\s").split(text))
            }
        segments = {
            n: pattern(r"\d+\s*(rd|st|th|nd)").sub("", segment)
            for n, segment in segments.items()
        }
    fields = dict.fromkeys(STRENGTH_COLUMNS)
    for n, segment in segments.items():
        quantity_parts = [
            re.sub("[()/-]", "", part).strip()
            for pair in QUANTITY_PATTERN.findall(segment)[:3]
            for part in pair
        ]
        if n == 0:
            fields.update(
                zip(("svn", "svu", "svn_2", "svu_2", "svn_3", "svu_3"), quantity_parts)
            )
        elif n <= 2:
            fields.update(
                zip(
                    ("svd_2", "sdu_2") if n == 1 else ("svd", "sdu"),
                    quantity_parts[-2:],
                )
            )
        elif quantity_parts:
            return dict.fromkeys(STRENGTH_COLUMNS)
    return fields
