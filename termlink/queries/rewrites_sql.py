"""DuckDB expression builders for the text rules, shared by the ``_sql`` modules."""

from termlink import rules

# DuckDB has no lookaround and only an ASCII word boundary, so the neighbouring character is captured instead.
_BEFORE = r"(^|[^\pL\pN_])"
_AFTER = r"($|[^\pL\pN_])"
# This negative lookahead is emulated by masking the excluded text while its rule is applied.
_NOT_24H_LOOKAHEAD = r"(?!24\s?h)"


def string_list_literal(values) -> str:
    return f"[{', '.join(map(repr, values))}]"


def apply_rewrites(expr: str, rewrites: rules.StringPairs) -> str:
    for pattern, replacement in rewrites:
        if _NOT_24H_LOOKAHEAD in pattern:
            masked = apply_rewrites(
                expr,
                (
                    (r"(24\s?h)", "\x01$1"),
                    (pattern.replace(_NOT_24H_LOOKAHEAD, ""), replacement),
                ),
            )
            expr = f"replace({masked}, chr(1), '')"
            continue
        word_patterns = pattern.split(r"\b")[1::2]
        if substring_pattern := pattern.split(r"\b")[0].removesuffix("|"):
            expr = f"regexp_replace({expr}, '{substring_pattern}', '{replacement.replace('$', '\\')}', 'g')"
        # A match consumes the following character, so adjacent words need a second pass.
        for word_pattern in word_patterns * 2:
            expr = rf"regexp_replace({expr}, '{_BEFORE}{word_pattern}{_AFTER}', '\1{replacement}\2', 'g')"
    return expr


def match_name(expr: str) -> str:
    return apply_rewrites(f"lower({expr})", rules.SYNONYMS)


def normalize_strength_separators(expr: str) -> str:
    return apply_rewrites(
        expr, ((r"(\d+\s*[\w%]+)\s*-+\s*(\d+\s*\.*[\w%]+)", "$1/$2"),) * 2
    )


def rename_drugs(expr: str) -> str:
    """Build SQL to apply ``name_changes`` in order, skipping occurrences of a new name that contains its old name."""
    old_name, new_name = "rule[1]", "rule[2]"
    masked = "piece"
    for _ in range(2):
        pattern = f"'{_BEFORE}' || regexp_escape({old_name}) || '{_AFTER}'"
        masked = rf"regexp_replace({masked}, {pattern}, '\1' || chr(1) || '\2', 'g')"
    renamed = f"if(rule[3] = 'true', replace({masked}, chr(1), {new_name}), replace(piece, {old_name}, {new_name}))"
    segments = (
        f"if(contains({new_name}, {old_name}), string_split(done[1], {new_name}), done)"
    )
    joined = f"list_reduce(list_transform({segments}, lambda piece: {renamed}), lambda x, y: x || {new_name} || y)"
    rename_rules = "(SELECT list([old_name, new_name, whole_word::varchar] ORDER BY rule_no) FROM name_changes)"
    reduce_step = (
        f"if({old_name} != '' AND contains(done[1], {old_name}), [{joined}], done)"
    )
    return f"list_reduce(list_prepend([{expr}], {rename_rules}), lambda done, rule: {reduce_step})[1]"


def blocked(expr: str) -> str:
    macrogol_pattern = r"macrogol\s*\d*\s?(with|and|\+)(\s\w+)*\s*electrolyte"
    is_blocklisted = matches(
        expr,
        "|".join(
            [
                macrogol_pattern,
                *(pattern for pattern in rules.BLOCKED_PATTERNS if "(?" not in pattern),
            ]
        ),
    )
    is_qualified_vitamin = matches(
        expr, r"vitamin\s[a-z]+\d*\s*(\s\d+\w+|oil|compound)"
    )
    return f"({is_blocklisted} OR starts_with({expr}, 'vitamin') AND NOT {is_qualified_vitamin})"


def token_signature(expr: str) -> str:
    normalized = rf"regexp_replace({expr}, '[\[\]()+&/|-]| in | for | x ', ' ', 'g')"
    tokens = rf"string_split(regexp_replace({normalized}, '[0-9]+\.?,?[0-9]*', ' \0 ', 'g'), ' ')"
    return f"coalesce(array_to_string(list_sort(list_distinct(list_filter({tokens}, lambda t: t != ''))), ','), '')"


def matches(expr: str, pattern: str) -> str:
    return f"regexp_matches({expr}, '{pattern.replace(r'\b', r'(^|$|[^\pL\pN_])')}')"


def confusable(left: str, right: str) -> str:
    conditions = (
        f"{matches(x, first_pattern)} AND {matches(y, second_pattern)}"
        for first_pattern, second_pattern in rules.CONFUSABLE_PAIRS
        for x, y in ((left, right), (right, left))
    )
    return f"({' OR '.join(conditions)})"


def qualifier_differs(left: str, right: str) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({left}, '{word}') != contains({right}, '{word}')"
            for word in rules.QUALIFIERS
        )
        + ")"
    )


def extract_numbers(expr: str) -> str:
    return rf"list_transform(regexp_extract_all({expr}, '\.?[0-9][0-9.]*'), lambda n: if(n[1] = '.', '0' || n, n))"
