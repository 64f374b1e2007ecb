"""Reference implementations of the string similarity scorers, using ``difflib``."""

import re
from difflib import SequenceMatcher
from functools import cache


def blocks(a, b):
    return SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()[:-1]


@cache
def ratio(a, b):
    if a == b:
        return 100
    return round(
        100 * (2 * sum(size for _, _, size in blocks(a, b)) / (len(a) + len(b)))
    )


def partial_ratio(a, b):
    if not a or not b:
        return 100 * (a == b)
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    starts = [max(j - i, 0) for i, j, _ in blocks(shorter, longer)] + [
        len(longer) - len(shorter)
    ]
    return max(ratio(shorter, longer[start : start + len(shorter)]) for start in starts)


@cache
def clean(text, keep_latin1=False):
    filtered = "".join(c for c in text if keep_latin1 or not 128 <= ord(c) <= 255)
    return re.sub(r"\W", " ", filtered).lower().strip(" ")


def compare_sorted_tokens(scorer, a, b):
    return scorer(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def compare_token_sets(scorer, a, b):
    if not a or not b:
        return 0
    a, b = set(a.split()), set(b.split())
    intersection, left, right = (
        " ".join(sorted(a & b) + sorted(diff)) for diff in ((), a - b, b - a)
    )
    return max(
        scorer(intersection, left), scorer(intersection, right), scorer(left, right)
    )


def quick_ratio(a, b, keep_latin1=False):
    a = clean(a, keep_latin1)
    b = clean(b, keep_latin1)
    return ratio(a, b) if a and b else 0


def token_sort(a, b):
    return compare_sorted_tokens(ratio, clean(a), clean(b))


def partial_token_sort(a, b):
    return compare_sorted_tokens(partial_ratio, clean(a), clean(b))


def token_set(a, b):
    return compare_token_sets(ratio, clean(a), clean(b))


def partial_token_set(a, b):
    return compare_token_sets(partial_ratio, clean(a), clean(b))


def lite(a, b):
    a, b = clean(a), clean(b)
    if not a or not b or max(len(a), len(b)) / min(len(a), len(b)) > 1.5:
        return 0
    return round(max(ratio(a, b), compare_token_sets(ratio, a, b) * 0.95))


def weighted(a, b, keep_latin1=False):
    a = clean(a, keep_latin1)
    b = clean(b, keep_latin1)
    if not a or not b:
        return 0
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    scorer, scale = (
        (ratio, 1)
        if length_ratio < 1.5
        else (partial_ratio, 0.6 if length_ratio > 8 else 0.9)
    )
    token_score = max(
        compare_sorted_tokens(scorer, a, b), compare_token_sets(scorer, a, b)
    )
    return round(max(ratio(a, b), scorer(a, b) * scale, token_score * 0.95 * scale))


def weighted_unicode(a, b):
    return weighted(a, b, keep_latin1=True)


def quick_ratio_unicode(a, b):
    return quick_ratio(a, b, keep_latin1=True)
