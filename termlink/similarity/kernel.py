"""Ratcliff/Obershelp matching, the only computation for which Spark has no built-in function.

``floor`` is a score threshold for early termination: a result at or above it is exact, while a lower
result only indicates that the true score is also below the threshold.
"""


def percent_score(matched: int, total_length: int) -> int:
    """Return the score (0 to 100) of two strings from their matched character count and combined length."""
    return round(100 * (2 * matched / total_length))


def matching_blocks(a: str, b: str, min_matched: int = 0) -> list[tuple[int, int, int]]:
    """Find the longest common substring, recurse on both sides and return (start in a, start in b, size) tuples.

    Stops early once the blocks can no longer add up to ``min_matched`` characters.
    """
    blocks = []
    upper_bound = min(len(a), len(b))
    queue = [(0, len(a), 0, len(b), upper_bound)]
    for a_start, a_end, b_start, b_end, max_size in queue:
        if upper_bound < min_matched:
            break
        window = b[b_start:b_end]
        size = 0
        for end in range(a_start + 1, a_end + 1):
            if a[end - size - 1 : end] in window:
                size += 1
                i = end - size
        upper_bound -= max_size - size
        if not size:
            continue
        j = b_start + window.find(a[i : i + size])
        blocks.append((i, j, size))
        if max_left := min(i - a_start, j - b_start):
            queue.append((a_start, i, b_start, j, max_left))
        if max_right := min(a_end - i, b_end - j) - size:
            queue.append((i + size, a_end, j + size, b_end, max_right))
        upper_bound += max_left + max_right
    return blocks


def ratio(a: str, b: str, floor: int = 0) -> int:
    """Return the percentage of both strings' characters that are covered by matching blocks."""
    if a == b:
        return 100
    total_length = len(a) + len(b)
    min_matched = -((1 - 2 * floor) * total_length // 400)
    return percent_score(
        sum(size for _, _, size in matching_blocks(a, b, min_matched)), total_length
    )


def partial_ratio(a: str, b: str, floor: int = 0) -> int:
    """Return the best ``ratio`` of the shorter non-empty string against block-aligned windows of the longer."""
    shorter, longer = sorted((a, b), key=len)
    if shorter in longer:
        return 100
    best_score = 0
    for start in {
        len(longer) - len(shorter),
        *(max(j - i, 0) for i, j, _ in matching_blocks(shorter, longer)),
    }:
        best_score = max(
            best_score,
            ratio(
                shorter,
                longer[start : start + len(shorter)],
                max(floor, best_score + 1),
            ),
        )
    return best_score
