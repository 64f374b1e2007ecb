"""DuckDB reference queries used by the tests to validate the exact parts of the corpus jobs."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERED = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_SPLIT_WORDS = f"SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words"

# Bitwise CRC-32 of the id's digits; 3988292384 is the reversed polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
    lambda crc, byte: list_reduce(range(8), lambda r, _: xor(r >> 1, (r & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""


def _word_positions_sql(ngram_size: int) -> str:
    """Build SQL listing each word in ``split``, its position ``n`` and the n-gram ``phrase`` starting there, if any."""
    return f"""
    SELECT doc_id, n, word, if(count(*) OVER ahead = {ngram_size}, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)"""


TEXT_MEASURES = f"""
WITH split AS (
    {_SPLIT_WORDS}, list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM documents),
placed AS ({_word_positions_sql(5)}),
repeats AS (FROM placed WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS total
    FROM (SELECT doc_id, unnest(range(n, n + 5)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(total, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH split AS ({_SPLIT_WORDS} FROM documents),
placed AS ({_word_positions_sql(13)}),
later AS (FROM placed WHERE phrase IS NOT NULL QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY n) AS rest
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(n, n + 13)) AS n FROM later) USING (doc_id, n) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

BENCHMARK_HITS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words, least(len(words), 13) AS size
    FROM benchmark),
wanted AS (
    SELECT item_id, size, words[n : n + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS n FROM items WHERE size > 0)),
placed AS (
    SELECT doc_id, n, word,
           list(word) OVER (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(n, n + size)) AS place
    FROM placed JOIN wanted ON word = phrase[1] AND ahead[1 : size] = phrase),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERED}, {_WORD}), ' ')) AS token
    FROM (SELECT *, {_ID_CRC32} % 7 = 2 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
