"""DuckDB SQL reference implementations of two corpus queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS = f"""
WITH document AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
item AS (
    SELECT *, least(len(words), 10) AS width
    FROM (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
),
item_window AS (
    SELECT item_id, words[place:place + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM item)
),
document_window AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: words[i:i + width - 1])) AS phrase
    FROM document, (SELECT DISTINCT width FROM item)
),
hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(DISTINCT item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM document_window JOIN item_window USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hit.n_hit IS NOT NULL AS contaminated
FROM document LEFT JOIN hit USING (doc_id)
"""

RULE_VERDICTS = r"""
WITH document AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
),
repeated_triple AS (
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest(list_transform(range(1, len(words) - 1),
                                       lambda i: words[i:i + 2])) AS triple
          FROM document)
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated_triple)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
       AND word_chars BETWEEN 2.5 * n_words AND 15 * n_words
       AND 5 * n_symbols <= n_words
       AND 2 * len(regexp_extract_all(whole, '[\p{L}\p{M}]')) >= word_chars
       AND 5 * len(regexp_extract_all(whole, '\p{Lu}'))
           <= 3 * len(regexp_extract_all(whole, '[\p{L}\p{M}]'))
       AND 2 * n_dup_lines <= len(lines)
       AND 4 * len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2]))
           <= n_words AS kept
FROM document LEFT JOIN repeated USING (doc_id)
"""
