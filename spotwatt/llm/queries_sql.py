"""Reference implementations of the corpus queries expressible in plain DuckDB SQL, without optimizations for scale."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = r"""
    WITH hashed AS (
        SELECT doc_id, length(coalesce(text, '')) AS size,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM hashed"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD_PATTERN}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

# DuckDB has no CRC-32 function, so this query requires a `folds` table mapping each doc_id to its held_out flag.
WORD_UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_ASCII_LOWER}, {_WORD_PATTERN}), ' ')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

REPEATED_PASSAGES = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
    placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER onward = 35 THEN string_agg(word, ' ') OVER onward END AS passage FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
