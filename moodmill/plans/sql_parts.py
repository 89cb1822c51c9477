"""Shared DuckDB SQL fragments for the reports' reference queries."""


def utc_timestamp(ts: str) -> str:
    """Return SQL that converts ``ts`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def period(ts: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing ``ts``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {utc_timestamp(ts)}, TIMESTAMP '1970-01-01')"


def message_tokens(ascii_text: str) -> str:
    """Return SQL that splits a message's ASCII text into non-empty tokens, keeping duplicates."""
    return f"list_filter(string_split(lower(coalesce({ascii_text}, '')), ' '), lambda w: w <> '')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``text``."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


HOUR_START = period("ts", 3600)
WINDOW_START = period("ts", 10)
TEXT_AS_ASCII = r"regexp_replace(text, '[^\x00-\x7F]', '', 'g')"
VALUE_AS_ASCII = (
    r"decode(unhex(regexp_replace(hex(msg_value), '([0-7].)|..', '\1', 'g')))"
)
DOCUMENT_TOKENS = rf"""list_filter(
    string_split_regex({ascii_lower("coalesce(text, '')")}, '[\x09-\x0D ]'),
    lambda w: strlen(w) >= 3)"""
SUMMED_HITS = "sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 'pos' AND predicted = 'pos') AS tp,
    count(*) FILTER (label = 'pos' AND predicted = 'neg') AS fn,
    count(*) FILTER (label = 'neg' AND predicted = 'pos') AS fp,
    count(*) FILTER (label = 'neg' AND predicted = 'neg') AS tn"""
ACCURACY = "avg((label = predicted)::INT) AS accuracy"

ENGLISH_STATUSES = "(SELECT DISTINCT * FROM statuses WHERE lang = 'en')"
BOTH_CORPORA = """(
    SELECT 'reviews' AS dataset, * FROM reviews
    UNION ALL SELECT 'labeled_posts', * FROM labeled_posts)"""
TERMS = f"(SELECT DISTINCT {ascii_lower('term')} AS term FROM track_terms)"
IN_BOX = """lon BETWEEN west AND east AND lat BETWEEN south AND north
    AND NOT (isnan(lon) OR isnan(lat) OR isnan(east) OR isnan(north))"""


def scored(relation: str, ascii_text: str = TEXT_AS_ASCII) -> str:
    """Build the ``scored`` CTE: ``relation`` with distinct ``tokens``, lexicon hits and mood."""
    return f"""
tokenized AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, list_distinct({message_tokens(ascii_text)}) AS tokens
    FROM {relation}),
hit AS (
    SELECT * FROM (SELECT row_id, unnest(tokens) AS word FROM tokenized)
    JOIN (SELECT DISTINCT * FROM lexicon) USING (word)),
scored AS (
    SELECT tokenized.*, coalesce(p, 0) AS positive, coalesce(n, 0) AS negative,
        CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END AS mood
    FROM tokenized LEFT JOIN (
        SELECT row_id, count(*) FILTER (polarity = 'positive') AS p,
            count(*) FILTER (polarity = 'negative') AS n
        FROM hit GROUP BY ALL) USING (row_id))"""


SCORED_STATUSES = scored(ENGLISH_STATUSES)
SCORED_POSTS = scored("messages WHERE topic = 'posts'", VALUE_AS_ASCII)
SCORED_TIMED_POSTS = scored(
    "messages WHERE topic = 'posts' AND ts IS NOT NULL", VALUE_AS_ASCII
)
BY_POLARITY = "(UNPIVOT scored ON positive, negative INTO NAME polarity VALUE hits)"

# Defines the ``parsed`` CTE: every feed line with its kind and status fields.
PARSED_FEED = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM feed_lines),
fields AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') LIKE '%BIGINT' THEN TRY_CAST(j ->> '$.id' AS BIGINT) END
            AS status_id,
        CASE WHEN regexp_full_match(j ->> '$.ts', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(j ->> '$.ts' AS TIMESTAMPTZ))) END AS ts,
        CASE WHEN json_type(j, '$.user_id') LIKE '%BIGINT'
            THEN TRY_CAST(j ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
        CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
        CASE WHEN json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.lon')::DOUBLE END AS lon,
        CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.lat')::DOUBLE END AS lat,
        CASE WHEN json_type(j, '$.delete.id') LIKE '%BIGINT'
            THEN TRY_CAST(j ->> '$.delete.id' AS BIGINT) END AS deleted_id
    FROM objects),
parsed AS (
    SELECT *, CASE
        WHEN status_id IS NOT NULL AND ts IS NOT NULL AND text IS NOT NULL THEN 'status'
        WHEN regexp_full_match(payload, '[\x09-\x0D ]*') THEN 'blank'
        WHEN list_has_any(json_keys(j), ['delete', 'limit', 'error']) THEN 'notice'
        ELSE 'malformed' END AS kind
    FROM fields)"""
PUBLISHED_LINES = """parsed
    WHERE kind = 'status' AND lang = 'en' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"""


def counted(docs_query: str) -> str:
    """Build CTEs for ``docs``, their ``words``, and training class ``sizes`` and word ``counts``.

    ``docs_query`` must return ``variant``, ``doc_id``, ``split``, ``label`` and ``text``. Each
    variant is treated as a separate corpus.
    """
    return f"""
docs AS MATERIALIZED (SELECT *, row_number() OVER () AS doc_no FROM ({docs_query})),
words AS (
    SELECT variant, doc_no, split, label, unnest(list_distinct({DOCUMENT_TOKENS})) AS word
    FROM docs),
sizes AS (
    SELECT variant, count(*) FILTER (label = 'pos') AS n_pos,
        count(*) FILTER (label = 'neg') AS n_neg
    FROM docs WHERE split = 'train' GROUP BY ALL),
counts AS (
    SELECT variant, word, n_pos, n_neg, count(*) FILTER (label = 'pos') AS pos_df,
        count(*) FILTER (label = 'neg') AS neg_df
    FROM words JOIN sizes USING (variant)
    WHERE split = 'train' AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL)"""


def naive_bayes(
    docs_query: str, support_per_mille: str = "10", min_ratio: str = "2"
) -> str:
    """Build the CTEs from ``counted``, plus ``vocabulary`` and ``predictions`` for all documents."""
    return f"""{counted(docs_query)},
vocabulary AS (
    SELECT *, (pos_df + 1) / (n_pos + 2) AS p, (neg_df + 1) / (n_neg + 2) AS q,
        (row_number() OVER (PARTITION BY variant ORDER BY word) - 1)::INT AS idx
    FROM counts
    WHERE least(pos_df, neg_df) > 0
        AND greatest(pos_df, neg_df) >= {min_ratio} * least(pos_df, neg_df)
        AND (pos_df >= n_pos * {support_per_mille} // 1000
            OR neg_df >= n_neg * {support_per_mille} // 1000)),
models AS (
    SELECT variant, sizes.n_pos, sizes.n_neg, count(word) AS vocabulary_size,
        coalesce(fsum(ln((1 - p) / (1 - q))), 0) AS all_absent
    FROM sizes LEFT JOIN vocabulary USING (variant) GROUP BY ALL),
evidence AS (
    SELECT doc_no, fsum(ln(p * (1 - q) / (q * (1 - p)))) AS gain, list(idx ORDER BY idx) AS present
    FROM words JOIN vocabulary USING (variant, word) GROUP BY ALL),
predictions AS (
    SELECT *, ln(n_pos / n_neg) + all_absent + coalesce(gain, 0) AS log_odds,
        CASE WHEN log_odds > 1e-11 THEN 'pos' ELSE 'neg' END AS predicted
    FROM docs JOIN models USING (variant) LEFT JOIN evidence USING (doc_no))"""


REVIEWS = "SELECT 0 AS variant, * FROM reviews"
POSTS = "SELECT 0 AS variant, * FROM labeled_posts"
EACH_CORPUS = f"SELECT dataset AS variant, * FROM {BOTH_CORPORA}"


def union_posts_with(statuses: str) -> str:
    """Return SQL that unions the labelled posts with ``statuses`` as the ``live`` split."""
    return f"{POSTS} UNION ALL BY NAME SELECT 0 AS variant, 'live' AS split, * FROM {statuses}"
