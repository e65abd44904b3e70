"""DuckDB SQL over ``documents`` and ``labels`` that states the filter audit step by step."""

FILTER_AUDIT = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
    FROM labels GROUP BY doc_id
),
failures AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, [
        len(words) < 100,
        100 * len(list_distinct(words)) < 80 * len(words),
        100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)
    ] AS fails
    FROM texts LEFT JOIN judged USING (doc_id)
),
filters AS (SELECT unnest(range(1, 6)) AS f),
orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS filters
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
steps AS (
    SELECT filters, f AS step, filters[f] AS filter, filters[:f - 1] AS earlier FROM orders, filters
),
cells AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures GROUP BY part, fails
),
outcomes AS (
    SELECT part, filters, step, filter, n, good, toxic, fails[filter] AS failed,
           len(list_filter(earlier, lambda g: fails[g])) > 0 AS gone,
           len(list_filter(fails, lambda x: x)) = 1 AS once
    FROM cells, steps
),
counted AS (
    SELECT part, filters, step, filter,
           sum(CASE WHEN NOT gone AND NOT failed THEN n ELSE 0 END) AS kept,
           sum(CASE WHEN NOT gone AND failed THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN gone AND failed THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN failed AND once THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN NOT gone AND failed THEN good ELSE 0 END) AS good_lost,
           sum(CASE WHEN NOT gone AND failed THEN toxic ELSE 0 END) AS toxic_lost
    FROM outcomes GROUP BY part, filters, step, filter
)
SELECT part, array_to_string(list_transform(filters, lambda f: chr(64 + f::INT)), '') AS filter_order,
       step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""
