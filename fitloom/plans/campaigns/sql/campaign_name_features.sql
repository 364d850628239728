WITH lowered AS (
    -- Full case mapping turns the dotted capital I into two code points.
    SELECT campaign_id, lower(replace(coalesce(name, 'nan'), 'İ', 'i' || chr(775))) AS s
    FROM campaigns
),
parts AS (
    SELECT *, length(s) AS n, len(regexp_extract_all(s, '[aeiou]+')) AS g, ends_with(s, 'e') AS e,
        NOT regexp_matches(substr(s, 1, 2), '[aeiou]') AS cc
    FROM lowered
)
SELECT campaign_id, len(regexp_extract_all(s, '[^\t-\r\x85\pZ]+'))::INT AS num_words,
    CASE WHEN n = 0 THEN 1 WHEN n = 1 THEN g WHEN e AND cc THEN g - (n - 1) WHEN e THEN 1
        WHEN cc THEN g + 1 ELSE g END::INT AS syllable_count,
    greatest(g - e::INT, 1)::INT AS syllables_corrected
FROM parts
