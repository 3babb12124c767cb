-- Era birth dates converted to Gregorian text; others rejected.
WITH m AS (SELECT member_id, birth_date_text, trim(birth_date_text) AS t FROM members WHERE birth_date_text IS NOT NULL),
c AS (
  SELECT member_id, birth_date_text,
    CASE
      WHEN regexp_matches(t, '^\d{1,3}/\d{1,2}/\d{1,2}$') OR regexp_matches(t, '^\d{1,3}\.\d{1,2}\.\d{1,2}$')
           OR regexp_matches(t, '^\d{1,3}-\d{1,2}-\d{1,2}$')
        THEN CAST(CAST(regexp_extract(t, '^(\d{1,3})', 1) AS INTEGER) + 1911 AS VARCHAR)
             || regexp_extract(t, '^\d{1,3}(.*)$', 1)
      WHEN regexp_matches(t, '^\d{6,7}$')
        THEN CAST(CAST(left(t, length(t) - 4) AS INTEGER) + 1911 AS VARCHAR) || right(t, 4)
    END AS converted
  FROM m)
SELECT member_id, birth_date_text, converted, converted IS NOT NULL AS ok FROM c
