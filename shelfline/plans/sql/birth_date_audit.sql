-- Calendar check of converted birth dates.
WITH c AS (SELECT * FROM {{era_date_normalize}} t WHERE ok),
p AS (
  SELECT member_id, converted,
    CASE WHEN regexp_matches(converted, '^\d{4}/\d{1,2}/\d{1,2}$') OR regexp_matches(converted, '^\d{4}\.\d{1,2}\.\d{1,2}$')
              OR regexp_matches(converted, '^\d{4}-\d{1,2}-\d{1,2}$')
         THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(regexp_extract(converted, '^(\d{4})', 1) AS INTEGER),
                CAST(regexp_extract(converted, '^\d{4}[/.\-](\d{1,2})', 1) AS INTEGER),
                CAST(regexp_extract(converted, '(\d{1,2})$', 1) AS INTEGER)) AS DATE)
         WHEN regexp_matches(converted, '^\d{8}$')
         THEN TRY_CAST(substr(converted, 1, 4) || '-' || substr(converted, 5, 2) || '-' || substr(converted, 7, 2) AS DATE)
    END AS birth_date
  FROM c)
SELECT member_id, converted, birth_date, birth_date IS NOT NULL AS valid FROM p
