-- Member dimension: newest update per member, codes right-trimmed.
SELECT member_id, rtrim(member_code) AS member_code, phone, masked_phone, home_store, birth_date_text, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC) AS rn FROM (SELECT DISTINCT * FROM members))
WHERE rn = 1
