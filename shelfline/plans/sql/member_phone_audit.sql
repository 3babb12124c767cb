-- Phone usability of each member with the rejection reason.
SELECT member_id, phone,
  CASE WHEN phone IS NULL THEN 'null' WHEN length(phone) <> 10 THEN 'length'
       WHEN regexp_matches(phone, '[/A-Za-z]') THEN 'characters' END AS reason
FROM members
