-- Zodiac sign of each audited birth date; empty when invalid.
SELECT member_id,
  CASE WHEN birth_date IS NULL THEN ''
       ELSE CASE
         WHEN month(birth_date) * 100 + day(birth_date) < 120 THEN 'Capricorn'
         WHEN month(birth_date) * 100 + day(birth_date) < 219 THEN 'Aquarius'
         WHEN month(birth_date) * 100 + day(birth_date) < 321 THEN 'Pisces'
         WHEN month(birth_date) * 100 + day(birth_date) < 420 THEN 'Aries'
         WHEN month(birth_date) * 100 + day(birth_date) < 521 THEN 'Taurus'
         WHEN month(birth_date) * 100 + day(birth_date) < 621 THEN 'Gemini'
         WHEN month(birth_date) * 100 + day(birth_date) < 723 THEN 'Cancer'
         WHEN month(birth_date) * 100 + day(birth_date) < 823 THEN 'Leo'
         WHEN month(birth_date) * 100 + day(birth_date) < 923 THEN 'Virgo'
         WHEN month(birth_date) * 100 + day(birth_date) < 1023 THEN 'Libra'
         WHEN month(birth_date) * 100 + day(birth_date) < 1122 THEN 'Scorpio'
         WHEN month(birth_date) * 100 + day(birth_date) < 1222 THEN 'Sagittarius'
         ELSE 'Capricorn' END END AS sign
FROM {{birth_date_audit}} t
