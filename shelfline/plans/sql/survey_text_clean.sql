-- Cleaned answers to the free-text questions: So symbols removed, white space of any script trimmed, blanks dropped.
WITH a AS (
  SELECT DISTINCT answer_id, question_id,
         regexp_replace(regexp_replace(answer_text, '\p{So}', '', 'g'),
                        '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS text
  FROM survey_answers
  WHERE question_id IN ('Q03', 'Q07', 'Q11')
    AND answer_text IS NOT NULL
    AND NOT regexp_full_match(answer_text, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]*'))
SELECT answer_id, question_id, text FROM a WHERE text <> ''
