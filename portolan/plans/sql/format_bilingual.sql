SELECT text, source_lang,
  CASE WHEN source_lang = 'en' OR translated IS NULL THEN text
       ELSE translated || chr(10) || chr(10) || '*Translated from ' || source_lang || '*' || chr(10) || '---' || chr(10) || '**Original Text:**' || chr(10) || text END AS description
FROM translations
