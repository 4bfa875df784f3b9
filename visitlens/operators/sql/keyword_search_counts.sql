SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM (SELECT lower(regexp_replace(search_keyword, '^\s+|\s+$', '', 'g')) AS keyword, session_id, user_id
      FROM acts WHERE kind IS NULL AND search_keyword IS NOT NULL)
WHERE keyword <> '' GROUP BY keyword
