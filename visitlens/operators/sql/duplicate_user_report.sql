SELECT user_id, count(*) AS row_count,
       count(DISTINCT (username, name, age, professional, gender)) AS versions,
       count(DISTINCT (username, name, age, professional, gender)) > 1 AS conflicting
FROM user_info GROUP BY user_id HAVING count(*) >= 2
