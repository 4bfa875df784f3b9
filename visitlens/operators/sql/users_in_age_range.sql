SELECT * FROM user_info WHERE age BETWEEN 20 AND 50
