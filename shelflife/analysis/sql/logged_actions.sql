SELECT * FROM click_cleaning
UNION ALL BY NAME
SELECT * FROM order_cleaning_job
