SELECT * FROM order_cleaning_job
