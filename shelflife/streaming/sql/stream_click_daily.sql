SELECT * FROM click_daily
