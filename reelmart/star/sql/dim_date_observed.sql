-- uses: dim_date_calendar, trading_days
SELECT * FROM dim_date_calendar WHERE date_key = -1 OR full_date IN (SELECT full_date FROM trading_days)
