SELECT {date_key d} AS date_key, CAST(d AS DATE) AS full_date, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name,
       CAST(year(d) AS INTEGER) AS year, isodow(d) > 5 AS is_weekend
FROM range(DATE '1970-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS days(d)
