SELECT d.day AS full_datetime, d.day AS date, year(d.day)::INTEGER AS year,
    month(d.day)::INTEGER AS month, day(d.day)::INTEGER AS day
FROM warehouse_days d
