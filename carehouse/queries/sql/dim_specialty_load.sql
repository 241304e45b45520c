SELECT DISTINCT specialty FROM kept_copies WHERE is_today AND specialty IS NOT NULL
