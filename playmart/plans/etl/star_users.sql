SELECT * EXCLUDE (fits) FROM user_rows WHERE fits
