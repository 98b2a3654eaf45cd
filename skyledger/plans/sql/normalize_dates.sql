-- Customers with every date column as ISO yyyy-MM-dd text.
SELECT customer_id, first_name, last_name, gender,
  strftime(coalesce(
    CASE WHEN regexp_full_match(trim(birth_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(birth_date), '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(trim(birth_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(birth_date), '%d/%m/%Y') END,
    CASE WHEN regexp_full_match(trim(birth_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(birth_date), '%Y-%m-%d %H:%M:%S') END
  ), '%Y-%m-%d') AS birth_date,
  country, city, customer_segment, loyalty_tier, strftime(signup_date, '%Y-%m-%d') AS signup_date, preferred_channel
FROM customers
