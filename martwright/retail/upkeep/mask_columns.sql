WITH split AS (
    SELECT *, regexp_extract(phone, '([0-9][^0-9]*){0,4}$') AS phone_tail FROM crm_customers
)
SELECT customer_id,
       '***' || regexp_extract(email, '@[^@]*$') AS email,
       regexp_replace(left(phone, length(phone) - length(phone_tail)), '[0-9]', '*', 'g') || phone_tail AS phone,
       city, segment, extracted_at
FROM split
