WITH days AS (
    SELECT range::DATE AS calendar_date, year(range) + (month(range) >= 7)::BIGINT AS fiscal_year
    FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT calendar_date, strftime(calendar_date, '%Y-%m-%d') AS date_text, isodow(calendar_date) AS day_of_week,
       date_trunc('week', calendar_date)::DATE AS week_start, last_day(calendar_date) AS month_end, fiscal_year,
       (quarter(calendar_date) + 1) % 4 + 1 AS fiscal_quarter,
       (month(calendar_date) + 5) % 12 + 1 AS fiscal_month,
       (calendar_date - make_date(fiscal_year - 1, 7, 1)) // 7 + 1 AS fiscal_week,
       (SELECT count(*) FROM @stg_orders o WHERE o.order_date = calendar_date) AS order_rows
FROM days
