-- The date dimension.
SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
       dayofweek(d)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year, weekofyear(d)::INT AS week_of_year,
       ['日曜日', '月曜日', '火曜日', '水曜日', '木曜日', '金曜日', '土曜日'][dayofweek(d) + 1] AS day_name,
       format('{}月', month(d)) AS month_name, format('Q{}', quarter(d)) AS quarter_name,
       if(isodow(d) > 5, '休日', '平日') AS weekday_flag, day(d) = 1 AS is_month_start, day(d + 1) = 1 AS is_month_end,
       (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year, [4, 1, 2, 3][quarter(d)] AS fiscal_quarter
FROM (SELECT DATE '2020-01-01' + range::INT AS d FROM range(4017))
