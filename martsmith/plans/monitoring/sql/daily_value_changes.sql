-- Days that moved by more than half against the order day before.
-- uses: order_days
SELECT later.metric_date, later.amount AS daily_value, earlier.amount AS previous_day_value,
       100 * abs(later.amount - earlier.amount) / earlier.amount AS percent_change
FROM order_days later ASOF JOIN order_days earlier ON later.metric_date > earlier.metric_date
WHERE earlier.amount > 0 AND 2 * abs(later.amount - earlier.amount) > earlier.amount
