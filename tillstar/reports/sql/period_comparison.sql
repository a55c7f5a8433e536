WITH months AS (SELECT *, make_date(year, month, 1) AS first_day FROM {{monthly_sales}})
SELECT this.year, this.month, this.total_revenue,
       m.total_revenue AS prev_month_revenue,
       (this.total_revenue - m.total_revenue)::DECIMAL(20, 2) AS month_change,
       100 * month_change / nullif(m.total_revenue, 0) AS month_change_pct,
       y.total_revenue AS prev_year_revenue,
       (this.total_revenue - y.total_revenue)::DECIMAL(20, 2) AS year_change,
       100 * year_change / nullif(y.total_revenue, 0) AS year_change_pct
FROM months this
LEFT JOIN months m ON m.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.first_day = this.first_day - INTERVAL 1 YEAR
