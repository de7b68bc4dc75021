SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
    count(interest_amount) AS paid_days,
    sum(held) / count(*) AS average_balance,
    coalesce(sum(interest_amount), 0) AS interest_total,
    coalesce(sum(interest_amount), 0) / nullif(sum(held), 0) AS effective_rate
FROM (SELECT user_id, date, if(balance > 0, balance, 0) AS held FROM every_day)
LEFT JOIN payouts USING (user_id, date)
GROUP BY user_id, month
