SELECT user_id, date, balance, daily_rate AS old_rate, new_rate,
    balance * (new_rate - daily_rate) AS adjustment
FROM payouts
JOIN (SELECT date, max(rate) AS new_rate FROM usable_rates WHERE corrected GROUP BY date) USING (date)
WHERE new_rate <> daily_rate
