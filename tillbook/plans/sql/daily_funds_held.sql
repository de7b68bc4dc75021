SELECT date, count(*) AS wallets, sum(balance) AS total_balance,
    count(*) FILTER (balance > 100) AS wallets_over_100,
    count(*) FILTER (balance < 0) AS wallets_overdrawn
FROM every_day
GROUP BY date
