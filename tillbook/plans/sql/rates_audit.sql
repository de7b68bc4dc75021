SELECT date, count(rate) AS usable_rows, count(DISTINCT rate) AS distinct_rates,
    CASE
        WHEN usable_rows = 0 THEN 'missing'
        WHEN usable_rows = 1 THEN 'single'
        WHEN distinct_rates = 1 THEN 'repeated'
        ELSE 'conflicting'
    END AS status,
    coalesce(max(rate), 0.001) AS applied_rate,
    (SELECT count(DISTINCT user_id) FROM feed WHERE event_date = date) AS active_users
FROM calendar LEFT JOIN (SELECT * FROM usable_rates WHERE NOT corrected) USING (date)
GROUP BY date
