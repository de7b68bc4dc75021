WITH summed AS (SELECT user_id, sum(exact) AS exact, sum(special) AS special FROM feed GROUP BY 1),
applied AS (SELECT user_id, sum(exact) AS exact, sum(special) AS special FROM standing GROUP BY 1)
SELECT user_id, CAST(s.exact AS DOUBLE) + s.special AS summed_balance,
    coalesce(CAST(a.exact AS DOUBLE) + a.special, 0) AS applied_balance,
    CAST(s.exact - coalesce(a.exact, 0) AS DOUBLE) + s.special - coalesce(a.special, 0) AS drift
FROM summed s LEFT JOIN applied a USING (user_id)
WHERE summed_balance <> applied_balance
