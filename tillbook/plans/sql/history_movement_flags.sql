SELECT user_id, date, balance, has_movement, prev_movement,
    prev_movement IS NOT TRUE AS is_unmoved, pays AS qualifies
FROM history
