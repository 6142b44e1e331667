-- uses: touches
WITH RECURSIVE queue AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY touchpoint_time, touchpoint_id) AS turn
    FROM touches
    WHERE touchpoint_time IS NOT NULL AND channel <> 'organic'
),
replay AS (
    SELECT user_id, turn, 0 AS allowed_before, [touchpoint_time] AS allowed_days
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT
        queue.user_id,
        queue.turn,
        len([day FOR day IN allowed_days IF day > touchpoint_time - 7])::INT AS recent,
        if(recent < 3, list_append(allowed_days, touchpoint_time), allowed_days)
    FROM replay JOIN queue ON queue.user_id = replay.user_id AND queue.turn = replay.turn + 1
)
SELECT touchpoint_id, user_id, touchpoint_time, allowed_before, allowed_before < 3 AS allowed
FROM queue JOIN replay USING (user_id, turn)
